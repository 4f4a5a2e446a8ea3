-- company_statement_history: company 417's balance-sheet assets by date, labelled as in its latest such statement.
WITH k AS (SELECT * FROM filing_lines
           WHERE CD_CVM = 417 AND starts_with(source_file, 'bpa') AND ORDEM_EXERC = 'ÚLTIMO'),
layout AS (SELECT DISTINCT CD_CONTA, DS_CONTA FROM k WHERE DT_REFER = (SELECT max(DT_REFER) FROM k)),
cells AS (SELECT CD_CONTA, DT_REFER, avg(VL_CONTA)::DOUBLE AS value FROM k
          GROUP BY CD_CONTA, DT_REFER HAVING count(VL_CONTA) > 0),
histories AS (SELECT CD_CONTA, map_from_entries(list(struct_pack(k := DT_REFER::VARCHAR, v := value))) AS by_date
              FROM cells GROUP BY CD_CONTA)
SELECT CD_CONTA, DS_CONTA, by_date FROM layout JOIN histories USING (CD_CONTA)
