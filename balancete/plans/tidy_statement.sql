-- tidy_statement: DuckDB statement of the expected rows, over the stored tables as views.
WITH k AS (SELECT * FROM filing_lines WHERE starts_with(source_file, 'bpa') AND ORDEM_EXERC = 'ÚLTIMO'),
layout AS (SELECT DISTINCT CD_CONTA FROM k WHERE DT_REFER = (SELECT max(DT_REFER) FROM k)),
cells AS (SELECT DT_REFER, DENOM_CIA, CD_CVM, CD_CONTA, avg(VL_CONTA)::DOUBLE AS value FROM k
          WHERE DENOM_CIA IS NOT NULL AND CD_CONTA IN (SELECT CD_CONTA FROM layout)
          GROUP BY ALL HAVING count(VL_CONTA) > 0)
SELECT DT_REFER, DENOM_CIA, CD_CVM, map_from_entries(list(struct_pack(k := CD_CONTA, v := value) ORDER BY CD_CONTA)) AS cells
FROM cells GROUP BY DT_REFER, DENOM_CIA, CD_CVM
