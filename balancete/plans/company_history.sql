-- company_history: DuckDB statement of the expected rows, over the stored tables as views.
WITH cur AS (SELECT * FROM filing_lines WHERE ORDEM_EXERC = 'ÚLTIMO'),
latest AS (SELECT CD_CVM, max(DT_REFER) AS d FROM cur GROUP BY CD_CVM),
pairs AS (SELECT DISTINCT c.CD_CVM, c.CD_CONTA, c.DS_CONTA FROM cur c JOIN latest l ON c.CD_CVM = l.CD_CVM AND c.DT_REFER = l.d),
vals AS (SELECT CD_CVM, CD_CONTA, DT_REFER, avg(VL_CONTA)::DOUBLE AS value FROM cur
         GROUP BY CD_CVM, CD_CONTA, DT_REFER HAVING count(VL_CONTA) > 0)
SELECT v.CD_CVM, v.CD_CONTA, p.DS_CONTA, v.DT_REFER, v.value
FROM vals v JOIN pairs p ON v.CD_CVM = p.CD_CVM AND v.CD_CONTA = p.CD_CONTA
