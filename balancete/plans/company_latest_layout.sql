-- company_latest_layout: DuckDB statement of the expected rows, over the stored tables as views.
WITH cur AS (SELECT CD_CVM, DT_REFER, CD_CONTA FROM filing_lines WHERE ORDEM_EXERC = 'ÚLTIMO'),
latest AS (SELECT CD_CVM, max(DT_REFER) AS latest_date FROM cur GROUP BY CD_CVM)
SELECT DISTINCT c.CD_CVM, l.latest_date, c.CD_CONTA
FROM cur c JOIN latest l ON c.CD_CVM = l.CD_CVM AND c.DT_REFER = l.latest_date
