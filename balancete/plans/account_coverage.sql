-- account_coverage: DuckDB statement of the expected rows, over the stored tables as views.
WITH cur AS (SELECT * FROM filing_lines WHERE ORDEM_EXERC = 'ÚLTIMO'),
f AS (SELECT DT_REFER, count(DISTINCT CD_CVM) AS filers FROM cur GROUP BY DT_REFER)
SELECT c.DT_REFER, c.CD_CONTA, count(DISTINCT c.CD_CVM) FILTER (WHERE c.VL_CONTA IS NOT NULL) AS reporting,
       any_value(f.filers) AS filers,
       (count(DISTINCT c.CD_CVM) FILTER (WHERE c.VL_CONTA IS NOT NULL))::DOUBLE / any_value(f.filers) AS share
FROM cur c JOIN f ON c.DT_REFER = f.DT_REFER GROUP BY c.DT_REFER, c.CD_CONTA
