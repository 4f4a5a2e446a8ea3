-- shared_account_labels: DuckDB statement of the expected rows, over the stored tables as views.
WITH cur AS (SELECT * FROM filing_lines WHERE ORDEM_EXERC = 'ÚLTIMO')
SELECT DS_CONTA, list(DISTINCT CD_CONTA ORDER BY CD_CONTA) AS codes
FROM cur WHERE DT_REFER = (SELECT max(DT_REFER) FROM cur) AND DS_CONTA IS NOT NULL
GROUP BY DS_CONTA HAVING count(DISTINCT CD_CONTA) >= 2
