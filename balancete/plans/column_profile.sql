-- column_profile: DuckDB statement of the expected rows, over the stored tables as views.
WITH kept AS (
  SELECT DT_REFER, CD_CVM, CD_CONTA, VL_CONTA FROM filing_lines
  WHERE ORDEM_EXERC = 'ÚLTIMO' AND length(CD_CONTA) <= 4),
layout AS (SELECT DISTINCT CD_CONTA FROM kept WHERE DT_REFER = (SELECT max(DT_REFER) FROM kept)),
cells AS (
  SELECT DT_REFER, CD_CVM, CD_CONTA, avg(VL_CONTA)::DOUBLE AS value
  FROM kept WHERE CD_CONTA IN (SELECT CD_CONTA FROM layout)
  GROUP BY DT_REFER, CD_CVM, CD_CONTA HAVING count(VL_CONTA) > 0),
n AS (SELECT count(*) AS rows FROM (SELECT DISTINCT DT_REFER, CD_CVM FROM cells))
SELECT 'DT_REFER' AS "column", 'date' AS data_type, rows AS non_null, rows FROM n
UNION ALL SELECT 'CD_CVM', 'bigint', rows, rows FROM n
UNION ALL SELECT CD_CONTA, 'double', count(*), (SELECT rows FROM n) FROM cells GROUP BY CD_CONTA
