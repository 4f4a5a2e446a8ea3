-- yoy_account_change: DuckDB statement of the expected rows, over the stored tables as views.
WITH kept AS (
  SELECT DT_REFER, CD_CVM, CD_CONTA, VL_CONTA FROM filing_lines
  WHERE ORDEM_EXERC = 'ÚLTIMO' AND length(CD_CONTA) <= 4),
layout AS (SELECT DISTINCT CD_CONTA FROM kept WHERE DT_REFER = (SELECT max(DT_REFER) FROM kept)),
cells AS (
  SELECT DT_REFER, CD_CVM, CD_CONTA, avg(VL_CONTA)::DOUBLE AS value
  FROM kept WHERE CD_CONTA IN (SELECT CD_CONTA FROM layout)
  GROUP BY DT_REFER, CD_CVM, CD_CONTA HAVING count(VL_CONTA) > 0)
SELECT c.DT_REFER, c.CD_CVM, c.CD_CONTA, c.value, p.value AS previous, c.value - p.value AS change,
       (c.value - p.value) / NULLIF(abs(p.value), 0) AS growth
FROM cells c JOIN cells p
  ON p.CD_CVM = c.CD_CVM AND p.CD_CONTA = c.CD_CONTA AND p.DT_REFER = CAST(c.DT_REFER - INTERVAL 12 MONTH AS DATE)
