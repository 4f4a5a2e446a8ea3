-- account_ratio: DuckDB statement of the expected rows, over the stored tables as views.
WITH kept AS (
  SELECT DT_REFER, CD_CVM, CD_CONTA, VL_CONTA FROM filing_lines
  WHERE ORDEM_EXERC = 'ÚLTIMO' AND length(CD_CONTA) <= 4),
layout AS (SELECT DISTINCT CD_CONTA FROM kept WHERE DT_REFER = (SELECT max(DT_REFER) FROM kept)),
cells AS (
  SELECT DT_REFER, CD_CVM, CD_CONTA, avg(VL_CONTA)::DOUBLE AS value
  FROM kept WHERE CD_CONTA IN (SELECT CD_CONTA FROM layout)
  GROUP BY DT_REFER, CD_CVM, CD_CONTA HAVING count(VL_CONTA) > 0)
SELECT DT_REFER, CD_CVM,
       max(value) FILTER (WHERE CD_CONTA = '3.11') / NULLIF(max(value) FILTER (WHERE CD_CONTA = '2.03'), 0) AS ratio
FROM cells GROUP BY DT_REFER, CD_CVM
