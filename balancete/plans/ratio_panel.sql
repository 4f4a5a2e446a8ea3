-- ratio_panel: standard ratios for every panel row; a sum is null when a part is missing, a ratio null on a 0 denominator.
WITH kept AS (
  SELECT DT_REFER, CD_CVM, CD_CONTA, VL_CONTA FROM filing_lines
  WHERE ORDEM_EXERC = 'ÚLTIMO' AND length(CD_CONTA) <= 4),
layout AS (SELECT DISTINCT CD_CONTA FROM kept WHERE DT_REFER = (SELECT max(DT_REFER) FROM kept)),
cells AS (
  SELECT DT_REFER, CD_CVM, CD_CONTA, avg(VL_CONTA)::DOUBLE AS value
  FROM kept WHERE CD_CONTA IN (SELECT CD_CONTA FROM layout)
  GROUP BY DT_REFER, CD_CVM, CD_CONTA HAVING count(VL_CONTA) > 0),
v AS (
  SELECT DT_REFER, CD_CVM,
         max(value) FILTER (WHERE CD_CONTA = '1') AS a1,
         max(value) FILTER (WHERE CD_CONTA = '1.01') AS a101,
         max(value) FILTER (WHERE CD_CONTA = '2.01') AS l201,
         max(value) FILTER (WHERE CD_CONTA = '2.02') AS l202,
         max(value) FILTER (WHERE CD_CONTA = '2.03') AS e203,
         max(value) FILTER (WHERE CD_CONTA = '3.01') AS r301,
         max(value) FILTER (WHERE CD_CONTA = '3.11') AS n311
  FROM cells GROUP BY DT_REFER, CD_CVM)
SELECT DT_REFER, CD_CVM,
       a101 / NULLIF(l201, 0) AS current_ratio,
       (l201 + l202) / NULLIF(a1, 0) AS debt_to_assets,
       e203 / NULLIF(a1, 0) AS equity_to_assets,
       n311 / NULLIF(e203, 0) AS return_on_equity,
       n311 / NULLIF(a1, 0) AS return_on_assets,
       n311 / NULLIF(r301, 0) AS net_margin,
       r301 / NULLIF(a1, 0) AS asset_turnover
FROM v
