-- account_dictionary: DuckDB statement of the expected rows, over the stored tables as views.
SELECT CD_CONTA, arg_max(DS_CONTA, (DT_REFER, DS_CONTA)) FILTER (WHERE DS_CONTA IS NOT NULL) AS DS_CONTA
FROM (SELECT CD_CONTA, DT_REFER, DS_CONTA FROM filing_lines WHERE ORDEM_EXERC = 'ÚLTIMO' AND length(CD_CONTA) <= 4)
GROUP BY CD_CONTA
