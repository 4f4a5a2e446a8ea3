-- company_dictionary: DuckDB statement of the expected rows, over the stored tables as views.
SELECT CD_CVM, arg_max(DENOM_CIA, (DT_REFER, DENOM_CIA)) FILTER (WHERE DENOM_CIA IS NOT NULL) AS DENOM_CIA
FROM (SELECT CD_CVM, DT_REFER, DENOM_CIA FROM filing_lines WHERE ORDEM_EXERC = 'ÚLTIMO')
GROUP BY CD_CVM
