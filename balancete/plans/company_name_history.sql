-- company_name_history: DuckDB statement of the expected rows, over the stored tables as views.
SELECT CD_CVM, DENOM_CIA, min(DT_REFER) AS first_date, max(DT_REFER) AS last_date, count(*) AS lines
FROM filing_lines WHERE DENOM_CIA IS NOT NULL GROUP BY CD_CVM, DENOM_CIA
