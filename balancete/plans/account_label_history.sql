-- account_label_history: DuckDB statement of the expected rows, over the stored tables as views.
SELECT CD_CONTA, DS_CONTA, min(DT_REFER) AS first_date, max(DT_REFER) AS last_date,
       count(DISTINCT CD_CVM) AS companies, count(*) AS lines
FROM filing_lines WHERE DS_CONTA IS NOT NULL GROUP BY CD_CONTA, DS_CONTA
