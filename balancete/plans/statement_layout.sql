-- statement_layout: DuckDB statement of the expected rows, over the stored tables as views.
WITH k AS (SELECT * FROM filing_lines WHERE starts_with(source_file, 'bpa') AND ORDEM_EXERC = 'ÚLTIMO')
SELECT DISTINCT CD_CONTA, DS_CONTA FROM k WHERE DT_REFER = (SELECT max(DT_REFER) FROM k)
