-- current_period_filter: every current-year statement line with all its columns, repeated lines kept.
SELECT * FROM filing_lines WHERE ORDEM_EXERC = 'ÚLTIMO'
