-- latest_layout: distinct code and label pairs of the short current-year lines at their latest date.
WITH k AS (SELECT * FROM filing_lines WHERE ORDEM_EXERC = 'ÚLTIMO' AND length(CD_CONTA) <= 4)
SELECT DISTINCT CD_CONTA, DS_CONTA FROM k WHERE DT_REFER = (SELECT max(DT_REFER) FROM k)
