-- account_depth_filter: current-year lines whose account code has at most four characters.
SELECT * FROM filing_lines WHERE ORDEM_EXERC = 'ÚLTIMO' AND length(CD_CONTA) <= 4
