-- exact_duplicate_lines: DuckDB statement of the expected rows, over the stored tables as views.
SELECT CNPJ_CIA, DT_REFER, VERSAO, DENOM_CIA, CD_CVM, ORDEM_EXERC, DT_FIM_EXERC, CD_CONTA, DS_CONTA, VL_CONTA,
       source_file, received_at, count(*) AS copies
FROM filing_lines GROUP BY ALL HAVING count(*) >= 2
