-- latest_version_lines: DuckDB statement of the expected rows, over the stored tables as views.
SELECT CNPJ_CIA, DT_REFER, VERSAO, DENOM_CIA, CD_CVM, ORDEM_EXERC, DT_FIM_EXERC, CD_CONTA, DS_CONTA, VL_CONTA,
       source_file, received_at
FROM filing_lines f
WHERE VERSAO = (SELECT max(VERSAO) FROM filing_lines g
                WHERE g.CD_CVM = f.CD_CVM AND g.DT_REFER = f.DT_REFER AND g.source_file = f.source_file)
