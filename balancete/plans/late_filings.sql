-- late_filings: DuckDB statement of the expected rows, over the stored tables as views.
WITH f AS (SELECT CD_CVM, DT_REFER, source_file, VERSAO, min(received_at) AS received, count(*) AS lines
           FROM filing_lines GROUP BY ALL)
SELECT CD_CVM, DT_REFER, source_file, VERSAO, received,
       CAST(floor((epoch(received) - epoch(CAST(DT_REFER AS TIMESTAMP))) / 86400) AS INTEGER) AS delay_days, lines
FROM f WHERE epoch(received) - epoch(CAST(DT_REFER AS TIMESTAMP)) > 180 * 86400
