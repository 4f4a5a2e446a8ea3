-- restatement_diff: DuckDB statement of the expected rows, over the stored tables as views.
WITH o AS (SELECT CD_CVM, CD_CONTA, DT_FIM_EXERC,
                  avg(VL_CONTA) FILTER (WHERE ORDEM_EXERC = 'ÚLTIMO')::DOUBLE AS original,
                  avg(VL_CONTA) FILTER (WHERE ORDEM_EXERC = 'PENÚLTIMO')::DOUBLE AS comparative
           FROM filing_lines GROUP BY ALL)
SELECT CD_CVM, CD_CONTA, DT_FIM_EXERC, original, comparative, comparative - original AS difference
FROM o WHERE original IS NOT NULL AND comparative IS NOT NULL AND abs(comparative - original) > 0.5
