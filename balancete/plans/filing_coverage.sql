-- filing_coverage: DuckDB statement of the expected rows, over the stored tables as views.
WITH cur AS (SELECT * FROM filing_lines WHERE ORDEM_EXERC = 'ÚLTIMO'),
alld AS (SELECT DISTINCT DT_REFER FROM cur),
per AS (SELECT CD_CVM, min(DT_REFER) AS first_date, max(DT_REFER) AS last_date,
               count(DISTINCT DT_REFER) AS dates, count(*) AS lines FROM cur GROUP BY CD_CVM)
SELECT p.CD_CVM, p.first_date, p.last_date, p.dates,
       coalesce((SELECT list(a.DT_REFER ORDER BY a.DT_REFER) FROM alld a
                 WHERE a.DT_REFER > p.first_date AND a.DT_REFER < p.last_date
                   AND NOT EXISTS (SELECT 1 FROM cur c WHERE c.CD_CVM = p.CD_CVM AND c.DT_REFER = a.DT_REFER)),
                []::DATE[]) AS missing,
       p.lines
FROM per p
