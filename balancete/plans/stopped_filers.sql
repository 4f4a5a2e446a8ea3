-- stopped_filers: DuckDB statement of the expected rows, over the stored tables as views.
WITH cur AS (SELECT * FROM filing_lines WHERE ORDEM_EXERC = 'ÚLTIMO'),
last AS (SELECT CD_CVM, max(DT_REFER) AS last_date FROM cur GROUP BY CD_CVM),
st AS (SELECT DISTINCT CD_CVM, SIT FROM filer_registry)
SELECT l.CD_CVM, l.last_date, st.SIT FROM last l LEFT JOIN st ON st.CD_CVM = l.CD_CVM
WHERE l.last_date < (SELECT max(DT_REFER) FROM cur)
