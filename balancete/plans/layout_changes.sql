-- layout_changes: DuckDB statement of the expected rows, over the stored tables as views.
WITH cur AS (SELECT * FROM filing_lines WHERE ORDEM_EXERC = 'ÚLTIMO'),
l AS (SELECT DISTINCT DT_REFER, CD_CONTA FROM cur),
d AS (SELECT DT_REFER, lag(DT_REFER) OVER (ORDER BY DT_REFER) AS previous_date FROM (SELECT DISTINCT DT_REFER FROM cur)),
s AS (SELECT * FROM d WHERE previous_date IS NOT NULL)
SELECT s.DT_REFER, s.previous_date, l.CD_CONTA, 'added' AS change FROM s JOIN l ON l.DT_REFER = s.DT_REFER
WHERE NOT EXISTS (SELECT 1 FROM l p WHERE p.DT_REFER = s.previous_date AND p.CD_CONTA = l.CD_CONTA)
UNION ALL
SELECT s.DT_REFER, s.previous_date, l.CD_CONTA, 'removed' FROM s JOIN l ON l.DT_REFER = s.previous_date
WHERE NOT EXISTS (SELECT 1 FROM l n WHERE n.DT_REFER = s.DT_REFER AND n.CD_CONTA = l.CD_CONTA)
