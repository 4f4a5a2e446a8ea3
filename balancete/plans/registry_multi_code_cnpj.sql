-- Tax ids under two or more company codes, or with registry rows repeated exactly.
WITH copies AS (
    SELECT *, count(*) AS n_copies FROM filer_registry GROUP BY ALL
)
SELECT CNPJ_CIA,
       list_sort(list_distinct(list(CD_CVM))) AS codes,
       CAST(sum(n_copies) AS BIGINT) AS rows,
       CAST(sum(n_copies - 1) AS BIGINT) AS repeated,
       count(DISTINCT CASE WHEN SIT = 'ATIVO' THEN CD_CVM END) AS active_codes
FROM copies
GROUP BY CNPJ_CIA
HAVING len(list_distinct(list(CD_CVM))) >= 2 OR sum(n_copies - 1) >= 1
