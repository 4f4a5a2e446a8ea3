-- Every landed (path, modificationTime) with its length, copies, rank from the newest and version count.
WITH v AS (
    SELECT path, modificationTime, max(length) AS length, count(*) AS copies
    FROM filing_archives GROUP BY path, modificationTime
)
SELECT path, modificationTime, length, copies,
       CAST(row_number() OVER (PARTITION BY path ORDER BY modificationTime DESC) AS INTEGER) AS version_rank,
       row_number() OVER (PARTITION BY path ORDER BY modificationTime DESC) = 1 AS current,
       count(*) OVER (PARTITION BY path) AS versions
FROM v
