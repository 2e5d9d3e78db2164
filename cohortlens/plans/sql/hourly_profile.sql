, c AS (
    SELECT kind, cohort, CAST((clock_hour + 3) % 24 AS INTEGER) AS hour, count(*) AS n
    FROM timed_keys GROUP BY 1, 2, 3
)
SELECT kind, cohort, hour, 100.0 * n / sum(n) OVER (PARTITION BY kind, cohort) AS pct FROM c
