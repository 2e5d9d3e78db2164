, c AS (
    SELECT kind, cohort, utc_date AS date, count(*) AS n FROM timed_keys GROUP BY 1, 2, 3
)
SELECT kind, cohort, date, 100.0 * n / sum(n) OVER (PARTITION BY kind, cohort) AS pct FROM c
