, c AS (
    SELECT kind, cohort, utc_date AS date, count(*) AS n FROM timed_keys GROUP BY 1, 2, 3
), p AS (
    SELECT kind, cohort, date, 100.0 * n / sum(n) OVER (PARTITION BY kind, cohort) AS pct FROM c
)
SELECT s.period, p.kind, p.cohort, p.date, p.pct
FROM p JOIN study_periods s ON s.series = 'daily' AND p.date BETWEEN s.start_date AND s.end_date
