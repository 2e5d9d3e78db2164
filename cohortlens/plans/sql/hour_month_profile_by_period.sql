, c AS (
    SELECT kind, cohort, created_month AS month, CAST((clock_hour + 3) % 24 AS INTEGER) AS hour, count(*) AS n
    FROM timed_keys GROUP BY 1, 2, 3, 4
), p AS (
    SELECT kind, cohort, month, hour, 100.0 * n / sum(n) OVER (PARTITION BY kind, cohort) AS pct FROM c
)
SELECT s.period, p.kind, p.cohort, p.month, p.hour, p.pct
FROM p JOIN study_periods s
  ON s.series = 'daily'
 AND p.month BETWEEN strftime(s.start_date, '%Y-%m') AND strftime(s.end_date, '%Y-%m')
