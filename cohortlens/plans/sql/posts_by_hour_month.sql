SELECT kind, cohort, created_month AS month, clock_hour, count(*) AS n
FROM timed_keys GROUP BY kind, cohort, created_month, clock_hour
