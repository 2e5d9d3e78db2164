SELECT kind, cohort, utc_date AS date, clock_hour, count(*) AS n
FROM timed_keys GROUP BY kind, cohort, utc_date, clock_hour
