SELECT kind, cohort, clock_hour, count(*) AS n FROM timed_keys GROUP BY kind, cohort, clock_hour
