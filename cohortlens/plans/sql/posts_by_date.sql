SELECT kind, cohort, utc_date AS date, count(*) AS n FROM timed_keys GROUP BY kind, cohort, utc_date
