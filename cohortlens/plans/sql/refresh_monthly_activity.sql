SELECT kind, cohort, created_month AS month, count(*) AS posts, count(DISTINCT author) AS authors,
       CAST(coalesce(sum(score), 0) AS BIGINT) AS score
FROM timed_keys GROUP BY kind, cohort, created_month
