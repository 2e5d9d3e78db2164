, marked AS (
    SELECT *, CASE WHEN epoch - lag(epoch) OVER (PARTITION BY author ORDER BY epoch) <= 1800 THEN 0 ELSE 1 END AS opens FROM timed
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY author ORDER BY epoch) AS session FROM marked)
SELECT author, cohort, min(epoch) AS session_start, max(epoch) AS session_end, count(*) AS posts,
       count(DISTINCT community) AS communities
FROM numbered GROUP BY author, cohort, session
