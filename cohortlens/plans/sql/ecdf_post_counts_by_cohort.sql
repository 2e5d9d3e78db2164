, s AS (
    SELECT kind, cohort, count(*) AS value FROM cohort_lines GROUP BY kind, cohort, author
)
SELECT kind, cohort, value,
       CASE WHEN count(*) OVER (PARTITION BY kind, cohort) = 1 THEN NULL
            ELSE (row_number() OVER (PARTITION BY kind, cohort ORDER BY value) - 1)
                 / (count(*) OVER (PARTITION BY kind, cohort) - 1) END AS cdf
FROM s
