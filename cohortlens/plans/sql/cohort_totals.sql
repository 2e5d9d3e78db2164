SELECT kind, cohort, count(DISTINCT author) AS authors, count(*) AS posts
FROM cohort_lines GROUP BY kind, cohort
