SELECT kind, cohort, author, count(*) AS n FROM cohort_lines GROUP BY kind, cohort, author
