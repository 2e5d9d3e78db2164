SELECT kind, cohort, month, community, count(*) AS n
FROM cohort_lines GROUP BY kind, cohort, month, community
