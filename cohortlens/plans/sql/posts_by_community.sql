SELECT kind, cohort, community, count(*) AS n FROM cohort_lines GROUP BY kind, cohort, community
