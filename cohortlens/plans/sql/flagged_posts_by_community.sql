SELECT kind, community, count(*) AS n FROM cohort_lines WHERE cohort = 'flagged' GROUP BY kind, community
