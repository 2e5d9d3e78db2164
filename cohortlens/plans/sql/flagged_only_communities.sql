SELECT kind, community FROM cohort_lines GROUP BY kind, community
HAVING bool_or(cohort = 'flagged') AND NOT bool_or(cohort = 'baseline')
