SELECT DISTINCT author FROM cohort_lines WHERE cohort = 'flagged'
