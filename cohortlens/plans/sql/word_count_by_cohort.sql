SELECT kind, cohort,
       CAST(sum(len(regexp_extract_all(coalesce(body, ''), '[^ \t\n\r\f]+'))
              + len(regexp_extract_all(coalesce(title, ''), '[^ \t\n\r\f]+'))
              + len(regexp_extract_all(coalesce(selftext, ''), '[^ \t\n\r\f]+'))) AS BIGINT) AS words
FROM cohort_lines GROUP BY kind, cohort
