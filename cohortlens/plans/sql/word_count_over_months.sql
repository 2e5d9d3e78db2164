, monthly AS (
    SELECT kind, cohort, month,
           sum(len(regexp_extract_all(coalesce(body, ''), '[^ \t\n\r\f]+'))
             + len(regexp_extract_all(coalesce(title, ''), '[^ \t\n\r\f]+'))
             + len(regexp_extract_all(coalesce(selftext, ''), '[^ \t\n\r\f]+'))) AS words
    FROM cohort_lines GROUP BY kind, cohort, month
)
SELECT kind, cohort,
       CAST(coalesce(sum(words) FILTER (WHERE month IN (SELECT month FROM trend_months)), 0) AS BIGINT) AS words
FROM monthly GROUP BY kind, cohort
