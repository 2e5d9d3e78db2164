, per_kind AS (
    SELECT author, kind, coalesce(sum(score), 0) AS s
    FROM cohort_lines WHERE cohort = 'flagged' GROUP BY author, kind
), combined AS (
    SELECT author,
           CAST(coalesce(sum(s) FILTER (WHERE kind = 'comment'), 0) AS BIGINT) AS comment_score,
           CAST(coalesce(sum(s) FILTER (WHERE kind = 'submission'), 0) AS BIGINT) AS submission_score,
           CAST(sum(s) AS BIGINT) AS score
    FROM per_kind GROUP BY author
)
SELECT row_number() OVER (ORDER BY score DESC, author ASC) AS rank,
       author, comment_score, submission_score, score
FROM combined
