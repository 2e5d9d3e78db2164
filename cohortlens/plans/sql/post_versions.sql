, held AS (SELECT kind, post_id, month, max(score) AS score FROM timed GROUP BY kind, post_id, month),
compared AS (
    SELECT *, lag(month) OVER w IS NULL OR lag(score) OVER w IS DISTINCT FROM score AS changed
    FROM held WINDOW w AS (PARTITION BY kind, post_id ORDER BY month)
)
SELECT kind, post_id, month AS valid_from, lead(month) OVER (PARTITION BY kind, post_id ORDER BY month) AS valid_to, score
FROM compared WHERE changed
