, per_author AS (
    SELECT cohort, author,
           bool_or(kind = 'comment') AS c, bool_or(kind = 'submission') AS s
    FROM cohort_lines GROUP BY cohort, author
), segs AS (
    SELECT cohort, CASE WHEN c AND s THEN 'both' WHEN c THEN 'comment_only' ELSE 'submission_only' END AS segment
    FROM per_author
), grid AS (
    SELECT DISTINCT p.cohort, g.segment
    FROM per_author p, (VALUES ('comment_only'), ('submission_only'), ('both')) g(segment)
), counted AS (
    SELECT g.cohort, g.segment, (SELECT count(*) FROM segs x WHERE x.cohort = g.cohort AND x.segment = g.segment) AS authors
    FROM grid g
)
SELECT cohort, segment, CAST(authors AS BIGINT) AS authors,
       100.0 * authors / sum(authors) OVER (PARTITION BY cohort) AS pct
FROM counted
