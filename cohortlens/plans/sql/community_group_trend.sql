, groups AS (
    SELECT DISTINCT topic, member AS community FROM topic_members WHERE member_type = 'community'
), flagged AS (
    SELECT * FROM cohort_lines WHERE cohort = 'flagged'
), totals AS (
    SELECT kind, count(*) AS total FROM flagged
    WHERE month IN (SELECT month FROM trend_months) GROUP BY kind
), counts AS (
    SELECT f.kind, f.month, g.topic, count(*) AS n
    FROM flagged f JOIN groups g ON f.community = g.community GROUP BY 1, 2, 3
)
SELECT k.kind, t.period, t.month, g.topic, coalesce(x.n, 0) AS n,
       CASE WHEN coalesce(tt.total, 0) = 0 THEN NULL ELSE coalesce(x.n, 0) / tt.total END AS freq
FROM (VALUES ('comment'), ('submission')) k(kind)
CROSS JOIN trend_months t CROSS JOIN (SELECT DISTINCT topic FROM groups) g
LEFT JOIN counts x ON x.kind = k.kind AND x.month = t.month AND x.topic = g.topic
LEFT JOIN totals tt ON tt.kind = k.kind
