, counts AS (
    SELECT kind, month, community, count(*) AS n
    FROM cohort_lines WHERE cohort = 'flagged' GROUP BY kind, month, community
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY kind, month ORDER BY n DESC, community COLLATE "C" ASC) AS rank,
           sum(n) OVER (PARTITION BY kind) AS total
    FROM counts
)
SELECT kind, month, CAST(rank AS INTEGER) AS rank, community, n, 100.0 * n / total AS pct
FROM ranked WHERE rank <= 25
