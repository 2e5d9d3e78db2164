, counts AS (
    SELECT kind, cohort, community, count(*) AS n FROM cohort_lines GROUP BY kind, cohort, community
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY kind, cohort ORDER BY n DESC, community COLLATE "C" ASC) AS rank,
           sum(n) OVER (PARTITION BY kind, cohort) AS total
    FROM counts
)
SELECT kind, cohort, CAST(rank AS INTEGER) AS rank, community, n, 100.0 * n / total AS pct
FROM ranked WHERE rank <= 10
