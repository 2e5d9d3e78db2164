, s AS (
    SELECT kind, cohort, count(*) AS v FROM cohort_lines GROUP BY kind, cohort, author
), edges AS (
    SELECT i AS bin,
           CASE WHEN i - 1 = 49 THEN 1e4 ELSE pow(10, (i - 1) * (4.0 / 49) + 0.0) END AS lower,
           CASE WHEN i = 49 THEN 1e4 ELSE pow(10, i * (4.0 / 49) + 0.0) END AS upper
    FROM range(1, 50) r(i)
), groups AS (SELECT DISTINCT kind, cohort FROM s)
SELECT g.kind, g.cohort, CAST(e.bin AS INTEGER) AS bin, e.lower, e.upper,
       (SELECT count(*) FROM s WHERE s.kind = g.kind AND s.cohort = g.cohort
          AND s.v >= e.lower AND (s.v < e.upper OR (e.bin = 49 AND s.v <= e.upper))) AS n
FROM groups g CROSS JOIN edges e
