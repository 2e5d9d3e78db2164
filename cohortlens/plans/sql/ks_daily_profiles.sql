, c AS (
    SELECT kind, cohort, utc_date AS slot, count(*) AS n FROM timed_keys GROUP BY 1, 2, 3
), s AS (
    SELECT kind, cohort, 100.0 * n / sum(n) OVER (PARTITION BY kind, cohort) AS v FROM c
), sizes AS (
    SELECT kind, count(*) FILTER (WHERE cohort = 'flagged') AS n1,
           count(*) FILTER (WHERE cohort = 'baseline') AS n2
    FROM s GROUP BY kind HAVING n1 > 0 AND n2 > 0
), pts AS (SELECT DISTINCT kind, v FROM s), d AS (
    SELECT p.kind, z.n1, z.n2,
           max(abs((SELECT count(*) FROM s a WHERE a.kind = p.kind AND a.cohort = 'flagged' AND a.v <= p.v) / z.n1
                 - (SELECT count(*) FROM s b WHERE b.kind = p.kind AND b.cohort = 'baseline' AND b.v <= p.v) / z.n2)) AS d
    FROM pts p JOIN sizes z ON p.kind = z.kind GROUP BY p.kind, z.n1, z.n2
), lam AS (
    SELECT *, (sqrt(n1 * n2 / (n1 + n2)) + 0.12 + 0.11 / sqrt(n1 * n2 / (n1 + n2))) * d AS l FROM d
)
SELECT kind, CAST(n1 AS BIGINT) AS n1, CAST(n2 AS BIGINT) AS n2, d,
       CASE WHEN l < 0.2 THEN 1.0
            ELSE least(1.0, greatest(0.0, 2 * (SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * k * k * l * l))
                                                FROM range(1, 101) r(k)))) END AS p
FROM lam
