SELECT community, cohort, utc_date AS date, count(*) AS posts, count(DISTINCT author) AS authors
FROM timed
WHERE date_diff('month', date_trunc('month', utc_date), CAST(month || '-01' AS DATE)) BETWEEN 0 AND 3
GROUP BY community, cohort, utc_date
