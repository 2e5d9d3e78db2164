SELECT author, CAST(coalesce(sum(score), 0) AS BIGINT) AS score FROM lines GROUP BY author
