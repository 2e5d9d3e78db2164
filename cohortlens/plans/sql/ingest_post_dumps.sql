SELECT post_id, kind, month, author, community, epoch AS created_utc,
       make_timestamp(epoch * 1000000) AS created_at, score, body, title, selftext
FROM timed
