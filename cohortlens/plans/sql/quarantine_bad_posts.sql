SELECT kind, post_id, dump, raw_created_utc,
       CASE WHEN raw_created_utc IS NULL OR raw_created_utc = '' THEN 'missing_time' ELSE 'bad_time' END AS reason
FROM lines
WHERE NOT regexp_full_match(coalesce(raw_created_utc, ''), '[0-9]{1,12}')
