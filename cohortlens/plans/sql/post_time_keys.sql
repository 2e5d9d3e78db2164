SELECT kind, post_id, epoch AS created_utc, clock_hour,
       lpad(CAST(clock_hour AS VARCHAR), 2, '0') AS key_hour,
       lpad(CAST(clock_hour AS VARCHAR), 2, '0') || ' ' || strftime(utc_date, '%d %m %Y') AS key_hour_date,
       lpad(CAST(clock_hour AS VARCHAR), 2, '0') || ' ' || strftime(utc_date, '%m %Y') AS key_hour_month,
       strftime(utc_date, '%d %m %Y') AS key_date,
       strftime(utc_date, '%Y %m %d') AS key_ymd
FROM timed_keys
