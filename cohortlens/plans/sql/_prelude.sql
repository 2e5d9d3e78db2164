-- Common definitions of the reference SQL (DuckDB): every dump line, the
-- cleaned roster, lines with their cohort, and the lines with a valid time.
WITH lines AS (
    SELECT 'comment' AS kind, comment_id AS post_id, dump,
           substr(dump, 4, 7) AS month, coalesce(author, '') AS author,
           coalesce(subreddit, '') AS community, created_utc AS raw_created_utc,
           score, body, CAST(NULL AS VARCHAR) AS title, CAST(NULL AS VARCHAR) AS selftext
    FROM comments
    UNION ALL
    SELECT 'submission', submission_id, dump, substr(dump, 4, 7), coalesce(author, ''),
           coalesce(subreddit, ''), created_utc, score, CAST(NULL AS VARCHAR), title, selftext
    FROM submissions
),
stripped AS (
    SELECT regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t FROM roster
),
names AS (
    SELECT DISTINCT CASE WHEN starts_with(t, 'u/') THEN substr(t, 3) ELSE t END AS author
    FROM stripped
    WHERE (CASE WHEN starts_with(t, 'u/') THEN substr(t, 3) ELSE t END) <> ''
),
cohort_lines AS (
    SELECT l.*, CASE WHEN n.author IS NULL THEN 'baseline' ELSE 'flagged' END AS cohort
    FROM lines l LEFT JOIN names n ON l.author = n.author
),
timed AS (
    SELECT *, CAST(raw_created_utc AS BIGINT) AS epoch,
           DATE '1970-01-01' + CAST(CAST(raw_created_utc AS BIGINT) // 86400 AS INTEGER) AS utc_date,
           CAST((CAST(raw_created_utc AS BIGINT) % 86400) // 3600 AS INTEGER) AS utc_hour
    FROM cohort_lines
    WHERE regexp_full_match(coalesce(raw_created_utc, ''), '[0-9]{1,12}')
),
timed_keys AS (
    SELECT *, CASE WHEN utc_hour = 0 THEN 24 ELSE utc_hour END AS clock_hour,
           strftime(utc_date, '%Y-%m') AS created_month
    FROM timed
),
trend_months AS (
    SELECT DISTINCT period, strftime(m, '%Y-%m') AS month
    FROM study_periods,
         LATERAL (SELECT unnest(generate_series(date_trunc('month', start_date),
                                                date_trunc('month', end_date),
                                                INTERVAL 1 MONTH)) AS m)
    WHERE series = 'monthly'
)
