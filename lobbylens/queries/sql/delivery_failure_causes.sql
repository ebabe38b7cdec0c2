SELECT date_trunc('month', ts)::DATE AS month_start,
    regexp_replace(
        regexp_replace(lower(trim(error[17:], ' ')), '[a-z0-9._+-]+@[a-z0-9.-]+', '<address>', 'g'),
        '[0-9]+', '#', 'g') AS cause,
    count(*) AS failures, count(DISTINCT feed) AS affected_feeds,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM records WHERE starts_with(error, 'Delivery failed:') GROUP BY ALL
