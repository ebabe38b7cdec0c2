WITH offers AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, poll_ts) + to_minutes(ahead) AS mark_ts
    FROM totals, unnest([0, 5, 10, 15]) AS t(ahead)
    WHERE poll_ts <= mark_ts AND poll_ts > mark_ts - INTERVAL 15 MINUTE
    QUALIFY row_number() OVER (PARTITION BY feed, mark_ts ORDER BY poll_ts DESC, poll_id DESC) = 1
)
SELECT app_id, mark_ts, count(*) AS reporting_feeds, sum(total)::BIGINT AS players
FROM offers JOIN feeds USING (feed) GROUP BY ALL
