WITH lengths AS (
    SELECT poll_id, least(300, date_sub('second', poll_ts,
        lead(poll_ts) OVER (PARTITION BY feed ORDER BY poll_ts, poll_id))) AS seconds
    FROM polls
)
SELECT feed, name, sum(seconds)::BIGINT AS listed_seconds,
    sum(seconds * players)::BIGINT AS player_seconds,
    rank() OVER (PARTITION BY feed ORDER BY player_seconds DESC)::INTEGER AS rank
FROM servers JOIN lengths USING (poll_id) GROUP BY feed, name
