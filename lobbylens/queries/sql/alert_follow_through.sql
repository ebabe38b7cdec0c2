WITH followed AS (
    SELECT a.poll_id, a.feed, a.poll_ts, a.top_server, a.top_players, t.poll_id AS later_poll_id
    FROM alerts a LEFT JOIN tops t ON t.feed = a.feed
        AND t.poll_ts BETWEEN a.poll_ts + INTERVAL 30 MINUTE AND a.poll_ts + INTERVAL 45 MINUTE
    QUALIFY row_number() OVER (PARTITION BY a.poll_id ORDER BY t.poll_ts, t.poll_id) = 1
)
SELECT f.*, players AS later_players,
    CASE WHEN later_poll_id IS NULL THEN 'unseen' WHEN players IS NULL THEN 'gone'
        WHEN players > 10 THEN 'busy' ELSE 'faded' END AS outcome
FROM followed f LEFT JOIN servers s ON s.poll_id = later_poll_id AND name = top_server
