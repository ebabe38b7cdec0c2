WITH RECURSIVE chosen AS (
    SELECT poll_id, feed, poll_ts, top_players, 1 AS alert_no FROM alerts WHERE asked = 1
    UNION ALL
    SELECT t.poll_id, t.feed, t.poll_ts, t.top_players, alert_no + 1
    FROM chosen c JOIN tops t ON t.feed = c.feed AND t.day = c.poll_ts::DATE
    WHERE alert_no < 4 AND t.top_players > 10 AND t.poll_ts >= c.poll_ts + INTERVAL 3600 SECOND
    QUALIFY row_number() OVER (PARTITION BY c.poll_id ORDER BY t.poll_ts, t.poll_id) = 1
)
SELECT * FROM chosen
