WITH live AS (
    SELECT poll_id, feed, poll_ts, top_players FROM arrivals WHERE top_players > 10 AND NOT late
    QUALIFY row_number() OVER (PARTITION BY feed, day ORDER BY poll_ts, poll_id) <= 4
),
due AS (SELECT poll_id, feed, poll_ts, top_players FROM alerts)
SELECT *, 'missed' AS difference FROM (FROM due EXCEPT FROM live)
UNION ALL SELECT *, 'extra' FROM (FROM live EXCEPT FROM due)
