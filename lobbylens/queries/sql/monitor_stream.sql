SELECT poll_id, feed, poll_ts, top_players,
    CASE WHEN late THEN 'late' WHEN top_players = 0 THEN 'idle'
        WHEN top_players <= 10 THEN 'below_threshold'
        WHEN asked <= 4 THEN 'alert' ELSE 'quota_exhausted' END AS decision,
    least(asked, 4) AS sent_after
FROM (
    SELECT *, count(*) FILTER (top_players > 10 AND NOT late)
        OVER (PARTITION BY feed, newest_ts::DATE ORDER BY landed_ts, poll_id) AS asked
    FROM arrivals
)
