SELECT poll_id, feed, poll_ts, top_server, top_players,
    CASE WHEN top_players = 0 THEN 'idle' WHEN top_players <= 10 THEN 'below_threshold'
        WHEN asked <= 4 THEN 'alert' ELSE 'quota_exhausted' END AS decision,
    least(asked, 4) AS sent_after
FROM queued
