SELECT feed, app_id, map_name, poll_id, poll_ts, top_server, top_players,
    max(poll_ts) FILTER (top_players > 10) OVER (PARTITION BY feed) AS last_busy_ts
FROM tops LEFT JOIN feeds USING (feed)
QUALIFY row_number() OVER (PARTITION BY feed ORDER BY poll_ts DESC, poll_id DESC) = 1
