SELECT poll_id, feed, poll_ts, top_players > 0 AS active, top_server, top_players,
    top_players > 10 AS eligible
FROM tops
