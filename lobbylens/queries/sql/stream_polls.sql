SELECT poll_id, feed, poll_ts, top_players > 0 AS active, top_server, top_players FROM tops
