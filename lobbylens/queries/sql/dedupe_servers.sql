SELECT poll_id, name, feed, poll_ts, first_pos, players FROM servers
