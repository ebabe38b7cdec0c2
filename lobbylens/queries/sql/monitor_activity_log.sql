SELECT poll_id, seq, feed, line FROM monitor_lines
