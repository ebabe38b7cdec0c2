SELECT poll_id, polls.feed, polls.poll_ts, pos, name, players
FROM polls LEFT JOIN entries USING (poll_id)
