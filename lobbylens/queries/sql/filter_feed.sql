SELECT DISTINCT poll_id, feed, poll_ts, body
FROM poll_responses JOIN feeds USING (feed)
WHERE app_id = 91000000 AND map_name = 'kite_derby_v3'
