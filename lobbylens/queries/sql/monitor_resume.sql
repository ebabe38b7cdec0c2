SELECT poll_id, feed, poll_ts, top_players, coalesce(sent, 0) AS carried,
    CASE WHEN top_players = 0 THEN 'idle' WHEN top_players <= 10 THEN 'below_threshold'
        WHEN carried + asked <= 4 THEN 'alert' ELSE 'quota_exhausted' END AS decision,
    carried + least(asked, greatest(4 - carried, 0)) AS sent_after
FROM queued LEFT JOIN counters USING (feed, day)
