SELECT feed, name, min(poll_ts) AS first_seen, max(poll_ts) AS last_seen, count(*) AS sightings,
    max(players) AS peak, last(players ORDER BY poll_ts, poll_id) AS last_players
FROM servers GROUP BY feed, name
