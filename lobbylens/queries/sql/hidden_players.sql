WITH fates AS (
    SELECT poll_id, players,
        CASE WHEN pos >= 50 THEN 'cap'
            WHEN pos < max(pos) FILTER (pos < 50) OVER (PARTITION BY poll_id, name) THEN 'name'
            ELSE 'counted' END AS fate
    FROM all_entries
)
SELECT feed, day,
    coalesce(sum(players) FILTER (fate = 'counted'), 0)::BIGINT AS counted_players,
    coalesce(sum(players) FILTER (fate = 'name'), 0)::BIGINT AS lost_to_names,
    coalesce(sum(players) FILTER (fate = 'cap'), 0)::BIGINT AS lost_to_cap,
    count(DISTINCT poll_id) FILTER (players > 10)
        - count(DISTINCT poll_id) FILTER (players > 10 AND fate = 'counted') AS missed_polls
FROM polls LEFT JOIN fates USING (poll_id) GROUP BY feed, day
