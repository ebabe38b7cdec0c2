WITH named AS (
    SELECT activity.feed, server_name AS reported_name, online_players,
        CASE WHEN regexp_full_match(line[20:], '(?s) - INFO - .* : \d+')
            THEN regexp_replace(line[30:], ' : \d+$', '') END AS true_name
    FROM activity JOIN lines USING (log_id, line_no) WHERE online_players > 0
)
SELECT feed,
    CASE WHEN true_name IS NULL THEN 'false_count' WHEN reported_name = '0' THEN 'name_lost'
        ELSE 'name_cut' END AS kind,
    reported_name, true_name, count(*) AS lines, max(online_players) AS peak
FROM named WHERE reported_name IS DISTINCT FROM true_name GROUP BY ALL
