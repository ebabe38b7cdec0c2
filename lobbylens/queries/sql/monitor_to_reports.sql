WITH new_lines AS (
    SELECT feed, unnest(regexp_split_to_array(line, '\r\n|\r|\n')) AS line FROM monitor_lines
),
new_activity AS (
    SELECT feed, try_strptime(line[1:10] || ' ' || line[12:13], '%Y-%m-%d %H') AS ts,
        coalesce(try_cast(regexp_extract(line, ':[\s\v]*(\d+)$', 1) AS BIGINT), 0) AS players,
        coalesce(nullif(regexp_extract(line, '- INFO - ([^:]+) :', 1), ''), '0') AS name
    FROM new_lines WHERE regexp_matches(line, '^\d{4}-\d\d-\d\d.([01]\d|2[0-3])') AND year(ts) > 0
),
whole AS (
    SELECT feed, day_of_week, hour, month, online_players AS players, server_name FROM activity
    UNION ALL
    SELECT feed, dayname(ts), strftime(ts, '%-I %p'), monthname(ts), players, name FROM new_activity
)
SELECT feed, 'heatmap' AS report, shown || ' ' || hour AS label,
    max(if(day_of_week = shown, players, 0)) AS peak
FROM whole, unnest(
    ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS t(shown)
GROUP BY ALL
UNION ALL
SELECT feed, 'months', month, max(players) FROM whole GROUP BY feed, month
UNION ALL
SELECT feed, 'top_servers', server_name, max(players) AS peak
FROM whole WHERE players > 0 GROUP BY feed, server_name
QUALIFY row_number() OVER (PARTITION BY feed ORDER BY peak DESC, server_name) <= 10
