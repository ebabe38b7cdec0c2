WITH written AS (
    SELECT *, row_number() OVER (ORDER BY poll_id, seq, place) AS line_no
    FROM (
        SELECT poll_id, seq, feed, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS place
        FROM (
            SELECT poll_id, seq, feed, regexp_split_to_array(CASE WHEN seq = 1 THEN line
                ELSE line[:29] || CASE line[30:] WHEN 'No activity' THEN 'All quiet :|'
                    WHEN 'Activity found' THEN 'Crowd spotted'
                    WHEN 'Sending alert' THEN 'Mail on its way'
                    ELSE 'No mail (limit 4).' END END, '\r\n|\r|\n') AS pieces
            FROM monitor_lines
        )
    )
),
owned AS (
    SELECT feed, line_no, try_cast(line[:19] AS TIMESTAMP) AS ts, line[30:] AS info,
        regexp_replace(info, ' : \d{1,9}$', '') AS name,
        try_cast(regexp_extract(info, ' : (\d{1,9})$', 1) AS BIGINT) AS players,
        max(line_no) FILTER (info IN ('All quiet :|', 'Crowd spotted')) OVER (ORDER BY line_no) AS start
    FROM written WHERE regexp_matches(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d - INFO - ')
)
SELECT feed, arg_min(ts, line_no) AS poll_ts, arg_min(info, line_no) AS message,
    message = 'Crowd spotted' AS active,
    arg_min(name, line_no) FILTER (players IS NOT NULL) AS top_server,
    coalesce(arg_min(players, line_no) FILTER (players IS NOT NULL), if(active, NULL, 0)) AS top_players,
    count(*) FILTER (info = 'Mail on its way') > 0 AS alerted
FROM owned GROUP BY feed, start
