WITH owned AS (
    SELECT *, max(line_no) FILTER (info IN ('No activity', 'Activity found'))
        OVER (PARTITION BY feed, log_id ORDER BY line_no) AS start
    FROM records
),
logged AS (
    SELECT log_id, start, feed, arg_min(ts, line_no) AS poll_ts,
        arg_min(info, line_no) = 'Activity found' AS active,
        arg_min(name, line_no) FILTER (players IS NOT NULL) AS top_server,
        arg_min(players, line_no) FILTER (players IS NOT NULL) AS counted,
        count(*) FILTER (info = 'Sending alert') > 0 AS alerted, count(error) > 0 AS failed
    FROM owned WHERE start IS NOT NULL GROUP BY feed, log_id, start
)
SELECT log_id, start AS line_no, feed, poll_ts, active, top_server,
    if(active, counted, coalesce(counted, 0)) AS top_players, alerted, failed
FROM logged
