SELECT feed, last_seen, resumed, date_diff('second', last_seen, resumed) AS gap_seconds,
    (gap_seconds + 150) // 300 - 1 AS missed_polls
FROM (
    SELECT feed, lag(ts) OVER (PARTITION BY feed ORDER BY ts) AS last_seen, ts AS resumed
    FROM timed_lines
)
WHERE gap_seconds > 900
