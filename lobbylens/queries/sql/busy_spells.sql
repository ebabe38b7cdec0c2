WITH moments AS (SELECT feed, ts, max(players) AS players FROM readings GROUP BY ALL),
marked AS (
    SELECT *, lag(players) OVER w > 10 AND ts <= lag(ts) OVER w + INTERVAL 900 SECOND AS continues
    FROM moments WINDOW w AS (PARTITION BY feed ORDER BY ts)
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT true) OVER (PARTITION BY feed ORDER BY ts) AS spell
    FROM marked WHERE players > 10
)
SELECT feed, min(ts) AS start_ts, max(ts) AS end_ts,
    date_diff('second', start_ts, end_ts) AS seconds, count(*) AS moments, max(players) AS peak
FROM numbered GROUP BY feed, spell
