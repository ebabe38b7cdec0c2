WITH marked AS (
    SELECT *, poll_ts > INTERVAL 900 SECOND
        + lag(poll_ts) OVER (PARTITION BY feed, name ORDER BY poll_ts) AS opens
    FROM servers WHERE players > 0
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY feed, name ORDER BY poll_ts) AS number
    FROM marked
)
SELECT feed, name, min(poll_ts) AS start_ts, max(poll_ts) AS end_ts, count(*) AS sightings,
    max(players) AS peak
FROM numbered GROUP BY feed, name, number
