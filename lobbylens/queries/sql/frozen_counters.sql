WITH marked AS (
    SELECT *, players = lag(players) OVER w
        AND poll_ts <= lag(poll_ts) OVER w + INTERVAL 900 SECOND AS continues
    FROM servers WINDOW w AS (PARTITION BY feed, name ORDER BY poll_ts, poll_id)
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT true)
        OVER (PARTITION BY feed, name ORDER BY poll_ts, poll_id) AS run
    FROM marked
)
SELECT feed, name, min(poll_ts) AS start_ts, max(poll_ts) AS end_ts, players, count(*) AS sightings
FROM numbered WHERE players > 10 GROUP BY feed, name, run, players
HAVING end_ts >= start_ts + INTERVAL 3600 SECOND
