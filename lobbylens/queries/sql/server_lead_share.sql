WITH leaders AS (
    SELECT poll_id, top_server, count(top_server) OVER (PARTITION BY feed) AS feed_leads,
        lag(top_server) OVER (PARTITION BY feed ORDER BY poll_ts, poll_id) AS earlier
    FROM tops
)
SELECT feed, name, count(*) AS occupied_polls, count(*) FILTER (name = top_server) AS led_polls,
    led_polls / max(feed_leads) AS lead_share,
    count(*) FILTER (name = top_server AND earlier <> name) AS takeovers
FROM servers JOIN leaders USING (poll_id) WHERE players > 0 GROUP BY feed, name
