SELECT feed, landed_ts AS last_landed_ts, landed_ts + INTERVAL 30 MINUTE AS alarm_ts,
    lead(landed_ts) OVER (PARTITION BY feed ORDER BY landed_ts) AS resumed_ts
FROM poll_responses
QUALIFY coalesce(resumed_ts, max(landed_ts) OVER ()) > alarm_ts
