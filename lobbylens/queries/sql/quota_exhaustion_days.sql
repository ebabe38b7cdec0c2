SELECT feed, day, min(poll_ts) AS first_alert_ts, max(poll_ts) FILTER (asked = 4) AS exhausted_ts,
    max(top_players) FILTER (asked <= 4) AS alerted_peak, count(*) - 4 AS missed_polls,
    max(top_players) FILTER (asked > 4) AS missed_peak
FROM queued WHERE top_players > 10 GROUP BY feed, day HAVING count(*) >= 4
