SELECT feed, isodow(poll_ts)::INTEGER AS weekday, hour(poll_ts)::INTEGER AS hour, count(*) AS polls,
    max(total) AS peak_total, avg(total) AS mean_total, max(occupied) AS peak_occupied_servers
FROM totals GROUP BY ALL
