SELECT feed, time_bucket(INTERVAL 15 MINUTE, poll_ts) - to_minutes(back) AS window_start,
    count(*) AS polls, count(*) FILTER (top_players > 10) AS busy_polls, max(top_players) AS peak,
    avg(top_players) AS mean_top
FROM tops, unnest([0, 15, 30, 45]) AS t(back) GROUP BY ALL
