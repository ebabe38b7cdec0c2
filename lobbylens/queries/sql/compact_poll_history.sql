SELECT feed, if(recent, 'poll', 'hour') AS grain,
    if(recent, poll_ts, date_trunc('hour', poll_ts)) AS start_ts, if(recent, id, NULL) AS poll_id,
    count(*) AS polls, count(*) FILTER (top_players > 10) AS busy_polls,
    try_cast(sum(top_players) AS BIGINT) AS sum_top, max(top_players) AS peak
FROM (SELECT feed, poll_id AS id, poll_ts, top_players, day >= '2024-03-11' AS recent FROM tops)
GROUP BY ALL
