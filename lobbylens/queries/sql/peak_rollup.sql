SELECT CASE grouping(app_id, feed) WHEN 0 THEN 'feed' WHEN 1 THEN 'game' ELSE 'all' END AS level,
    app_id, feed, month_start, count(*) AS readings,
    count(*) FILTER (players > 10) AS busy_readings,
    max(players) AS peak, count(DISTINCT feed) FILTER (players > 0) AS active_feeds
FROM (
    SELECT *, date_trunc('month', ts)::DATE AS month_start
    FROM readings LEFT JOIN feeds USING (feed)
)
GROUP BY ROLLUP (app_id, feed), ROLLUP (month_start) HAVING count(*) > 0
