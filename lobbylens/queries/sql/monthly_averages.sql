WITH months AS (
    SELECT feed, date_trunc('month', ts)::DATE AS month_start, count(*) AS readings,
        avg(players) AS mean_players, median(players) AS median_players, max(players) AS peak
    FROM readings GROUP BY ALL
)
SELECT m.*, p.mean_players AS previous_month_mean, y.mean_players AS previous_year_mean
FROM months m
LEFT JOIN months p ON p.feed = m.feed AND p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.feed = m.feed AND y.month_start = m.month_start - INTERVAL 12 MONTH
