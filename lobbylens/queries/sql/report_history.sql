WITH dates AS (
    SELECT feed, date AS edition, lead(date) OVER (PARTITION BY feed ORDER BY date) AS next,
        row_number() OVER (PARTITION BY feed ORDER BY date) AS number
    FROM (SELECT DISTINCT feed, date FROM activity)
),
daily AS (
    SELECT feed, date, 'heatmap' AS report, shown || ' ' || hour AS label,
        max(if(day_of_week = shown, online_players, 0)) AS peak
    FROM activity, (SELECT DISTINCT day_of_week AS shown FROM cells) GROUP BY ALL
    UNION ALL SELECT feed, date, 'months', month, max(online_players) FROM activity GROUP BY ALL
    UNION ALL SELECT feed, date, 'top_servers', server_name, max(online_players)
    FROM activity WHERE online_players > 0 GROUP BY ALL
),
editions AS (
    FROM (
        SELECT feed, edition, next, number, report, label, max(peak) AS peak
        FROM dates JOIN daily USING (feed) WHERE date <= edition GROUP BY ALL
    )
    QUALIFY report <> 'top_servers'
        OR row_number() OVER (PARTITION BY feed, edition, report ORDER BY peak DESC, label) <= 10
)
SELECT feed, report, label, min(edition) AS valid_from, last(next ORDER BY edition) AS valid_to, peak
FROM (
    SELECT *, number - row_number() OVER (PARTITION BY feed, report, label, peak ORDER BY edition) AS run
    FROM editions
)
GROUP BY feed, report, label, peak, run
