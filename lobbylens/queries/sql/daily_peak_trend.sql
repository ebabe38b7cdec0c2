WITH days AS (SELECT feed, ts::DATE AS day, max(players) AS peak FROM readings GROUP BY ALL),
calendar AS (
    SELECT feed, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM days GROUP BY feed
)
SELECT feed, day, peak, max(peak) OVER (w ROWS 6 PRECEDING) AS peak_7d,
    avg(peak) OVER (w ROWS 6 PRECEDING) AS mean_peak_7d, max(peak) OVER w AS record_peak,
    coalesce(peak, 0) > coalesce(
        max(peak) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS new_record
FROM calendar LEFT JOIN days USING (feed, day)
WINDOW w AS (PARTITION BY feed ORDER BY day)
