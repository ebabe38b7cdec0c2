WITH weeks AS (
    SELECT date_trunc('week', ts)::DATE AS week_start, feed, max(players) AS peak
    FROM readings GROUP BY ALL HAVING count(*) >= 12
)
SELECT w.*, p.peak AS previous_peak, w.peak - p.peak AS gain, row_number()
    OVER (PARTITION BY w.week_start ORDER BY gain DESC, w.peak DESC, w.feed)::INTEGER AS rank
FROM weeks w JOIN weeks p ON p.feed = w.feed AND p.week_start = w.week_start - 7
WHERE gain > 0 QUALIFY rank <= 10
