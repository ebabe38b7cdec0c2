WITH hours AS (
    SELECT feed, date_trunc('hour', ts) AS hour_start, max(players) AS peak
    FROM readings GROUP BY ALL
),
compared AS (
    SELECT h.*, count(*) AS history_days, median(p.peak) AS usual_peak
    FROM hours h JOIN hours p ON p.feed = h.feed AND hour(p.hour_start) = hour(h.hour_start)
        AND date_diff('day', p.hour_start, h.hour_start) BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *,
    CASE WHEN peak > 2 * usual_peak THEN 'surge' WHEN 2 * peak < usual_peak THEN 'slump'
        END AS direction
FROM compared WHERE history_days >= 3 AND abs(peak - usual_peak) > 10 AND direction IS NOT NULL
