WITH slots AS (
    SELECT feed, isodow(ts)::INTEGER AS weekday, hour(ts)::INTEGER AS hour, count(*) AS readings,
        count(*) FILTER (players > 10) AS busy_readings, busy_readings / count(*) AS busy_share
    FROM readings GROUP BY 1, 2, 3 HAVING count(*) >= 6 AND busy_readings > 0
)
SELECT *, row_number()
    OVER (PARTITION BY feed ORDER BY busy_share DESC, readings DESC, weekday, hour)::INTEGER AS rank
FROM slots QUALIFY rank <= 5
