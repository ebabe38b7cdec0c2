SELECT feed, hour, day_of_week, peak, peak = 1 AS masked, if(peak > 1, peak::VARCHAR, '') AS label
FROM cells
