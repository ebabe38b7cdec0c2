SELECT feed, hour,
    max(peak) FILTER (day_of_week = 'Monday') AS monday,
    max(peak) FILTER (day_of_week = 'Tuesday') AS tuesday,
    max(peak) FILTER (day_of_week = 'Wednesday') AS wednesday,
    max(peak) FILTER (day_of_week = 'Thursday') AS thursday,
    max(peak) FILTER (day_of_week = 'Friday') AS friday,
    max(peak) FILTER (day_of_week = 'Saturday') AS saturday,
    max(peak) FILTER (day_of_week = 'Sunday') AS sunday,
    row_number() OVER (PARTITION BY feed ORDER BY hour DESC)::INTEGER AS display_pos
FROM cells GROUP BY feed, hour
