SELECT feed, month, peak AS online_players,
    row_number() OVER (PARTITION BY feed ORDER BY month)::INTEGER AS display_pos
FROM month_peaks
