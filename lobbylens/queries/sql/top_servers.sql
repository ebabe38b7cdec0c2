SELECT feed, server_name, peak AS online_players, rank,
    row_number() OVER (PARTITION BY feed ORDER BY rank DESC)::INTEGER AS display_pos
FROM server_peaks WHERE rank <= 10
