SELECT feed, server_name, peak AS online_players FROM server_peaks
