SELECT log_id, line_no, feed, date, day_of_week, hour, month, online_players, server_name
FROM activity
