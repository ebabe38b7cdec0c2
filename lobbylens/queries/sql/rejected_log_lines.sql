SELECT log_id, line_no, feed, line, reason FROM checked_lines WHERE reason IS NOT NULL
