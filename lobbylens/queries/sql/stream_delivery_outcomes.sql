SELECT a.log_id, a.line_no, a.feed, a.ts AS sent_ts, f.ts AS failed_ts,
    trim(f.error[17:], ' ') AS error
FROM (FROM records WHERE info = 'Sending alert') a
LEFT JOIN (FROM records WHERE starts_with(error, 'Delivery failed:')) f
    ON f.feed = a.feed AND f.log_id = a.log_id AND f.line_no > a.line_no
    AND f.ts BETWEEN a.ts AND a.ts + INTERVAL 180 SECOND
QUALIFY row_number() OVER (PARTITION BY a.log_id, a.line_no ORDER BY f.line_no) = 1
