SELECT feed, day, count(*) AS responses, sum(copies - 1)::BIGINT AS repeats,
    count(*) FILTER (NOT valid) AS rejected,
    count(DISTINCT hour(poll_ts) * 12 + minute(poll_ts) // 5) FILTER (valid) / 288 AS coverage,
    count(*) FILTER (landed_ts > poll_ts + INTERVAL 300 SECOND) AS late,
    floor(max(epoch_us(landed_ts) - epoch_us(poll_ts)) / 1000000)::BIGINT AS max_delay_seconds
FROM responses
JOIN (SELECT poll_id, count(*) AS copies FROM poll_responses GROUP BY poll_id) USING (poll_id)
GROUP BY feed, day
