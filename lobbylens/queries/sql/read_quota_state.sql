SELECT feed, file_id, coalesce(sent, 0) AS sent, day, unreadable_files
FROM (SELECT feed, count(*) - count(day) AS unreadable_files FROM counter_files GROUP BY feed)
LEFT JOIN counters USING (feed)
