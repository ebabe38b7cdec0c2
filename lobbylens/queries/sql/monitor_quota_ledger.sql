SELECT feed, day,
    if(saved >= 4, saved, least(4, coalesce(saved, 0) + coalesce(asked, 0))) AS sent,
    day = max(day) OVER (PARTITION BY feed) AS is_current
FROM (SELECT feed, day, max(asked) AS asked FROM queued GROUP BY ALL)
FULL JOIN (SELECT feed, day, sent AS saved FROM counters) USING (feed, day)
