SELECT feed, greatest(sent, least(4, coalesce(sent, 0) + coalesce(asked, 0)))
    || chr(10) || day || chr(10) AS content
FROM (SELECT feed, day, max(asked) AS asked FROM queued GROUP BY ALL)
FULL JOIN counters USING (feed, day)
QUALIFY 1 = row_number() OVER (PARTITION BY feed ORDER BY asked IS NULL, day DESC)
