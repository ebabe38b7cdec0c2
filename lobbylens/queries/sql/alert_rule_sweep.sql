WITH days AS (
    SELECT feed, day, threshold, daily_limit, count(*) FILTER (top_players > threshold) AS eligible
    FROM tops, unnest([5, 10, 15, 20]) AS t(threshold), unnest([1, 2, 4, 8]) AS l(daily_limit)
    GROUP BY ALL
)
SELECT feed, threshold, daily_limit, sum(eligible)::BIGINT AS eligible_polls,
    sum(least(eligible, daily_limit))::BIGINT AS alerts,
    count(*) FILTER (eligible > 0) AS alert_days,
    count(*) FILTER (eligible > daily_limit) AS capped_days
FROM days GROUP BY feed, threshold, daily_limit
