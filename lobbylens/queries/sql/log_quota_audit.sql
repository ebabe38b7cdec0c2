SELECT feed, log_id, ts::DATE AS day, count(*) FILTER (players > 10) AS eligible_polls,
    least(eligible_polls, 4) AS expected_alerts, max(sent) AS logged_alerts,
    CASE WHEN logged_alerts > expected_alerts THEN 'over'
        WHEN logged_alerts < expected_alerts THEN 'under' ELSE 'ok' END AS verdict,
    count(*) FILTER (info = 'Alert limit of 4 reached.' AND sent < 4) AS early_limit_notices
FROM (
    SELECT *, count(*) FILTER (info = 'Sending alert')
        OVER (PARTITION BY feed, log_id, ts::DATE ORDER BY line_no) AS sent
    FROM records
)
GROUP BY feed, log_id, ts::DATE
