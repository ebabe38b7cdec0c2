WITH listed AS (SELECT DISTINCT feed, name, date_trunc('week', day)::DATE AS week FROM entries),
cohorts AS (SELECT feed, name, min(week) AS cohort_week FROM listed GROUP BY ALL),
weeks AS (SELECT DISTINCT feed, date_trunc('week', day)::DATE AS week FROM polls)
SELECT c.feed, cohort_week, ((w.week - cohort_week) // 7)::INTEGER AS weeks_later,
    count(*) AS cohort_size, count(l.name) AS retained, retained / cohort_size AS retention
FROM cohorts c JOIN weeks w ON w.feed = c.feed AND w.week >= cohort_week
LEFT JOIN listed l ON l.feed = c.feed AND l.name = c.name AND l.week = w.week
GROUP BY 1, 2, 3
