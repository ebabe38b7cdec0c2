WITH subscriptions AS (
    SELECT DISTINCT feed, lower(trim(unnest(string_split(recipients, ',')), ' ')) AS recipient
    FROM feeds
)
SELECT recipient, day, count(*) AS alerts, count(DISTINCT feed) AS alerting_feeds,
    max(top_players) AS best_players, first(feed ORDER BY top_players DESC, feed) AS best_feed
FROM alerts JOIN subscriptions USING (feed) WHERE recipient <> '' GROUP BY recipient, day
