SELECT from_feed, to_feed, count(*) AS moves, count(DISTINCT addr) AS servers,
    count(*) / sum(count(*)) OVER (PARTITION BY from_feed) AS share,
    avg(players_before) AS mean_players_before, avg(players_after) AS mean_players_after
FROM moves GROUP BY from_feed, to_feed
