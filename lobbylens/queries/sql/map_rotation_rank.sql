WITH RECURSIVE nodes AS (
    SELECT feed, count(*) OVER () AS n,
        (SELECT count(*) FROM moves WHERE to_feed = feed) AS moves_in,
        (SELECT count(*) FROM moves WHERE from_feed = feed) AS moves_out
    FROM (SELECT DISTINCT feed FROM polls)
),
shares AS MATERIALIZED (
    SELECT a.feed AS source, b.feed AS target, a.n,
        if(a.moves_out = 0, 1 / a.n, count(addr) / a.moves_out) AS share
    FROM nodes a JOIN nodes b ON true LEFT JOIN moves ON from_feed = a.feed AND to_feed = b.feed
    GROUP BY a.feed, b.feed, a.n, a.moves_out
),
scores AS (
    SELECT feed, 1 / n AS score, 0 AS step FROM nodes
    UNION ALL
    SELECT target, 0.15::DOUBLE / n + 0.85 * sum(score * share), step + 1
    FROM scores JOIN shares ON source = feed WHERE step < 200 GROUP BY target, n, step
)
SELECT feed, score, moves_in, moves_out FROM scores JOIN nodes USING (feed) WHERE step = 200
