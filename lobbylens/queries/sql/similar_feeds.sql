WITH profiles AS (
    SELECT app_id, feed, isodow(ts) * 24 + hour(ts) AS cell, max(players)::DOUBLE AS peak,
        sqrt(sum(peak * peak) OVER (PARTITION BY feed)) AS norm
    FROM readings JOIN feeds USING (feed) WHERE players > 0 GROUP BY 1, 2, 3
),
pairs AS (
    SELECT a.feed, b.feed AS other_feed, sum(a.peak * b.peak / (a.norm * b.norm)) AS similarity
    FROM profiles a JOIN profiles b USING (app_id, cell) WHERE a.feed <> b.feed GROUP BY ALL
)
SELECT *, row_number()
    OVER (PARTITION BY feed ORDER BY round(similarity, 9) DESC, other_feed)::INTEGER AS rank
FROM pairs QUALIFY rank <= 3
