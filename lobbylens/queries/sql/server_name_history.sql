WITH marked AS (
    SELECT *, name IS DISTINCT FROM
        lag(name) OVER (PARTITION BY addr ORDER BY poll_ts, poll_id, pos) AS renamed
    FROM entries WHERE addr IS NOT NULL
),
numbered AS (
    SELECT *, (count(*) FILTER (renamed)
        OVER (PARTITION BY addr ORDER BY poll_ts, poll_id, pos))::INTEGER AS version
    FROM marked
)
SELECT addr, version, name, min(poll_ts) AS valid_from,
    lead(valid_from) OVER (PARTITION BY addr ORDER BY version) AS valid_to, count(*) AS sightings
FROM numbered GROUP BY addr, version, name
