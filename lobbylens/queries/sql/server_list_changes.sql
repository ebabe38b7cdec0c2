WITH steps AS (
    SELECT poll_id, feed, poll_ts,
        lag(poll_id) OVER (PARTITION BY feed ORDER BY poll_ts, poll_id) AS earlier_id
    FROM polls
),
earlier AS (
    SELECT steps.poll_id, name, players FROM steps JOIN servers ON servers.poll_id = earlier_id
),
changes AS (
    SELECT poll_id, name, if(e.players IS NULL, 'appeared', 'vanished') AS change,
        coalesce(s.players, e.players) AS players
    FROM servers s FULL JOIN earlier e USING (poll_id, name)
    WHERE s.players IS NULL OR e.players IS NULL
)
SELECT poll_id, name, feed, poll_ts, change, players FROM changes JOIN steps USING (poll_id)
