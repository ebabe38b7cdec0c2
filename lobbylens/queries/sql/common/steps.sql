-- Responses, polls and their servers
decoded AS (
    SELECT *,
        CASE WHEN json_type(document, '$.response.servers') = 'ARRAY'
            THEN json_extract(document, '$.response.servers[*]') END AS list
    FROM (
        -- DuckDB also takes NaN and Infinity for numbers.
        SELECT DISTINCT *, CASE WHEN json_valid(body) AND NOT regexp_matches(
            regexp_replace(body, '"([^"\\]|\\.)*"', '', 'g'), '(?i)nan|inf') THEN body END AS document
        FROM poll_responses
    )
),
responses AS (
    SELECT poll_id, feed, poll_ts, landed_ts, poll_ts::DATE AS day, list,
        list IS NOT NULL AND len(list) = len(list_filter(list, lambda entry:
            json_type(entry, '$.name') = 'VARCHAR'
            AND json_type(entry, '$.players') IN ('BIGINT', 'UBIGINT')
            AND try_cast(entry ->> '$.players' AS BIGINT) IS NOT NULL)) AS valid
    FROM decoded
),
polls AS (SELECT * FROM responses WHERE valid),
all_entries AS (
    SELECT poll_id, feed, poll_ts, day, (place - 1)::INTEGER AS pos, entry ->> '$.name' AS name,
        (entry ->> '$.players')::BIGINT AS players,
        CASE WHEN json_type(entry, '$.addr') = 'VARCHAR' THEN entry ->> '$.addr' END AS addr
    FROM (SELECT *, unnest(list) AS entry, generate_subscripts(list, 1) AS place FROM polls)
),
entries AS (SELECT * FROM all_entries WHERE pos < 50),
servers AS (
    SELECT poll_id, name, feed, poll_ts, min(pos) AS first_pos, arg_max(players, pos) AS players
    FROM entries GROUP BY ALL
),
tops AS (
    SELECT p.poll_id, p.feed, p.poll_ts, landed_ts, day, name AS top_server,
        coalesce(players, 0) AS top_players
    FROM polls p LEFT JOIN servers s ON s.poll_id = p.poll_id AND players > 0
    QUALIFY row_number() OVER (PARTITION BY p.poll_id ORDER BY players DESC, first_pos) = 1
),
totals AS (
    SELECT p.poll_id, p.feed, p.poll_ts, coalesce(sum(players), 0)::BIGINT AS total,
        count(*) FILTER (players > 0) AS occupied
    FROM polls p LEFT JOIN servers USING (poll_id) GROUP BY ALL
),
moves AS (
    SELECT addr, lag(feed) OVER seen AS from_feed, feed AS to_feed,
        lag(players) OVER seen AS players_before, players AS players_after
    FROM entries WHERE addr IS NOT NULL
    WINDOW seen AS (PARTITION BY addr ORDER BY poll_ts, poll_id, pos)
    QUALIFY from_feed <> to_feed
),

-- The quota
queued AS (
    SELECT *, count(*) FILTER (top_players > 10)
        OVER (PARTITION BY feed, day ORDER BY poll_ts, poll_id) AS asked
    FROM tops
),
alerts AS (SELECT * FROM queued WHERE top_players > 10 AND asked <= 4),
arrivals AS (
    SELECT *, max(poll_ts) OVER landed AS newest_ts,
        coalesce(poll_ts <= max(poll_ts)
            OVER (landed ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
    FROM tops
    WINDOW landed AS (PARTITION BY feed ORDER BY landed_ts, poll_id)
),
counter_files AS (
    SELECT *, try_cast(regexp_extract(content, '^\d+') AS BIGINT) AS sent,
        CASE WHEN regexp_full_match(content, '\d{1,9}\r?\n\d{4}-\d\d-\d\d(\r?\n)?')
            THEN try_cast(regexp_extract(content, '\d{4}-\d\d-\d\d') AS DATE) END AS day
    FROM quota_files
),
counters AS (
    SELECT feed, file_id, sent, day FROM counter_files WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed ORDER BY saved_ts DESC, file_id DESC) = 1
),
monitor_lines AS (
    SELECT poll_id, (generate_subscripts(texts, 1) - 1)::INTEGER AS seq, feed,
        strftime(poll_ts, '%Y-%m-%d %H:%M:%S') || ' - INFO - ' || unnest(texts) AS line
    FROM (
        SELECT *, CASE WHEN top_players = 0 THEN ['No activity'] ELSE [
            'Activity found',
            top_server || ' : ' || top_players,
            if(top_players > 10 AND asked <= 4, 'Sending alert', 'Alert limit of 4 reached.')
        ] END AS texts
        FROM queued
    )
),

-- The log, read strictly
lines AS (SELECT DISTINCT * FROM activity_log),
timed_lines AS (
    SELECT *, try_cast(line[1:19] AS TIMESTAMP) AS ts FROM lines
    WHERE regexp_matches(line, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND year(ts) > 0
),
records AS (
    SELECT log_id, line_no, feed, ts,
        CASE WHEN line[20:29] = ' - INFO - ' THEN line[30:] END AS info,
        CASE WHEN line[20:30] = ' - ERROR - ' THEN line[31:] END AS error,
        regexp_replace(info, ' : \d{1,9}$', '') AS name,
        try_cast(regexp_extract(info, ' : (\d{1,9})$', 1) AS BIGINT) AS players
    FROM timed_lines WHERE coalesce(info, error) IS NOT NULL
),
readings AS (
    SELECT feed, ts, coalesce(players, 0) AS players FROM records
    WHERE players IS NOT NULL OR info = 'No activity'
),

-- The log, read as the reports do
checked_lines AS (
    SELECT *, try_cast(line[1:10] AS DATE) AS date,
        CASE WHEN NOT regexp_matches(line, '^\d{4}-\d\d-\d\d') OR coalesce(year(date), 0) = 0
                THEN 'bad_date'
            WHEN NOT regexp_full_match(line[12:13], '[01]\d|2[0-3]') THEN 'bad_hour' END AS reason
    FROM lines WHERE trim(line, ' ') <> ''
),
activity AS (
    SELECT log_id, line_no, feed, date, dayname(date) AS day_of_week,
        strftime(date + to_hours(try_cast(line[12:13] AS INTEGER)), '%-I %p') AS hour,
        monthname(date) AS month,
        coalesce(try_cast(regexp_extract(line, ':[\s\v]*(\d+)$', 1) AS BIGINT), 0)
            AS online_players,
        CASE WHEN online_players > 0
            THEN coalesce(nullif(regexp_extract(line, '- INFO - ([^:]+) :', 1), ''), '0')
            END AS server_name
    FROM checked_lines WHERE reason IS NULL
),
cells AS (
    SELECT feed, hour, shown AS day_of_week, max(if(day_of_week = shown, online_players, 0)) AS peak
    FROM activity, unnest(
        ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']) AS t(shown)
    GROUP BY feed, hour, shown
),
server_peaks AS (
    SELECT feed, server_name, max(online_players) AS peak,
        row_number() OVER (PARTITION BY feed ORDER BY peak DESC, server_name)::INTEGER AS rank
    FROM activity WHERE online_players > 0 GROUP BY feed, server_name
),
month_peaks AS (SELECT feed, month, max(online_players) AS peak FROM activity GROUP BY ALL),
reports AS (
    SELECT feed, 'heatmap' AS report, day_of_week || ' ' || hour AS label, peak FROM cells
    UNION ALL SELECT feed, 'top_servers', server_name, peak FROM server_peaks WHERE rank <= 10
    UNION ALL SELECT feed, 'months', month, peak FROM month_peaks
)
