SELECT poll_id, feed, poll_ts, day,
    list_transform(list[1:50], lambda entry: entry ->> '$.name') AS names,
    list_transform(list[1:50], lambda entry: (entry ->> '$.players')::BIGINT) AS players
FROM polls
