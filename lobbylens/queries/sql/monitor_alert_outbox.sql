SELECT poll_id, (generate_subscripts(pieces, 1) - 1)::INTEGER AS recipient_pos, feed, poll_ts,
    unnest(pieces) AS recipient,
    'ACTIVITY: ' || top_server[1:30] || '... has ' || top_players || ' players' AS subject
FROM alerts JOIN (SELECT feed, string_split(recipients, ',') AS pieces FROM feeds) USING (feed)
