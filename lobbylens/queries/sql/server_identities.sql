WITH RECURSIVE known_as AS (
    SELECT addr, name, max(players) AS peak FROM entries WHERE addr IS NOT NULL GROUP BY ALL
),
ambiguous AS (SELECT name FROM entries GROUP BY poll_id, name HAVING count(DISTINCT addr) > 1),
links AS (
    SELECT a.addr, b.addr AS other FROM known_as a JOIN known_as b USING (name)
    WHERE name <> '' AND name NOT IN (FROM ambiguous)
),
reach AS (
    SELECT addr, addr AS other FROM known_as
    UNION
    SELECT reach.addr, links.other FROM reach JOIN links ON links.addr = reach.other
)
SELECT reach.addr, min(other) AS identity, count(DISTINCT other) AS addresses, max(peak) AS peak
FROM reach JOIN known_as ON known_as.addr = other GROUP BY reach.addr
