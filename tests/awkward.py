"""Small edge-case tables: ties, gaps at exact thresholds, day boundaries, duplicates and corrupt rows.

All names, addresses and corrupted text here are synthetic test data.
"""

import random
from datetime import datetime, timedelta

from tests.support import at, body

FEEDS = [
    (
        "91000000/kite_derby_v3",
        91000000,
        "kite_derby_v3",
        "a@x.example, B@X.example,a@x.example,",
    ),
    ("91000000/Kite_Derby_v3", 91000000, "Kite_Derby_v3", ""),
    ("91000000/café 50%+=[1]", 91000000, "cafe", " b@x.example "),
    ("007", 7, "digits", None),
    ("8/never_polled", 8, "never_polled", "c@x.example"),
]
POLLED_FEEDS = [feed for feed, *_ in FEEDS[:4]] + ["9/unlisted"]

SERVER_NAMES = [
    "Alpha Base",
    "alpha base",
    " Alpha Base ",
    "Alpha Base 2",
    "",
    "0",
    "EU: Beta",
    "EU : Beta",
    "ends : 7",
    "colon :",
    'fast, "fun" \\ 100%',
    "tab\there",
    "Café Nord",
    "Cafe\u0301 Nord",
    "\U0001fa81" * 31,
    "～ wide",
    "para\u2028graph\u0085",
]
MULTILINE_NAMES = ["two\nlines", "forged\r\n2021-07-04 05:00:00 - INFO - Ghost"]
PLAYER_COUNTS = [0, 0, 1, 5, 10, 11, 11, 12, 16, 21, 40]
POLL_GAP_SECONDS = [
    0,
    1,
    180,
    181,
    300,
    300,
    300,
    300,
    300,
    600,
    899,
    900,
    901,
    1050,
    1800,
    2700,
    3600,
]

BAD_BODIES = [
    None,
    "",
    "<html>busy</html>",
    "null",
    "[]",
    '{"response": {}}',
    '{"response": {"servers": null}}',
    '{"response": {"servers": {"name": "A", "players": 30}}}',
    '{"Response": {"Servers": []}}',
    "{'response': {'servers': []}}",
    body(("A", 30))[:-1],
    body(("A", 30)) + " trailing",
    body(("A", 30)) + ",null] junk",
    body(("A", 30)) + ",{}]",
    body(("A", 30))[:-1] + ', "x": NaN}',
    body(("A", 30)) + "," + body(),
    "[" + body(("A", 30)) + "]",
    body(("A", "30")),
    body(("A", 30.5)),
    body(("A", True)),
    body(("A", None)),
    body(("A", 10**19)),
    body((7, 30)),
    body((["A"], 30)),
    body((None, 30)),
    body({"players": 30}),
    body(("A", 30), None),
    body(("A", 30), 5),
    body(*[("A", 30)] * 50, {"name": "late fault"}),
]
BAD_LINES = [
    "",
    "   ",
    "\t",
    "no time here: 33",
    " 2023-03-12 10:00:00 - INFO - Indented : 12",
    "2023-02-30 10:00:00 - INFO - A : 3",
    "0000-01-01 10:00:00 - INFO - A : 3",
    "2023-3-12  10:00:00 - INFO - A : 3",
    "2023-03-12",
    "2023-03-12 1",
    "2023-03-12 +1:00:00 - INFO - A : 3",
    "2023-03-12 24:00:00 - INFO - A : 3",
    "2023-03-12 10:61:00 - INFO - Bad minute : 61",
    "2023-03-12 10:59:60 - INFO - Leap : 60",
    "2023-03-12T10:00:00 - INFO - Letter : 13",
    "2023-03-12 10:15:4",
    "2023-03-12 10:20:00 - INFO - Space : 14 ",
    "2023-03-12 10:20:00 - INFO - : 15",
    "2023-03-12 10:20:00 - INFO - 16",
    "2023-03-12 10:20:00 - INFO - Tight:17",
    "2023-03-12 10:20:00 - INFO - Tab :\t18",
    "2023-03-12 10:20:00 - INFO - Ten digits : 0000000019",
    "2023-03-12 10:20:00 - INFO - Other digits : \u0661\u0662",
    "2023-03-12 10:20:00 - INFO - Separator : 20\u2028",
    "2023-03-12 10:20:00 - WARNING - Level : 22",
    "2023-03-12 10:20:00 - ERROR - Sending alert",
    "2023-03-12 10:20:00 - INFO - Delivery failed: not an error",
    "2023-03-12 10:25:00 - INFO - No 2023-03-12 10:25:00 - INFO - Glued : 23",
]
ERROR_MESSAGES = [
    "",
    " 421",
    " code: 99999999999999999999",
    "  No box Kim.7@Mail.example ",
    " no box a@b",
]
COUNTER_CONTENTS = [
    None,
    "",
    "2",
    "2024-03-10\n2",
    "2\n2024-02-30",
    " 2\n2024-03-10",
    "2\n2024-03-10\n\n",
    "2\r2024-03-10",
    "1234567890\n2024-03-10",
    "3\n2024-03-10",
    "02\r\n2024-03-09\r\n",
    "7\n2024-03-10\n",
    "4\n2024-05-01",
]


def _add_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _generate_response_body(rng: random.Random, poll_ts: datetime) -> str:
    if rng.random() < 0.03:
        return body(*[(f"filler {i % 48}", i // 5) for i in range(60)])
    servers = []
    for name in rng.choices(SERVER_NAMES + MULTILINE_NAMES, k=rng.randrange(4)):
        address = rng.choice([None, 5, f"h{len(name) % 5}", f"h{rng.randrange(9)}"])
        servers.append(
            {"addr": address, "name": name, "players": rng.choice([-3, *PLAYER_COUNTS])}
        )
    if rng.random() < 0.9:
        stuck_players = 11 * (poll_ts.day % 3)
        rotation_step = poll_ts.hour + poll_ts.day
        servers.append(
            {"addr": f"s{poll_ts.hour // 2}", "name": "Stuck", "players": stuck_players}
        )
        servers.append(
            {
                "addr": f"r{rotation_step // 2}",
                "name": f"Rover {(rotation_step + 1) // 2}",
                "players": 0,
            }
        )
    return body(*servers)


def _generate_responses(rng: random.Random) -> list[tuple]:
    responses = []
    for feed in POLLED_FEEDS:
        # The first night includes the hour skipped by the North American DST transition.
        for start in ("2024-03-09 21:00", "2024-03-10 22:30", "2024-03-25 23:00"):
            poll_ts = at(start)
            for step in range(40):
                poll_ts += timedelta(
                    seconds=300 if 20 < step < 36 else rng.choice(POLL_GAP_SECONDS)
                )
                responses.append((feed, poll_ts, _generate_response_body(rng, poll_ts)))
        responses.append((feed, at("2024-04-03 12:00"), body()))
    responses += [(*rng.choice(responses)[:2], text) for text in BAD_BODIES]
    responses.append(("10/only_rejected", at("2024-03-10 02:30"), None))
    responses.append(
        (POLLED_FEEDS[0], at("2024-03-10 02:30:00.25"), body(("Fraction", 13)))
    )
    delays = [0, 0, 0, 0, 0, 0.5, -0.25, 300, 300.000001, 1800, 90000]
    rows = [
        (poll_id, feed, poll_ts, poll_ts + timedelta(seconds=rng.choice(delays)), text)
        for poll_id, (feed, poll_ts, text) in zip(
            rng.sample(range(5000), len(responses)), responses
        )
    ]
    return _add_duplicates(rng, rows)


def _generate_poll_lines(rng: random.Random, poll_ts: datetime) -> list[str]:
    players = rng.choice(PLAYER_COUNTS)
    if players == 0:
        return [f"{poll_ts} - INFO - No activity"]
    alert_message = rng.choice(["Sending alert", "Alert limit of 4 reached."])
    messages = [
        "Activity found",
        f"{rng.choice(SERVER_NAMES)} : {players + poll_ts.day % 7}",
        alert_message,
    ]
    lines = [
        f"{poll_ts} - INFO - {message}" for message in messages if rng.random() < 0.95
    ]
    if rng.random() < 0.3:
        failed_ts = poll_ts + timedelta(seconds=rng.choice([-1, 0, 5, 180, 181]))
        lines.append(
            f"{failed_ts} - ERROR - Delivery failed:{rng.choice(ERROR_MESSAGES)}"
        )
    return lines


def _generate_log(rng: random.Random) -> list[tuple]:
    march_days = [f"2023-03-{day:02d}" for day in range(5, 13)]
    days = ["2023-02-12", "2023-02-28", *march_days, "2024-02-29"]
    rows = []
    for log_id, feed in enumerate([*POLLED_FEEDS, POLLED_FEEDS[0]]):
        lines = ["2023-02-12 20:00:00 - INFO - Before any poll : 3"]
        for day in days:
            poll_ts = at(f"{day} 23:{rng.choice([30, 58])}")
            for _ in range(rng.randrange(4, 16)):
                lines += _generate_poll_lines(rng, poll_ts)
                poll_ts += timedelta(seconds=rng.choice([-120, *POLL_GAP_SECONDS]))
        for line in rng.sample(BAD_LINES, len(BAD_LINES) if log_id == 1 else 5):
            lines.insert(rng.randrange(len(lines)), line)
        first_line_no = rng.choice([1, 16300, 2**20 - 100])
        rows += [
            (log_id, line_no, feed, line)
            for line_no, line in enumerate(lines, start=first_line_no)
        ]
    return _add_duplicates(rng, rows)


def _generate_quota_files(rng: random.Random) -> list[tuple]:
    timestamps = [at("2024-03-09 10:00"), at("2024-03-09 11:00")]
    malformed = [
        (rng.choice(POLLED_FEEDS), rng.choice(timestamps), text)
        for text in COUNTER_CONTENTS[:-4]
    ]
    stale = [
        (feed, rng.choice(timestamps), "1\n2024-03-01") for feed in POLLED_FEEDS[:4]
    ]
    latest = [
        (feed, timestamps[1], text)
        for feed, text in zip(POLLED_FEEDS, COUNTER_CONTENTS[-4:])
    ]
    unpolled = [("8/never_polled", timestamps[0], "1\n2024-03-09")]
    return [
        (file_id, *file)
        for file_id, file in enumerate(stale + latest + malformed + unpolled)
    ]


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of all four input tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "feeds": FEEDS,
        "poll_responses": _generate_responses(rng),
        "activity_log": _generate_log(rng),
        "quota_files": _generate_quota_files(rng),
    }
