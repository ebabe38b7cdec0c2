"""Tests for reading log lines and for the report jobs."""

from datetime import date

import pytest
from lobbylens.sources.text_log import append_log, scan_log
from tests.support import create_df, log_rows, rows

# Log line, then the expected weekday, hour, month, player count and server.
LINE_CASES = [
    (
        "2024-01-01 00:00:07 - INFO - Nobody here :(",
        "Monday",
        "12 AM",
        "January",
        0,
        None,
    ),
    (
        "2024-01-01 12:00:00 - INFO - Alpha #1 : 24",
        "Monday",
        "12 PM",
        "January",
        24,
        "Alpha #1",
    ),
    (
        "2024-02-29 23:59:59 - INFO - EU: Beta : 12",
        "Thursday",
        "11 PM",
        "February",
        12,
        "0",
    ),
    (
        "2024-02-29 13:00:00 - INFO - EU : Beta : 7",
        "Thursday",
        "1 PM",
        "February",
        7,
        "EU",
    ),
    (
        "2024-03-10 02:30:00 - INFO - Fast, fun : 9",
        "Sunday",
        "2 AM",
        "March",
        9,
        "Fast, fun",
    ),
    (
        "2024-03-10 11:00:00 - ERROR - Delivery failed: 421",
        "Sunday",
        "11 AM",
        "March",
        421,
        "0",
    ),
    (
        "2024-04-01 01:00:00 - INFO - Alert limit of 4 reached.",
        "Monday",
        "1 AM",
        "April",
        0,
        None,
    ),
    (
        "2025-01-01 09:00:00 - INFO - Café : 30",
        "Wednesday",
        "9 AM",
        "January",
        30,
        "Café",
    ),
]
# Synthetic malformed lines.
MALFORMED_LINES = [
    "",
    "  ",
    "Traceback:",
    "2024-02-30 10:00:00 - INFO - A : 3",
    "2024-02-03 24:00:00",
]


@pytest.fixture
def log(spark):
    records = log_rows([line for line, *_ in LINE_CASES] + MALFORMED_LINES)
    return create_df(spark, records + records, "activity_log")


def test_text_log_round_trip_preserves_feed_names_and_existing_lines(spark, tmp_path):
    feeds = [
        "1/map",
        "1/MAP",
        "007",
        "",
        " spaced ",
        "a%2Fb",
        "_hidden",
        "x=y",
        "夜/*[?]",
    ]
    lines = [
        (1, line_no, feed, f' a, "b"\t{line_no} ') for line_no, feed in enumerate(feeds)
    ]
    for _ in range(2):
        append_log(create_df(spark, lines, "activity_log"), str(tmp_path), ["line_no"])
    assert rows(scan_log(spark, str(tmp_path)), "feed", "line") == sorted(
        r[2:] for r in lines * 2
    )
