"""Tests for the monitor against hand-computed results, including reruns and interrupted runs."""

from datetime import date

import pytest

from lobbylens import AlertRule, Wording
from lobbylens.plans import monitor as monitor_module
from lobbylens.plans.monitor import Monitor, Outbox, run_monitor
from lobbylens.sources.landing import land_responses
from lobbylens.sources.stores import Journal, Snapshot
from lobbylens.sources.text_log import scan_log
from lobbylens.streaming.monitor import LiveMonitor
from tests.support import at, body, create_df, response, rows

LONG_NAME = "abcdefghijklmnopqrstuvwxyz0123456789"

# Poll time and server list, then the expected top server, top players, decision and sent count.
POLL_CASES = [
    ("2024-01-01 00:00", [], None, 0, "idle", 0),
    ("2024-01-01 00:05", [("A", 0), ("B", 0)], None, 0, "idle", 0),
    ("2024-01-01 00:10", [("A", 10), ("C", 9)], "A", 10, "below_threshold", 0),
    ("2024-01-01 09:00", [("B", 11), ("A", 11)], "B", 11, "alert", 1),
    ("2024-01-01 09:05", [("A", 30), ("B", 12), ("A", 2)], "B", 12, "alert", 2),
    ("2024-01-01 12:00", [("A", 1), ("B", 15), ("A", 15)], "A", 15, "alert", 3),
    ("2024-01-01 12:05", [(LONG_NAME, 24)], LONG_NAME, 24, "alert", 4),
    ("2024-01-01 23:50", [("B", 32)], "B", 32, "quota_exhausted", 4),
    ("2024-01-01 23:55", [("B", 5)], "B", 5, "below_threshold", 4),
    ("2024-01-02 00:00", [("B", 13)], "B", 13, "alert", 1),
    ("2024-01-02 01:00", [("A", 1)], "A", 1, "below_threshold", 1),
]
RESPONSES = [
    response(n, at(time), body(*servers))
    for n, (time, servers, *_) in enumerate(POLL_CASES)
]
EXPECTED_DECISIONS = [
    (n, "1/map", at(time), *outcome) for n, (time, _, *outcome) in enumerate(POLL_CASES)
]
EXPECTED_LEDGER = [(date(2024, 1, 1), 4), (date(2024, 1, 2), 1)]


@pytest.fixture
def feeds(spark):
    # The email addresses are placeholders.
    return create_df(
        spark, [("1/map", 1, "map", "a@example.com, b@example.com")], "feeds"
    )


@pytest.fixture
def landing(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    invalid_response = response(99, at("2024-01-01 08:00"), body(("A", "50")))
    land_responses(
        create_df(
            spark, [*RESPONSES, RESPONSES[3], invalid_response], "poll_responses"
        ),
        landing_dir,
    )
    return landing_dir


def test_run_writes_all_tables_and_is_idempotent(spark, tmp_path, landing, feeds):
    output = str(tmp_path / "output")
    for _ in range(2):
        assert (
            rows(run_monitor(spark, landing, output, feeds=feeds)) == EXPECTED_DECISIONS
        )

    monitor = Monitor(spark, output)
    assert rows(monitor.ledger.read(), "day", "sent") == EXPECTED_LEDGER
    assert rows(monitor.quarantine.read(), "poll_id") == [(99,)]
    messages = rows(
        monitor.outbox.read(), "poll_id", "recipient_pos", "recipient", "subject"
    )
    assert len(messages) == 10
    assert messages[1] == (3, 1, " b@example.com", "ACTIVITY: B... has 11 players")
    assert messages[6] == (
        6,
        0,
        "a@example.com",
        f"ACTIVITY: {LONG_NAME[:30]}... has 24 players",
    )

    part_files = sorted((tmp_path / "output" / "log" / "feed=1%2Fmap").glob("*.txt"))
    lines = [line for file in part_files for line in file.read_text().splitlines()]
    assert len(lines) == 29
    assert lines[1:8] == [
        "2024-01-01 00:05:00 - INFO - No activity",
        "2024-01-01 00:10:00 - INFO - Activity found",
        "2024-01-01 00:10:00 - INFO - A : 10",
        "2024-01-01 00:10:00 - INFO - Alert limit of 4 reached.",
        "2024-01-01 09:00:00 - INFO - Activity found",
        "2024-01-01 09:00:00 - INFO - B : 11",
        "2024-01-01 09:00:00 - INFO - Sending alert",
    ]


def test_threshold_limit_and_wording_are_configurable(spark, tmp_path, landing):
    output = str(tmp_path / "output")
    wording = Wording(no_alert="All {limit} used.")
    decisions = run_monitor(spark, landing, output, 14, 2, wording=wording)
    assert rows(decisions.filter("decision = 'alert'"), "poll_id") == [(5,), (6,)]
    assert (
        scan_log(spark, f"{output}/log").filter("line LIKE '%All 2 used.'").count() == 7
    )


def test_rejects_negative_daily_limit():
    with pytest.raises(ValueError):
        AlertRule(daily_limit=-1)


@pytest.mark.parametrize(
    "owner, step",
    [
        (Journal, "append"),
        (monitor_module, "write_log"),
        (Outbox, "add"),
        (Snapshot, "_commit"),
    ],
)
def test_retry_after_failure_at_any_step_does_not_double_count_quota(
    spark, tmp_path, monkeypatch, feeds, owner, step
):
    def run_batch(responses):
        monitor = Monitor(spark, str(tmp_path), feeds, str(tmp_path / "log"))
        monitor.merge(create_df(spark, responses, "poll_responses"))
        return monitor

    def inject_failure(*_, **__):
        raise InterruptedError

    initial_monitor = run_batch(RESPONSES[:5])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, inject_failure)
        run_batch(RESPONSES[4:7])
    assert rows(initial_monitor.ledger.read(), "sent") == [(2,)]

    recovered_monitor = run_batch(RESPONSES[4:])
    assert rows(recovered_monitor.read()) == EXPECTED_DECISIONS
    assert rows(recovered_monitor.ledger.read(), "day", "sent") == EXPECTED_LEDGER
    assert recovered_monitor.outbox.read().count() == 10
    assert (
        scan_log(spark, str(tmp_path / "log")).select("line").distinct().count() == 29
    )


def test_saved_counters_initialize_ledger_only_once(spark, tmp_path):
    monitor = Monitor(spark, str(tmp_path))
    for content in ("3\n2024-01-01", "0\n2024-01-01"):
        monitor.start_from(
            create_df(spark, [(1, "1/map", at("2024-01-01"), content)], "quota_files")
        )
        monitor.merge(create_df(spark, RESPONSES, "poll_responses"))
    assert rows(monitor.read().filter("decision = 'alert'"), "poll_id") == [(3,), (9,)]
    assert rows(monitor.ledger.read(), "day", "sent") == EXPECTED_LEDGER


def test_live_monitor_handles_each_saved_state(spark, tmp_path):
    # Per feed: earlier busy poll times, then the expected decision and sent count for a new poll
    # at 2024-01-02 10:00.
    cases = {
        "first run": ([], "alert", 1),
        "last slot": ([f"2024-01-02 09:0{n}" for n in range(3)], "alert", 4),
        "full": ([f"2024-01-02 09:0{n}" for n in range(4)], "quota_exhausted", 4),
        "new day": ([f"2024-01-01 23:0{n}" for n in range(4)], "alert", 1),
        "same second": (["2024-01-02 10:00"], "late", 1),
        "day behind": (["2024-01-03 00:55", "2024-01-03 01:00"], "late", 2),
    }
    earlier_polls = [
        (feed, time) for feed, (times, *_) in cases.items() for time in times
    ]
    monitor = LiveMonitor(spark, str(tmp_path))
    for first_id, polls in (
        (0, earlier_polls),
        (100, [(feed, "2024-01-02 10:00") for feed in cases]),
    ):
        batch = [
            response(n, at(time), body(("A", 20)), feed)
            for n, (feed, time) in enumerate(polls, start=first_id)
        ]
        monitor.merge(create_df(spark, batch, "poll_responses"))
    decisions = rows(
        monitor.read().filter("poll_id >= 100"), "feed", "decision", "sent_after"
    )
    assert decisions == sorted(
        (feed, *expected) for feed, (_, *expected) in cases.items()
    )
