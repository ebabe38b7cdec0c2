"""Tests for log line numbering, incremental loads, poll recovery and counter file round trips."""

import os
import random
import re
from codecs import BOM_UTF8
from datetime import date

import pytest

from lobbylens.cli import main
from lobbylens.operators import quota
from lobbylens.plans import log_table
from lobbylens.plans.log_table import LogTable, recover_polls
from lobbylens.plans.monitor import Monitor
from lobbylens.session import using
from lobbylens.sources import text_log
from lobbylens.sources.counters import scan_counter_files, write_counter_files
from lobbylens.sources.landing import land_responses
from lobbylens.sources.stores import IdempotentAppendTable
from lobbylens.sources.text_log import scan_numbered_log
from lobbylens.streaming.logs import DeliveryOutcomes
from tests.support import (
    at,
    body,
    create_df,
    capture_materialized,
    response,
    rows,
    max_stage_task_count,
)


@pytest.mark.parametrize("mark", [b"", BOM_UTF8])
def test_growing_file_is_numbered_across_splits_and_loads(spark, tmp_path, mark):
    rng = random.Random(1)
    text = "".join(
        rng.choices(["a", "é🪁", " ", "\n", "\r", "\r\n", "\x0b"], k=900)
    ).encode()
    file = tmp_path / "log" / "feed=1%2Fmap" / "any name.log"
    file.parent.mkdir(parents=True)
    table = LogTable(spark, str(tmp_path / "table"))
    mid_crlf_offset = text.index(b"\r\n", 300) + 1
    mid_char_offset = text.index(b"\xf0", 900) + 2
    for size in (
        mid_crlf_offset,
        mid_char_offset,
        mid_char_offset,
        text.rindex(b"\n") + 1,
    ):
        file.write_bytes(mark + text[:size])
        with using(spark, {"spark.sql.files.maxPartitionBytes": 128}):
            table.load(str(tmp_path / "log"))
        complete_lines = re.split(rb"\r\n|\r|\n", text[:size])[:-1]
        expected = [
            (n, line.decode()) for n, line in enumerate(complete_lines, start=1)
        ]
        assert rows(table.read(), "line_no", "line") == expected
    [(feed, name, _)] = set(rows(table.read(), "feed", "file", "log_id"))
    assert (feed, name) == ("1/map", file.name)


def test_lines_are_numbered_without_a_shuffle(spark, tmp_path, capsys):
    (tmp_path / "poller.log").write_bytes(b"a\rb\r\nc\n" * 50 + b"half")
    with using(spark, {"spark.sql.files.maxPartitionBytes": 64}):
        lines = scan_numbered_log(spark, str(tmp_path))
    assert rows(lines, "line_no", "line") == list(enumerate("abc" * 50, start=1))
    lines.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_load_backfills_gaps_left_by_interrupted_load(spark, tmp_path):
    log = tmp_path / "log"
    table_dir = str(tmp_path / "table")
    log.mkdir()
    names = ["gapped", "new", "whole"]
    for name in names:
        (log / name).write_text("".join(f"{n}\n" for n in range(1, 10)))
    loaded_filter = (
        "file = 'gapped' AND line_no IN (2, 3, 7) OR file = 'whole' AND line_no < 5"
    )
    scan_numbered_log(spark, str(log)).filter(loaded_filter).write.parquet(table_dir)
    table = LogTable(spark, table_dir)
    for _ in range(2):
        table.load(str(log))
        expected = [(name, n, str(n)) for name in names for n in range(1, 10)]
        assert rows(table.read(), "file", "line_no", "line") == expected


def test_incremental_load_does_not_rescan_table_or_unchanged_files(
    spark, tmp_path, monkeypatch
):
    (log := tmp_path / "log").mkdir()
    (log / "rotated").write_text("old\n" * 100)
    os.utime(log / "rotated", (1000, 1000))
    table = LogTable(spark, str(tmp_path / "table"))
    table.load(str(log))
    scanned_dfs = capture_materialized(monkeypatch, text_log)
    progress_dfs = capture_materialized(monkeypatch, log_table)
    for count in (1, 2):
        (log / "current").write_text("new\n" * count)
        table.load(str(log))
        assert rows(scanned_dfs[0], "line") == [("new",)] * count
        scanned_dfs.clear()
    table.load(str(log))
    assert not scanned_dfs and not any(df.inputFiles() for df in progress_dfs)
    assert table.read().count() == 102


def test_reused_loader_matches_fresh_loader(spark, tmp_path):
    # Files arrive with old mtimes, grow with the same mtime, shrink, and get same-size rewrites.
    steps = [
        {
            "a": (b"1\n1\n\n", 50),
            "half": (b"ha", 50),
            "empty": (b"", 50),
            "mark": (BOM_UTF8, 90),
        },
        {"a": (b"1\n", 60), "moved in": (b"old\n", 10)},
        {"half": (b"half\r", 50), "a": (b"1\n1\n\n4\n", 70)},
        {"moved in": (b"x\ny\n", 80), "empty": (b"\n", 80), "half": (b"half\r\n", 80)},
    ]
    log = tmp_path / "log"
    (partition_dir := log / "feed=__HIVE_DEFAULT_PARTITION__").mkdir(parents=True)
    reused_table = LogTable(spark, str(tmp_path / "kept"))
    for step in steps:
        for name, (content, mtime) in step.items():
            (partition_dir / name).write_bytes(content)
            os.utime(partition_dir / name, (mtime, mtime))
        fresh_table = LogTable(spark, str(tmp_path / "new"))
        for table in (reused_table, fresh_table):
            table.load(str(log))
        assert rows(reused_table.read()) == rows(fresh_table.read())
    assert reused_table.read().count() == 8


def test_loader_detects_other_writers_and_interrupted_loads(
    spark, tmp_path, monkeypatch
):
    log = tmp_path / "poller.log"
    table_dir = str(tmp_path / "table")
    original_add = IdempotentAppendTable.add

    def write_and_load(table: LogTable, count: int) -> None:
        log.write_text("same\n" * count)
        table.load(str(log))

    def fail_after_partial_write(table, lines, stored):
        original_add(table, lines.filter("line_no % 2 = 0"), stored)
        raise InterruptedError

    write_and_load(reused_table := LogTable(spark, table_dir), 2)
    write_and_load(LogTable(spark, table_dir), 4)
    write_and_load(reused_table, 6)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(IdempotentAppendTable, "add", fail_after_partial_write)
        write_and_load(reused_table, 10)
    for count in (10, 12):
        write_and_load(reused_table, count)
        assert rows(reused_table.read(), "line_no") == [
            (n,) for n in range(1, count + 1)
        ]


def test_delivery_outcomes_stream_reads_loaded_log(spark, tmp_path):
    log = tmp_path / "poller.log"
    table_dir = str(tmp_path / "table")
    output = str(tmp_path / "out")
    log.write_text(
        "2024-01-01 10:00:00 - INFO - Mailing\n2024-01-01 10:00:05 - ERROR - Oops: no\n"
    )
    main(["load-log", str(log), table_dir])
    main(
        [
            "stream",
            "deliveries",
            table_dir,
            output,
            "--alert-text=Mailing",
            "--failure-text=Oops:",
        ]
    )
    assert rows(DeliveryOutcomes(spark, output).read(), "feed", "error") == [
        ("poller.log", "no")
    ]


def test_recovers_polls_from_log_with_custom_wording(spark, tmp_path):
    server_lists = [[], [("A : 1", 11)], [("two\rlines", 3)]]
    polls = [
        response(n, at(f"2024-01-01 1{n}:00"), body(*servers))
        for n, servers in enumerate(server_lists)
    ]
    landing, output, recovery_dir = (
        str(tmp_path / name) for name in ("in", "out", "back")
    )
    land_responses(create_df(spark, polls, "poll_responses"), landing)
    wording_args = [
        "--idle-text=Quiet {:|}",
        "--active-text=Crowd",
        "--no-alert-text=No {mail}",
    ]
    main(["monitor", landing, output, *wording_args])
    main(["recover", f"{output}/log", recovery_dir, *wording_args])
    recovered = spark.read.parquet(f"{recovery_dir}/recovered_polls")
    expected = [(None, None, False), (None, 0, False), ("A : 1", 11, True)]
    assert rows(recovered, "top_server", "top_players", "alerted") == expected
    unmatched_lines = rows(spark.read.parquet(f"{recovery_dir}/stray_lines"), "line")
    assert unmatched_lines == [("2024-01-01 12:00:00 - INFO - two",), ("lines : 3",)]


def test_recovery_does_not_launch_one_task_per_feed(spark, tmp_path):
    num_feeds = 16 * spark.sparkContext.defaultParallelism
    log = tmp_path / "log"
    for n in range(num_feeds):
        (log / f"feed={n}").mkdir(parents=True)
        (log / f"feed={n}" / "log").write_text(
            "2024-01-01 10:00:00 - INFO - No activity\n" * 2
        )

    def recover() -> None:
        polls = rows(
            recover_polls(spark, str(log), str(tmp_path / "out")), "feed", "line_no"
        )
        assert polls == sorted(
            (str(n), line_no) for n in range(num_feeds) for line_no in (1, 2)
        )

    assert max_stage_task_count(spark, recover) <= num_feeds / 2


def test_counter_export_prefers_current_count_over_future_dated_counter(
    spark, tmp_path
):
    saved_counters = [
        (n, feed, at("2024-01-01"), "0\n2024-01-02")
        for n, feed in enumerate(["1/map", "idle"])
    ]
    polls = [response(n, at(f"2024-01-01 1{n}:00"), body(("A", 11))) for n in range(5)]
    monitor = Monitor(spark, str(tmp_path / "out"))
    counter_dir = str(tmp_path / "counters")
    monitor.start_from(create_df(spark, saved_counters, "quota_files"))
    monitor.merge(create_df(spark, polls, "poll_responses"))
    write_counter_files(quota.format_counter_files(monitor.ledger.read()), counter_dir)
    state = quota.read_quota_state(scan_counter_files(spark, counter_dir))
    expected = [("1/map", 4, date(2024, 1, 1)), ("idle", 0, date(2024, 1, 2))]
    assert rows(state, "feed", "sent", "day") == expected


def test_counter_files_are_written_in_parallel_and_scanned_with_few_tasks(
    spark, tmp_path
):
    num_feeds = 16 * spark.sparkContext.defaultParallelism
    ledger_rows = [
        (f"{n}/map", date(2024, 1, 1), n, at("2024-01-01")) for n in range(num_feeds)
    ]
    ledger = create_df(
        spark, ledger_rows, "feed string, day date, sent bigint, last_ts timestamp_ntz"
    )
    write_counter_files(
        quota.format_counter_files(ledger), str(counter_dir := tmp_path / "counters")
    )
    assert (
        len({file.name.split("-")[1] for file in counter_dir.glob("feed=*/part-*")}) > 1
    )
    expected = sorted((feed, f"{sent}\n{day}\n") for feed, day, sent, _ in ledger_rows)
    assert (
        rows(scan_counter_files(spark, str(counter_dir)), "feed", "content") == expected
    )
    assert (
        max_stage_task_count(
            spark, lambda: rows(scan_counter_files(spark, str(counter_dir)))
        )
        < num_feeds / 2
    )
