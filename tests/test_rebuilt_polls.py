"""Tests for rebuilding complete polls from a chunked log with bounded partition sizes."""

import random

import pytest
from pyspark.sql import functions as F

from lobbylens.analytics import log_audit
from lobbylens.queries import logs
from tests.support import (
    assert_matches_sql,
    at,
    create_df,
    log_rows,
    capture_materialized,
    rows,
    write_tables,
)

# All log lines, including the malformed one, are synthetic.
TIME = "2024-01-01 10:00:00"
IDLE, ACTIVE, ALERT, FIRST, SECOND = (
    f"{TIME} - INFO - {text}"
    for text in ("No activity", "Activity found", "Sending alert", "B : 11", "A : 2")
)
ERROR = f"{TIME} - ERROR - Oops : 500"
DAMAGED = "2024-01-"


def rebuild_polls(spark, records):
    return log_audit.rebuild_polls_from_log(create_df(spark, records, "activity_log"))


@pytest.mark.parametrize("count", [100_000, 300_000])
def test_large_log_uses_bounded_partitions_and_single_shuffle(
    spark, monkeypatch, capsys, count
):
    monkeypatch.setattr(log_audit, "_LINES_PER_TASK", 12_000, raising=False)
    materialized_dfs = capture_materialized(monkeypatch, log_audit)
    assert rebuild_polls(spark, log_rows([IDLE] * count)).count() == count
    partition_sizes = [
        size
        for _, size in rows(materialized_dfs[0].groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 2 * 12_000
    materialized_dfs[0].explain()
    _, pre_shuffle_plan = (
        capsys.readouterr().out.split("== Initial Plan ==")[0].split("Exchange")
    )
    assert "Aggregate" not in pre_shuffle_plan and "Sort" not in pre_shuffle_plan
    assert materialized_dfs[1].count() < count / 500


@pytest.mark.parametrize("feed", ["1/map", None])
def test_heavily_duplicated_lines_are_deduplicated_before_shuffle(
    spark, monkeypatch, feed
):
    monkeypatch.setattr(log_audit, "_LINES_PER_TASK", 1000)
    skewed_rows = log_rows([ACTIVE, FIRST], feed)
    normal_rows = log_rows([IDLE], log_id=2)
    log = create_df(spark, skewed_rows * 2000 + normal_rows * 2, "activity_log")
    lines, _ = log_audit._split_into_chunks(log, copies=True)
    assert rows(lines, "log_id", "line_no") == [(1, 1), (1, 2), (2, 1), (2, 1)]
    polls = log_audit.rebuild_polls_from_log(log)
    assert rows(polls, "log_id", "top_players") == [(1, 11), (2, 0)]


def test_rebuilds_polls_spanning_multiple_chunks(spark, tmp_path):
    rng, records = random.Random(1), []
    for log_id in range(6):
        line_no = -2000
        for line in rng.choices(
            [IDLE, ACTIVE, ALERT, FIRST, SECOND, ERROR, DAMAGED], k=500
        ):
            line_no += rng.choice([1, 1, 1, 1, 300, 1024, 20_000])
            records += [(log_id, line_no, f"{log_id % 2}/map", line)] * rng.choice(
                [1, 1, 2]
            )
    rng.shuffle(records)
    input_dir = write_tables(tmp_path, activity_log=records)
    assert assert_matches_sql(
        logs.rebuild_polls_from_log(spark, input_dir),
        "rebuild_polls_from_log",
        input_dir,
    )


def test_handles_null_keys_null_lines_and_duplicate_line_numbers(spark):
    records = [
        (None, 1, None, ALERT),
        (None, 2, None, ACTIVE),
        (None, 3, None, None),
        (None, 5000, None, FIRST),
        (None, 9000, None, SECOND),
        (1, None, "1/map", ACTIVE),
        (1, None, "1/map", ERROR),
        (1, 7, "1/map", IDLE),
        (1, 7, "1/map", ACTIVE),
        (1, 7, "2/map", IDLE),
        (1, 8, "2/map", ERROR),
    ]
    assert rows(rebuild_polls(spark, records * 2)) == [
        (None, 2, None, at(TIME), True, "B", 11, False, False),
        (1, 7, "1/map", at(TIME), True, None, None, False, False),
        (1, 7, "2/map", at(TIME), False, None, 0, False, True),
    ]
    assert rows(rebuild_polls(spark, [])) == []
