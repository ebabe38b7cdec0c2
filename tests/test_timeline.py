"""Tests that time-sliced windows match standard Spark windows for any slice width."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lobbylens.operators.timeline import SLICE_SETTING, Timeline
from lobbylens.session import using
from tests.support import at, create_df, rows

SCHEMA = "key string, ts timestamp_ntz, id bigint, value bigint"


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    rng = random.Random(3)
    start_ts = at("1969-12-31 22:00")
    return sorted(
        (
            rng.choice("aaab"),
            start_ts + timedelta(minutes=rng.randrange(300)),
            event_id,
            rng.choice([1, 1, 1, 2]),
        )
        for event_id in range(400)
    ) + [("single", start_ts, 400, 1)]


@pytest.fixture(params=[1, 600, 10**7])
def timeline(spark, events, request):
    with using(spark, {SLICE_SETTING: request.param}):
        return Timeline(create_df(spark, events, SCHEMA), ["key"], ["ts", "id"])


def unsliced_window():
    return Window.partitionBy("key").orderBy("ts", "id")


def test_with_previous_and_with_next_match_lag_and_lead(spark, events, timeline):
    expected_df = create_df(spark, events, SCHEMA).withColumns(
        {
            "before": F.lag("id").over(unsliced_window()),
            "after": F.lead("id").over(unsliced_window()),
        }
    )
    assert rows(timeline.with_previous("id"), "id", "previous.id") == rows(
        expected_df, "id", "before"
    )
    assert rows(timeline.with_next("id"), "id", "next.id") == rows(
        expected_df, "id", "after"
    )


def test_with_previous_applies_filter_condition(spark, events, timeline):
    changes_df = timeline.with_previous(
        "value", where=F.col("previous.value") != F.col("value")
    )
    lagged_df = create_df(spark, events, SCHEMA).withColumn(
        "before", F.lag("value").over(unsliced_window())
    )
    assert rows(changes_df, "id") == rows(lagged_df.filter("before != value"), "id")


def test_running_totals_start_from_initial_values(spark, events, timeline):
    initial_df = create_df(
        spark, [("b", 100), ("absent", 5)], "key string, total bigint"
    )
    actual_df = timeline.with_earlier(
        initial_df, total=(F.sum, F.col("value")), top=(F.max, F.col("id"))
    )
    preceding_window = unsliced_window().rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("value").over(preceding_window)
    seeded_total = F.when(
        F.col("key") == "b", F.coalesce(total, F.lit(0)) + 100
    ).otherwise(total)
    expected_df = create_df(spark, events, SCHEMA).select(
        "*", seeded_total, F.max("id").over(preceding_window)
    )
    assert rows(actual_df) == rows(expected_df)


def test_runs_group_consecutive_equal_values_within_max_gap(events, timeline):
    expected = []
    for _, key_events in groupby(events, key=lambda event: event[0]):
        runs = []
        for key, ts, _, value in key_events:
            if (
                runs
                and runs[-1][1] == value
                and ts - runs[-1][3] <= timedelta(seconds=120)
            ):
                runs[-1] = (*runs[-1][:3], ts, runs[-1][4] + 1)
            else:
                runs.append((key, value, ts, ts, 1))
        expected += runs
    actual_df = timeline.runs("value", 120, length=(F.sum, F.lit(1))).orderBy(
        "key", "place"
    )
    assert [tuple(run) for run in actual_df.drop("place").collect()] == expected
