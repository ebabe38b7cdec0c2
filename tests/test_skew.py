"""Tests that skewed keys are distributed across tasks without changing results."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lobbylens.analytics.alerts import alert_follow_through
from lobbylens.operators import quota
from lobbylens.operators.groups import with_totals
from lobbylens.operators.polls import decode_polls
from lobbylens.operators.timeline import SLICE_SETTING
from lobbylens.queries import catalog
from lobbylens.session import using
from lobbylens.sources.text_log import append_log, scan_log
from tests.support import assert_matches_sql, at, body, create_df, response, rows

NUM_POLLS = 20_000


@pytest.fixture
def fine_grained(spark):
    """Configure Spark so that small inputs exercise the code paths used for large datasets."""
    settings = {
        SLICE_SETTING: 700,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with using(spark, settings):
        yield spark


@pytest.fixture
def one_hot_day(fine_grained):
    """Return a skewed DataFrame of polls that all share the same feed and date."""
    return fine_grained.range(NUM_POLLS).selectExpr(
        "id AS poll_id",
        "concat('hot', id div 1000000) AS feed",
        "TIMESTAMP_NTZ '2024-01-01' + INTERVAL 4 SECONDS * id AS poll_ts",
        "id % 20 AS top_players",
    )


def max_partition_fraction(df, partition_col) -> float:
    """Return the largest partition's row count as a fraction of NUM_POLLS.

    Collects all columns because Spark splits partitions by size in bytes.
    """
    return (
        max(Counter(row[-1] for row in rows(df.select("*", partition_col))).values())
        / NUM_POLLS
    )


def test_classify_polls_distributes_hot_key_across_tasks(one_hot_day):
    decisions_df = quota.classify_polls(one_hot_day.repartition("feed"))
    assert rows(decisions_df.filter("decision = 'alert'"), "poll_id") == [
        (11,),
        (12,),
        (13,),
        (14,),
    ]
    assert (
        max_partition_fraction(
            decisions_df.filter("sent_after >= 0"), F.spark_partition_id()
        )
        < 0.3
    )


def test_with_totals_distributes_hot_key_across_tasks(one_hot_day):
    actual_df = with_totals(one_hot_day, "feed", total=F.sum("top_players"))
    expected_df = one_hot_day.withColumn(
        "total", F.sum("top_players").over(Window.partitionBy("feed"))
    )
    assert rows(actual_df) == rows(expected_df)
    assert max_partition_fraction(actual_df, F.spark_partition_id()) < 0.3


def test_with_totals_handles_null_keys_and_skewed_groups(fine_grained):
    key_expr = "CASE WHEN id % 10 < 7 THEN 0 WHEN id % 10 < 9 THEN id div 10 END AS key"
    df = fine_grained.range(NUM_POLLS).selectExpr("id", key_expr)
    aggregations = {"size": F.count("*"), "first": F.min("id")}
    window_exprs = {
        name: agg.over(Window.partitionBy("key")) for name, agg in aggregations.items()
    }
    actual_df = with_totals(df, "key", **aggregations)
    assert rows(actual_df) == rows(df.withColumns(window_exprs))
    assert max_partition_fraction(actual_df, F.spark_partition_id()) < 0.3


def test_append_log_distributes_hot_key_across_tasks(spark, one_hot_day, tmp_path):
    append_log(one_hot_day, str(tmp_path), ["poll_id"], F.col("poll_id").cast("string"))
    assert max_partition_fraction(scan_log(spark, str(tmp_path)), "file") < 0.3


def test_alert_follow_through_uses_skew_join_for_dense_window(fine_grained, capsys):
    alert_ts = at("2024-01-01 12:00")
    responses = [response(0, alert_ts, body(("A", 20)))]
    for poll_id in range(1, NUM_POLLS):
        poll_ts = alert_ts + timedelta(minutes=30, seconds=poll_id % 900)
        responses.append(response(poll_id, poll_ts, body(("A", poll_id % 7))))
    actual_df = alert_follow_through(
        decode_polls(create_df(fine_grained, responses, "poll_responses"))
    )
    assert [tuple(row)[-3:] for row in actual_df.collect()] == [(900, 4, "faded")]
    actual_df.explain()
    assert "Join(skew=true)" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name",
    [
        "server_identities",
        "server_lead_share",
        "map_transitions",
        "similar_feeds",
        "busy_spells",
    ],
)
def test_partition_splitting_and_time_slicing_preserve_results(
    fine_grained, awkward_dir, name
):
    assert_matches_sql(catalog()[name](fine_grained, awkward_dir), name, awkward_dir)
