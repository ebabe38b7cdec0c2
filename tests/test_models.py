"""Tests that the models outperform their baselines on held-out data without data leakage."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from lobbylens.functions import clock
from lobbylens.models import alert_timing, busy_hours, clusters, inflation, rhythms
from lobbylens.operators.polls import decode_polls
from lobbylens.queries import inputs, models
from tests.support import (
    assert_same,
    at,
    body,
    create_df,
    response,
    rows,
    select,
    write_tables,
)

READINGS_SCHEMA = (
    "log_id bigint, line_no bigint, feed string, ts timestamp_ntz, players bigint"
)
HOURLY_PEAKS_SQL = """
    SELECT feed, date_trunc('hour', ts) AS hour_start, max(players) AS peak,
        dense_rank() OVER (PARTITION BY feed ORDER BY hour_start::DATE DESC)
            <= count(DISTINCT hour_start::DATE) OVER (PARTITION BY feed) // 4 AS held_out
    FROM readings GROUP BY 1, 2
"""


@pytest.fixture(params=["sample_dir", "large_dir"])
def typical_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_forecast_covers_held_out_hours(spark, data_dir):
    expected_sql = f"""
        SELECT feed, hour_start, peak, avg(peak) FILTER (NOT held_out) OVER (PARTITION BY feed)
        FROM ({HOURLY_PEAKS_SQL}) QUALIFY held_out
    """
    forecast = rows(models.forecast_hourly_peaks(spark, data_dir))
    assert_same([row[:-1] for row in forecast], select(data_dir, expected_sql))
    assert all(0 <= row[-1] < float("inf") for row in forecast)


def test_forecast_beats_feed_mean_baseline(spark, typical_dir):
    forecast = models.forecast_hourly_peaks(spark, typical_dir).toPandas()
    mae = (forecast.predicted - forecast.actual).abs().mean()
    assert mae <= 0.8 * (forecast.baseline - forecast.actual).abs().mean()


def test_forecast_does_not_leak_held_out_counts(spark, sample_dir):
    readings = inputs.readings(spark, sample_dir)
    expected = rhythms.forecast_hourly_peaks(readings)
    cutoffs = expected.groupBy("feed").agg(F.min("hour_start").alias("cut"))
    players = F.when(F.col("ts") >= F.col("cut"), 77).otherwise(F.col("players"))
    perturbed = readings.join(cutoffs, "feed", "left").withColumn("players", players)
    assert_same(
        rows(rhythms.forecast_hourly_peaks(perturbed).drop("actual")),
        rows(expected.drop("actual")),
    )


def test_filled_heatmap_has_every_cell_and_role(spark, data_dir):
    expected_sql = """
        WITH seen AS (
            SELECT feed, isodow(ts) AS weekday, hour(ts) AS hour, max(players) AS observed
            FROM readings GROUP BY ALL
        )
        SELECT feed, weekday, hour, observed,
            CASE WHEN observed IS NULL THEN 'gap' WHEN (weekday + hour) % 5 = 0 THEN 'test'
                ELSE 'train' END
        FROM (
            FROM (SELECT DISTINCT feed FROM seen WHERE (weekday + hour) % 5 <> 0),
                range(1, 8) AS d(weekday), range(24) AS h(hour)
        ) LEFT JOIN seen USING (feed, weekday, hour)
    """
    cells = rows(models.fill_heatmap_gaps(spark, data_dir))
    assert_same([cell[:-1] for cell in cells], select(data_dir, expected_sql))
    assert all(0 <= cell[-1] < float("inf") for cell in cells)


def test_filled_heatmap_beats_feed_mean_baseline(spark, typical_dir):
    cells = models.fill_heatmap_gaps(spark, typical_dir).toPandas()
    test_cells = cells[cells.role == "test"]
    baseline = test_cells.feed.map(
        cells[cells.role == "train"].groupby("feed")["observed"].mean()
    )
    mae = (test_cells.estimate - test_cells.observed).abs().mean()
    assert mae <= 0.6 * (baseline - test_cells.observed).abs().mean()


def test_filled_heatmap_does_not_leak_test_cells(spark, sample_dir):
    readings = inputs.readings(spark, sample_dir)
    is_test = (clock.weekday("ts") + F.hour("ts")) % 5 == 0
    perturbed = readings.withColumn(
        "players", F.when(is_test, 77).otherwise(F.col("players"))
    )
    assert_same(
        *[
            rows(rhythms.fill_heatmap_gaps(df).drop("observed"))
            for df in (readings, perturbed)
        ]
    )


def query_busy_examples(data_dir: str) -> list[tuple]:
    query = f"""
        SELECT feed, hour_start, peak > 10, held_out FROM ({HOURLY_PEAKS_SQL})
        QUALIFY hour_start - INTERVAL 1 HOUR
            = lag(hour_start) OVER (PARTITION BY feed ORDER BY hour_start)
    """
    return select(data_dir, query)


def test_busy_prediction_covers_held_out_examples(spark, data_dir):
    predictions = rows(models.predict_busy_next_hour(spark, data_dir))
    assert [row[:3] for row in predictions] == [
        example[:3] for example in query_busy_examples(data_dir) if example[3]
    ]
    assert all(0 <= row[3] <= 1 for row in predictions)


def test_busy_prediction_beats_base_rate(spark, typical_dir):
    base_rate = np.mean(
        [
            busy
            for *_, busy, held_out in query_busy_examples(typical_dir)
            if not held_out
        ]
    )
    predictions = models.predict_busy_next_hour(spark, typical_dir).toPandas()
    brier_score = ((predictions.probability - predictions.busy) ** 2).mean()
    assert brier_score <= 0.45 * ((base_rate - predictions.busy) ** 2).mean()


def test_busy_prediction_does_not_leak_target_hour(spark, sample_dir):
    readings = inputs.readings(spark, sample_dir)
    expected = busy_hours.predict_busy_next_hour(readings)
    cutoffs = expected.groupBy("feed").agg(F.max("hour_start").alias("cut"))
    players = F.when(F.col("ts") >= F.col("cut"), 77).otherwise(F.col("players"))
    perturbed = readings.join(cutoffs, "feed", "left").withColumn("players", players)
    probabilities = [
        row[3] for row in rows(busy_hours.predict_busy_next_hour(perturbed))
    ]
    assert probabilities == pytest.approx([row[3] for row in rows(expected)], abs=1e-6)


@pytest.mark.parametrize("players, chance", [(0, 0.0), (50, 1.0)])
def test_busy_prediction_handles_single_class_training_data(spark, players, chance):
    times = [at("2024-01-01") + timedelta(hours=hour) for hour in range(96)]
    readings = create_df(
        spark,
        [(1, n, "f", time, players) for n, time in enumerate(times)],
        READINGS_SCHEMA,
    )
    assert (
        rows(busy_hours.predict_busy_next_hour(readings), "probability")
        == [(chance,)] * 24
    )


def test_clusters_are_compact_and_feeds_are_assigned_to_nearest_centroid(
    spark, typical_dir
):
    profiles = {}
    hourly_sql = "SELECT feed, hour(ts), avg(players) AS m FROM readings GROUP BY ALL HAVING m > 0"
    for feed, hour, mean in select(typical_dir, hourly_sql):
        profiles.setdefault(feed, np.zeros(24))[hour] = mean
    points = np.array([profile / profile.max() for profile in profiles.values()])

    assignments = rows(models.cluster_feed_rhythms(spark, typical_dir))
    feeds, peak_hours, labels, distances = zip(*assignments)
    assert (list(feeds), list(peak_hours)) == (
        list(profiles),
        list(points.argmax(axis=1)),
    )
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[np.array(labels) == label].mean(axis=0) for label in range(4)]
    )
    distance_matrix = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        distance_matrix[np.arange(len(points)), labels], abs=1e-9
    )
    assert np.mean(distance_matrix.argmin(axis=1) == labels) >= 0.95
    assert (
        np.square(distances).sum()
        <= 0.7 * np.square(points - points.mean(axis=0)).sum()
    )


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, kinds):
    hours = [0] * 40 + list(range(kinds))
    readings = [
        (n, 1, f"f{n}", at(f"2024-01-01 0{h}:00"), n + 1) for n, h in enumerate(hours)
    ]
    actual = clusters.cluster_feed_rhythms(create_df(spark, readings, READINGS_SCHEMA))
    assert set(rows(actual, "cluster", "distance")) == {
        (label, 0.0) for label in range(kinds)
    }


def test_learned_timing_improves_peak_capture_on_held_out_days(spark, typical_dir):
    metrics = models.learn_alert_timing(spark, typical_dir).toPandas()
    busy_days_sql = "SELECT feed, count(DISTINCT day) FILTER (top_players > 10) FROM tops GROUP BY feed"
    assert sorted(zip(metrics.feed, metrics.train_days + metrics.test_days)) == select(
        typical_dir, busy_days_sql
    )
    assert metrics.capture.max() <= 1
    assert metrics.capture.mean() >= metrics.plain_capture.mean() + 0.05


def test_timing_is_learned_for_each_feed(spark):
    # One feed grows all day; the other starts at its peak and is empty by noon.
    curves = {
        "evening": lambda hour: round(11 * 1.32**hour),
        "night": lambda hour: 40 - 6 * hour,
    }
    times = [at("2024-01-01") + timedelta(hours=hour) for hour in range(24 * 8)]
    polls = [
        (feed, t, max(0, curve(t.hour)))
        for feed, curve in curves.items()
        for t in times
    ]
    responses = [
        response(n, t, body(("A", players)), feed)
        for n, (feed, t, players) in enumerate(polls)
    ]
    decoded = decode_polls(create_df(spark, responses, "poll_responses"))
    policies = alert_timing.learn_alert_timing(
        alert_timing.alert_candidates(decoded), prior_days=0
    )
    # The baseline rule exhausts its quota by 3 AM. Starting at 6 PM and requiring 40% growth
    # triggers alerts at 6, 8 and 10 PM.
    evening_curve = curves["evening"]
    assert_same(
        rows(policies, "feed", "start_hour", "test_days", "capture", "plain_capture"),
        [
            (
                "evening",
                18,
                2,
                evening_curve(22) / evening_curve(23),
                evening_curve(3) / evening_curve(23),
            ),
            ("night", 0, 2, 1, 1),
        ],
    )


def test_timed_alerts_match_sequential_policy_replay(spark, data_dir):
    policy_rows = rows(models.learn_alert_timing(spark, data_dir))
    policies = {row[0]: alert_timing.Policy(*row[1:5]) for row in policy_rows}
    candidates_sql = "SELECT feed, poll_ts, poll_id, top_players FROM tops"
    daily_alerts = {}
    for feed, time, poll_id, players in select(data_dir, candidates_sql):
        policy = policies[feed]
        sent = daily_alerts.setdefault((feed, time.date()), [])
        if sent:
            cooldown_elapsed = time - sent[-1][2] >= timedelta(
                minutes=policy.pause_minutes
            )
            is_due = cooldown_elapsed and players > sent[-1][3] * policy.growth
        else:
            is_due = time.hour >= policy.start_hour and players > policy.min_players
        if is_due and players > 10 and len(sent) < 4:
            sent.append((poll_id, feed, time, players, len(sent) + 1))
    assert rows(models.timed_alerts(spark, data_dir)) == sorted(
        sum(daily_alerts.values(), [])
    )


def test_baseline_policy_reproduces_baseline_alerts(spark, data_dir):
    candidates = alert_timing.alert_candidates(inputs.polls(spark, data_dir))
    baseline_cols = {
        name: F.lit(value)
        for name, value in alert_timing.policy_grid()[0]._asdict().items()
    }
    policies = candidates.select("feed").distinct().withColumns(baseline_cols)
    expected_sql = "SELECT poll_id, feed, poll_ts, top_players, asked FROM alerts"
    assert rows(alert_timing.timed_alerts(candidates, policies)) == select(
        data_dir, expected_sql
    )


def test_sole_active_server_triggers_alerts_unless_stuck_at_capacity(spark, tmp_path):
    # Synthetic servers, each listed with an empty one. Two are legitimate, and one of those
    # reaches capacity.
    rng = random.Random(3)
    curves = {
        "honest": lambda hour: rng.randint(12, 22) * (hour >= 18),
        "popular": lambda hour: 24 * (hour >= 16),
        "stuck": lambda hour: 24,
    }
    responses = []
    for feed, curve in curves.items():
        for step in range(12 * 72):
            time = at("2024-01-01") + timedelta(minutes=5 * step)
            servers = [("server", curve(time.hour)), ("empty", 0)]
            entries = [
                dict(name=n, players=p, bots=0, max_players=24) for n, p in servers
            ]
            responses.append(response(len(responses), time, body(*entries), feed))
    input_dir = write_tables(tmp_path, poll_responses=responses)
    flagged = models.inflated_server_scores(spark, input_dir).where("score > 0.5")
    assert rows(flagged, "feed", "name", "sign") == [("stuck", "server", "frozen")]
    alert_counts = models.trusted_alerts(spark, input_dir).groupBy("feed").count()
    assert rows(alert_counts) == [("honest", 12), ("popular", 12)]


def test_flagged_server_neither_triggers_nor_suppresses_alerts(spark):
    server_lists = [[("cheat", 50), ("A", 3)], [("cheat", 50), ("B", 12), ("A", 12)]]
    responses = [
        response(n, at("2024-01-01"), body(*servers))
        for n, servers in enumerate(server_lists)
    ]
    responses += [
        responses[1],
        response(2, at("2024-01-01"), body(("cheat", 50)), "2/other"),
    ]
    scores = [("1/map", "cheat", 0.9), ("1/map", "B", 0.5)]
    alerts = inflation.trusted_alerts(
        decode_polls(create_df(spark, responses, "poll_responses")),
        create_df(spark, scores, "feed string, name string, score double"),
    )
    assert rows(alerts, "poll_id", "top_server", "alert_no") == [
        (1, "B", 1),
        (2, "cheat", 1),
    ]


def test_trusted_alerts_match_baseline_when_no_servers_are_flagged(spark, data_dir):
    empty_scores = create_df(spark, [], "feed string, name string, score double")
    expected_sql = (
        "SELECT poll_id, feed, poll_ts, top_server, top_players, asked FROM alerts"
    )
    trusted = inflation.trusted_alerts(inputs.polls(spark, data_dir), empty_scores)
    assert rows(trusted) == select(data_dir, expected_sql)


def test_inflated_servers_score_higher_than_legitimate_servers(spark):
    rng = random.Random(8)

    # Synthetic servers. Each inflation pattern maps a true player count to (players, bots).
    inflation_patterns = {
        "frozen": lambda true_count: (9, 0),
        "overfull": lambda true_count: (true_count and true_count + 32, 0),
        "bot_filled": lambda true_count: (true_count, true_count),
    }
    responses = []
    for feed, inflate in inflation_patterns.items():
        for step in range(6 * 48):
            time = at("2024-01-01") + timedelta(minutes=10 * step)
            counts = [rng.randrange(6, 20) * (time.hour >= 12) for _ in range(7)]
            servers = [(f"honest {n}", count, 2) for n, count in enumerate(counts[1:])]
            servers += [
                ("always full", 32 * (time.hour >= 12), 0),
                ("cheat", *inflate(counts[0])),
            ]
            entries = [
                dict(name=n, players=p, bots=b, max_players=32) for n, p, b in servers
            ]
            responses.append(response(len(responses), time, body(*entries), feed))
    polls = decode_polls(
        create_df(spark, responses, "poll_responses"), details=["capacities", "bots"]
    )
    scores = rows(
        inflation.inflated_server_scores(polls), "feed", "name", "score", "sign"
    )
    assert len(scores) == len(inflation_patterns) * 8
    for feed, name, score, signal in scores:
        assert (
            (score > 0.9 and signal == feed)
            if name == "cheat"
            else (score < 0.05 and not signal)
        )


def test_all_servers_are_scored_and_few_are_flagged(spark, sample_dir):
    scores = rows(
        models.inflated_server_scores(spark, sample_dir), "feed", "name", "score"
    )
    assert [s[:2] for s in scores] == select(
        sample_dir, "SELECT DISTINCT feed, name FROM entries"
    )
    assert all(0 <= score <= 1 for *_, score in scores)
    assert 0 < np.mean([score > 0.5 for *_, score in scores]) < 0.1
