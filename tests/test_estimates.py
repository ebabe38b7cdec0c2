"""Check estimates against their error bounds and level shifts against a brute-force search."""

from bisect import bisect_left, bisect_right
from datetime import timedelta
from fractions import Fraction
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st

from lobbylens.functions.kernels import find_segment_starts
from lobbylens.queries import servers, trends
from tests.support import assert_same, at, body, response, rows, select, write_tables

EXACT_DISTINCT_NAMES_SQL = """
    WITH listed AS (FROM entries JOIN feeds USING (feed))
    SELECT app_id, 'day', day, count(DISTINCT name) FROM listed GROUP BY ALL
    UNION ALL
    SELECT app_id, 'week', date_trunc('week', day)::DATE, count(DISTINCT name)
    FROM listed GROUP BY ALL
    UNION ALL
    SELECT app_id, 'all', min(day), count(DISTINCT name) FROM listed GROUP BY ALL
"""


def assert_distinct_servers_are_close(spark, data_dir):
    estimates = rows(servers.approx_distinct_servers(spark, data_dir))
    exact_counts = select(data_dir, EXACT_DISTINCT_NAMES_SQL)
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_counts]
    for (*_, estimate), (*_, exact_count) in zip(estimates, exact_counts):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_distinct_servers(spark, data_dir):
    assert_distinct_servers_are_close(spark, data_dir)


def test_distinct_servers_beyond_sketch_exact_range(spark, tmp_path):
    responses = []
    for poll_id in range(3000):
        payload = body(*[(f"s{poll_id * 30 + i}", 0) for i in range(50)])
        responses.append(
            response(
                poll_id, at("2024-01-01") + timedelta(minutes=5 * poll_id), payload
            )
        )
    data_dir = write_tables(
        tmp_path, poll_responses=responses, feeds=[("1/map", 1, "map", None)]
    )
    assert_distinct_servers_are_close(spark, data_dir)


def test_player_quantiles(spark, data_dir):
    exact_sql = "SELECT feed, list(players ORDER BY players) FROM servers WHERE players > 0 GROUP BY 1"
    values_by_feed = dict(select(data_dir, exact_sql))
    estimates = rows(servers.approx_player_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == [
        (feed, len(values)) for feed, values in values_by_feed.items()
    ]
    for feed, n_samples, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in values_by_feed[feed]
            assert (
                bisect_left(values_by_feed[feed], value)
                <= (probability + 0.01) * n_samples
            )
            assert (
                bisect_right(values_by_feed[feed], value)
                >= (probability - 0.01) * n_samples
            )


def test_frequent_leaders(spark, data_dir):
    exact_counts = dict(
        select(data_dir, "SELECT name, count(players) FROM records GROUP BY name")
    )
    total = sum(exact_counts.values())
    expected = [
        (name, count, total)
        for name, count in exact_counts.items()
        if count >= 0.0015 * total
    ]
    assert (
        expected and rows(servers.approx_frequent_leaders(spark, data_dir)) == expected
    )


def reference_binary_segmentation(series: list[tuple]) -> list[list[tuple]]:
    """Split ``(day, value)`` pairs using a naive implementation of binary segmentation."""

    def cost(segment):
        mean = Fraction(sum(value for _, value in segment), len(segment))
        return sum((value - mean) ** 2 for _, value in segment)

    splits = [
        (cost(series[:i]) + cost(series[i:]), i) for i in range(3, len(series) - 2)
    ]
    if not splits or cost(series) - min(splits)[0] <= 200:
        return [series]
    return reference_binary_segmentation(
        series[: min(splits)[1]]
    ) + reference_binary_segmentation(series[min(splits)[1] :])


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.sampled_from([0, 10, 20, 999_999_999]), min_size=1, max_size=16))
def test_segment_starts_break_ties_exactly(values):
    expected = [
        segment[0][0]
        for segment in reference_binary_segmentation(list(enumerate(values)))
    ]
    assert find_segment_starts(values, 3, 200) == expected


def test_does_not_split_when_gain_equals_threshold():
    assert find_segment_starts([0] * 4 + [10] * 4, 3, 200) == [0]
    assert find_segment_starts([0] * 4 + [10] * 4, 3, 199) == [0, 4]


def test_level_shifts(spark, data_dir):
    daily_peaks = select(
        data_dir, "SELECT feed, ts::DATE, max(players) FROM readings GROUP BY ALL"
    )
    expected = [
        (
            feed,
            segment[0][0],
            segment[-1][0],
            len(segment),
            sum(peak for _, peak in segment) / len(segment),
        )
        for feed, series in groupby(daily_peaks, key=lambda row: row[0])
        for segment in reference_binary_segmentation([row[1:] for row in series])
    ]
    assert_same(rows(trends.activity_level_shifts(spark, data_dir)), expected)
