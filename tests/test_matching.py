"""Tests comparing the edit-distance join and feed similarity search with brute-force results."""

import random
from itertools import combinations, groupby
from string import ascii_lowercase, ascii_uppercase

import pytest

from lobbylens.analytics import similarity
from lobbylens.analytics.similarity import similar_feeds
from lobbylens.operators.edit_join import close_pairs
from lobbylens.queries import inputs, servers
from tests.support import (
    assert_matches_sql,
    create_df,
    log_rows,
    rows,
    select,
    write_tables,
)


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return prev_row[-1]


def brute_force_close_pairs(records, max_edits) -> list[tuple]:
    return [
        (scope, a[1], b[1], distance)
        for scope, group in groupby(sorted(records), key=lambda record: record[0])
        for a, b in combinations(group, 2)
        if abs(len(a[2]) - len(b[2])) <= max_edits
        and (distance := edit_distance(a[2], b[2])) <= max_edits
    ]


def mutate_text(rng: random.Random, text: str) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        inserted = rng.choice(["", "a", "b", "é", "\u0301", "夜", "\U0001fa81"])
        text = text[:pos] + inserted + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize(
    "max_edits, crowd", [(2, 1000), (2, 3), (1, 2), (3, 20), (0, 2)]
)
def test_close_pairs_are_independent_of_bucket_splitting(spark, max_edits, crowd):
    rng = random.Random(max_edits)
    base_texts = ["", "ab", "aaaaaaa", "abababab", "public server #12 | fast respawn"]
    records = [
        (rng.choice("xy"), n, mutate_text(rng, rng.choice(base_texts)))
        for n in range(300)
    ]
    records += [("z", n, f"public server #{n * 7} | fast respawn") for n in range(80)]
    df = create_df(spark, records, "scope string, item bigint, text string")
    assert rows(close_pairs(df, max_edits, crowd)) == brute_force_close_pairs(
        records, max_edits
    )


def test_name_variants_match_brute_force(spark, data_dir):
    lowercase_map = str.maketrans(ascii_uppercase, ascii_lowercase)
    names = select(data_dir, "SELECT DISTINCT feed, name FROM entries")
    records = [
        (feed, name, name.strip(" ").translate(lowercase_map)) for feed, name in names
    ]
    expected = brute_force_close_pairs(
        [record for record in records if len(record[2]) >= 5], 2
    )
    assert expected and rows(servers.server_name_variants(spark, data_dir)) == expected


@pytest.mark.parametrize("block_factor", [0.3, 2, 100])
def test_similar_feeds_with_ties_are_independent_of_block_factor(
    spark, tmp_path, block_factor
):
    rng = random.Random(4)
    feeds = [
        (f"{rng.choice('aB～🪁')}{n}", n % 7 // 6, "map", None) for n in range(300)
    ]
    log = []
    for log_id, (feed, *_) in enumerate(feeds):
        hours = rng.sample(range(10, 24), rng.randrange(1, 3))
        lines = [
            f"2024-01-01 {h}:00:00 - INFO - A : {rng.choice([0, 3, 6])}" for h in hours
        ]
        log += log_rows(lines, feed, log_id)
    input_dir = write_tables(tmp_path, activity_log=log, feeds=feeds[5:])
    readings = inputs.readings(spark, input_dir)
    actual = similar_feeds(
        readings, inputs.feeds(spark, input_dir), block_factor=block_factor
    )
    assert assert_matches_sql(actual, "similar_feeds", input_dir) > 500


def test_most_block_pairs_are_pruned(spark, tmp_path, monkeypatch):
    rng, log, routed_dfs = random.Random(6), [], []
    feeds = [(f"feed {n}", 1, "map", None) for n in range(600)]
    for log_id, (feed, *_) in enumerate(feeds):
        peaks = [
            rng.randint(1, 4) + 60 * (hour == log_id % 12 * 2) for hour in range(24)
        ]
        lines = [
            f"2024-01-01 {h:02d}:00:00 - INFO - A : {peak}"
            for h, peak in enumerate(peaks)
        ]
        log += log_rows(lines, feed, log_id)
    input_dir = write_tables(tmp_path, activity_log=log, feeds=feeds)
    original_route = similarity.route

    def route_spy(*args):
        routed_dfs.append(original_route(*args))
        return routed_dfs[-1]

    monkeypatch.setattr(similarity, "route", route_spy)
    actual = similar_feeds(
        inputs.readings(spark, input_dir),
        inputs.feeds(spark, input_dir),
        block_factor=1,
    )
    assert_matches_sql(actual, "similar_feeds", input_dir)
    block_pairs = set(rows(routed_dfs[0], "block", "target"))
    assert len(block_pairs) < 0.15 * len({block for block, _ in block_pairs}) ** 2
