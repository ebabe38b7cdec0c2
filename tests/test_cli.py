"""End-to-end tests of the CLI commands."""

import pytest

from lobbylens.cli import main
from lobbylens.sources.landing import land_responses
from tests.support import assert_matches_sql, at, body, create_df, response, rows


@pytest.fixture
def folders(spark, tmp_path):
    polls = [
        response(n, at(f"2024-01-01 1{n}:00"), body(("A", 4 + n))) for n in range(6)
    ]
    land_responses(create_df(spark, polls, "poll_responses"), str(tmp_path / "in"))
    return [str(tmp_path / "in"), str(tmp_path / "out")]


@pytest.mark.parametrize(
    "job, table",
    [("status", "feed_status"), ("archive", "polls"), ("silence", "feed_pulses")],
)
def test_stream_command_writes_output_table(tmp_path, folders, job, table):
    main(["stream", job, *folders])
    assert list((tmp_path / "out" / table).rglob("*.parquet"))


def test_query_command_writes_result(spark, awkward_dir, tmp_path):
    main(["query", "top_servers", awkward_dir, "--output", str(tmp_path / "top")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "top")), "top_servers", awkward_dir
    )
