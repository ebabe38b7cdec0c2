"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from lobbylens.queries import alerts, catalog, logs, polls, servers, trends

READ_ONLY_QUERIES = [
    name
    for name, query in catalog().items()
    if query.__module__
    in {module.__name__ for module in (alerts, logs, polls, servers, trends)}
]


@pytest.fixture
def final_plan(spark, awkward_dir, capsys):
    def run_and_explain(name: str) -> str:
        result = catalog()[name](spark, awkward_dir)
        result.collect()
        result.explain()
        return capsys.readouterr().out.split("+- == Initial Plan ==")[0]

    return run_and_explain


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_scans_and_parses_once_without_cross_joins_or_python_udfs(
    final_plan, name
):
    plan = final_plan(name)
    assert len(re.findall(r"FileScan parquet \[[^\]]*\b(?:body|line)#", plan)) <= 1
    assert plan.count("from_json(") <= 1
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_feed_filter_is_pushed_down_to_scan(final_plan):
    assert re.search(r"PushedFilters: \[.*EqualTo\(feed,", final_plan("filter_feed"))


def test_reports_prune_columns_to_feed_and_line(final_plan):
    assert "ReadSchema: struct<feed:string,line:string>" in final_plan("peak_heatmap")


@pytest.mark.parametrize(
    "name", ["top_servers", "trending_feeds", "recipient_daily_digest"]
)
def test_top_n_limit_is_applied_before_shuffle(final_plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", final_plan(name))


@pytest.mark.parametrize("name", ["busiest_server", "peak_heatmap"])
def test_query_preserves_session_config(spark, awkward_dir, name):
    session = spark.newSession()
    original_conf = session.conf.getAll
    catalog()[name](session, awkward_dir).collect()
    assert session.conf.getAll == original_conf
