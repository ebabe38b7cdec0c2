"""Test every query against its reference SQL and on empty tables."""

import pytest

from lobbylens.queries import catalog, sql
from tests.support import assert_matches_sql, rows


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_sql(spark, data_dir, name):
    assert assert_matches_sql(catalog()[name](spark, data_dir), name, data_dir) > 0


@pytest.mark.parametrize("name", catalog())
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert rows(catalog()[name](spark, empty_dir)) == []
