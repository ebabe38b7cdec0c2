"""Tests that staged job input files are a fraction of their uncompressed size."""

import pytest

from lobbylens.queries import catalog
from lobbylens.sources import landing
from tests.support import (
    at,
    body,
    create_df,
    response,
    rows,
    capture_temp_file_size_ratios,
)


@pytest.mark.parametrize(
    "name, limits",
    [
        # Lines that the monitor appends to the existing log are not compressed.
        ("monitor_to_reports", {".json": 0.25, ".txt": 0.5}),
        ("monitor_polls", {".json": 0.25}),
        ("monitor_stream", {".json": 0.25}),
        ("stream_polls", {".json": 0.25}),
        ("validate_responses", {".json": 0.25}),
    ],
)
def test_staged_files_are_compressed(spark, sample_dir, monkeypatch, name, limits):
    size_ratios = capture_temp_file_size_ratios(monkeypatch)
    assert not catalog()[name](spark, sample_dir).isEmpty()
    assert size_ratios.keys() == limits.keys()
    assert all(size_ratios[extension] < limit for extension, limit in limits.items())


def test_land_responses_splits_large_batch_into_multiple_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "_RESPONSES_PER_FILE", 10)
    responses = [response(n, at("2024-01-01"), body(("A", n))) for n in range(40)]
    landing.land_responses(
        create_df(spark, responses, "poll_responses").coalesce(1), str(tmp_path)
    )
    assert len(list(tmp_path.glob("*.json.gz"))) == 4
    assert rows(landing.scan_responses(spark, str(tmp_path))) == responses
