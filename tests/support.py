"""Helpers for building small test inputs and comparing results."""

import gzip
import json
import math
import uuid
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lobbylens.queries import sql
from lobbylens.sources.files import ManagedFolder
from lobbylens.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def body(*servers) -> str:
    """Build a JSON response body from ``(name, players)`` pairs or full server entries."""
    entries = [
        dict(zip(("name", "players"), s)) if isinstance(s, tuple) else s
        for s in servers
    ]
    return json.dumps({"response": {"servers": entries}})


def response(
    poll_id: int, poll_time: datetime, payload: str | None, feed="1/map", landed=None
) -> tuple:
    return poll_id, feed, poll_time, landed or poll_time, payload


def log_rows(lines, feed="1/map", log_id=1) -> list[tuple]:
    return [
        (log_id, line_number, feed, line)
        for line_number, line in enumerate(lines, start=1)
    ]


def _to_arrow_table(records, schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array([record[i] for record in records], _ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(fields)
        }
    )


def create_df(spark: SparkSession, records, schema: str) -> DataFrame:
    """Create a DataFrame from tuples; ``schema`` is an input table name or a DDL string."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_to_arrow_table(records, schema), schema)


def write_tables(data_dir: Path, **tables) -> str:
    """Write the four input tables as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def capture_temp_file_size_ratios(monkeypatch) -> dict[str, float]:
    """Record on-disk to uncompressed size ratios by extension as managed folders are removed."""
    ratios, original_remove = {}, ManagedFolder.remove

    def read_uncompressed(file: Path) -> bytes:
        return (
            gzip.decompress(file.read_bytes())
            if file.suffix == ".gz"
            else file.read_bytes()
        )

    def measure_and_remove(folder: ManagedFolder) -> None:
        for extension in (".json", ".txt"):
            if part_files := list(
                Path(folder.path.removeprefix("file:")).rglob(f"part-*{extension}*")
            ):
                disk_bytes = sum(file.stat().st_size for file in part_files)
                ratios[extension] = disk_bytes / sum(
                    len(read_uncompressed(file)) for file in part_files
                )
        original_remove(folder)

    monkeypatch.setattr(ManagedFolder, "remove", measure_and_remove)
    return ratios


def capture_materialized(monkeypatch, module) -> list[DataFrame]:
    """Return a list that records DataFrames, plans intact, as ``module`` materializes them."""
    captured = []
    original_materialize = module.materialize

    def capture_and_materialize(df: DataFrame) -> DataFrame:
        captured.append(df)
        return original_materialize(df)

    monkeypatch.setattr(module, "materialize", capture_and_materialize)
    return captured


def max_stage_task_count(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the largest task count among its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return max(stage.numTasks for stage in stages if stage)


def _sort_records(records) -> list[tuple]:
    def sort_key(record):
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in record
        ]

    return sorted(records, key=sort_key)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the given columns, as sorted tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_records(zip(*[column.to_pylist() for column in table.columns]))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def select(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement, which may use the common CTEs, and return its sorted rows."""
    with connect_duckdb(data_dir) as connection:
        return _sort_records(connection.sql(sql.with_common_ctes(statement)).fetchall())


def assert_same(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows are equal, ignoring order and comparing floats to nine digits."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    for row, expected_row in zip(_sort_records(actual), _sort_records(expected)):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> int:
    """Assert that a DataFrame matches the query's reference SQL, and return the row count."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql.load_statement(query_name))
        assert df.columns == relation.columns, f"{df.columns} != {relation.columns}"
        expected = relation.fetchall()
    assert_same(rows(df), expected)
    return len(expected)
