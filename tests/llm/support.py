"""Synthetic text generators and pure Python reference implementations for the corpus tests."""

import random
from collections.abc import Iterable
from string import ascii_lowercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def table(
    spark: SparkSession, records: Iterable[tuple], schema_ddl: str, *extra_cols: str
) -> DataFrame:
    """Create a multi-partition DataFrame with a placeholder column for each name in ``extra_cols``."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )
    placeholders = dict.fromkeys(extra_cols, F.lit("filler"))
    return spark.createDataFrame(arrow_table).withColumns(placeholders).repartition(3)


def documents(
    spark: SparkSession, records: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    return table(spark, records, "doc_id long, text string", *extra_cols)


def words(
    rng: random.Random, num_words: int, alphabet: str = ascii_lowercase
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    ]


def random_text(
    rng: random.Random, num_words: int, alphabet: str = ascii_lowercase
) -> str:
    return " ".join(words(rng, num_words, alphabet))


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def select(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables and return its rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "conversations"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).fetchall()
