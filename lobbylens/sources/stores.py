"""Three Parquet table types that make jobs safe to interrupt and rerun.

* :class:`IdempotentAppendTable` is a plain table that only appends rows with new keys.
* :class:`Journal` does the same in numbered batches, each committed atomically.
* :class:`Snapshot` holds mutable rows and can be updated incrementally from a journal.

A table may be partitioned by a date column. A write then reads and modifies only the affected
partitions, so its cost scales with the input rather than the table's history. Concurrent writers
are not supported.
"""

import math
import posixpath
import re
import secrets
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lobbylens.sources import files
from lobbylens.sources.files import ManagedFolder
from lobbylens.sources.scratch import materialize
from lobbylens.sources.tables import empty_table

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BATCH = "batch"


@dataclass
class _Table:
    spark: SparkSession
    path: str
    schema: str
    partition: str | None = None

    def __post_init__(self) -> None:
        # Spark would write to such a path but read it as a glob, so the table would appear empty.
        if set(self.path) & set("*?[]{}"):
            raise ValueError(
                f"a table's path must not contain any of *?[]{{}}: {self.path}"
            )

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _load(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).select(*self.columns)

    def _save(
        self, df: DataFrame, folder: str, cluster_cols: Sequence[str] = ()
    ) -> None:
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        partition_cols = [self.partition] if self.partition else []
        rebalanced = df.select(*self.columns).hint(
            "rebalance", *partition_cols, *cluster_cols
        )
        options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
            # With the default attempt ID, this write would also commit a killed write's output.
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
        }
        rebalanced.write.options(**options).mode("append").partitionBy(
            *partition_cols
        ).parquet(folder)

    def _partitions(self, parent: str, dates_of: DataFrame | None) -> list[str]:
        """List partition folders under ``parent``, pruned to the dates in ``dates_of`` if given."""
        if dates_of is None:
            return files.glob_paths(self.spark, f"{parent}/{self.partition}=*")
        dates_df = dates_of.agg(
            F.collect_set(F.array(self.partition)).cast("array<array<string>>")
        )
        dates = ",".join(date or _NULL_PARTITION for (date,) in dates_df.first()[0])
        return (
            files.glob_paths(self.spark, f"{parent}/{self.partition}={{{dates}}}")
            if dates
            else []
        )


def _exclude_existing_keys(
    df: DataFrame, stored: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    existing_keys = stored.select(
        *[F.col(name).alias(f"stored_{name}") for name in key_cols]
    )
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"stored_{name}")) for name in key_cols
    ]
    return df.join(existing_keys, join_conditions, "left_anti")


@dataclass(kw_only=True)
class IdempotentAppendTable(_Table):
    """A plain Parquet table that keeps one row per ``key``, even when writes are retried.

    Rows are clustered by the ``together`` columns to improve compression.
    """

    key: Sequence[str]
    together: Sequence[str] = ()

    def read(self, dates_of: DataFrame | None = None) -> DataFrame:
        """Read the table, pruned to the partitions present in ``dates_of`` if given."""
        folders = files.glob_paths(self.spark, self.path)
        if folders and self.partition and dates_of is not None:
            folders = self._partitions(self.path, dates_of)
        return self._load(folders)

    def add(self, df: DataFrame, stored: DataFrame | None = None) -> None:
        """Append the rows with new keys. ``df`` must have unique keys and is read twice.

        If only a known subset of existing rows can match, pass it as ``stored`` to skip the rest.
        """
        stored = self.read(dates_of=df) if stored is None else stored
        self._save(
            _exclude_existing_keys(df, stored, self.key), self.path, self.together
        )


@dataclass
class _VersionedTable(_Table):
    """A table that writes each version to its own folder, committed by Spark's ``_SUCCESS`` marker.

    To keep versions from accumulating in a long-running stream, the writer deletes those it wrote
    once neither the current nor the previous table state references them.
    """

    _written: list[ManagedFolder] = field(default_factory=list, init=False, repr=False)

    def _versions(self) -> dict[str, int]:
        markers = files.glob_paths(self.spark, f"{self.path}/version=*/_SUCCESS")
        folders = [posixpath.dirname(marker) for marker in markers]
        return {
            folder: int(folder.rpartition("=")[2].partition("_")[0])
            for folder in folders
        }

    @property
    def version(self) -> int:
        """The latest committed version number, or 0 if there is none."""
        return max(self._versions().values(), default=0)

    def _complete(
        self, versions: Collection[str], dates_of: DataFrame | None
    ) -> list[str]:
        """List the partition folders of the given versions, oldest version first."""
        folders = (
            self._partitions(f"{self.path}/version=*", dates_of) if versions else []
        )
        return [folder for folder in folders if posixpath.dirname(folder) in versions]

    def _commit(
        self, df: DataFrame, version: int, live_paths: Iterable[str], suffix: str = ""
    ) -> None:
        """Write a version, then delete this writer's older ones unreferenced by ``live_paths``."""
        live_names = {name for folder in live_paths for name in folder.split("/")}
        stale_folders = [
            f for f in self._written if posixpath.basename(f.path) not in live_names
        ]
        folder = ManagedFolder(self.spark, f"{self.path}/version={version:09d}{suffix}")
        self._save(df, folder.path)
        self._written.append(folder)
        for stale_folder in stale_folders:
            stale_folder.remove()
            self._written.remove(stale_folder)


@dataclass(kw_only=True)
class Journal(_VersionedTable):
    """An append-only table of numbered batches with one row per ``key``. It must be partitioned.

    A batch whose number is a multiple of one of the ``spans`` is compacted with the earlier batches
    in that span, and its folder supersedes theirs. With a batch every five minutes, that leaves
    about one folder a day, and no row is written more than three times.
    """

    key: Sequence[str]
    spans: Sequence[int] = (16, 256)

    def __post_init__(self) -> None:
        super().__post_init__()
        self.schema = f"{self.schema}, {_BATCH} int"

    def read(self, after: int = 0) -> DataFrame:
        """Read all batches with a batch number greater than ``after``."""
        df = self._folders_after(self._live(), after)
        return (df.filter(F.col(_BATCH) > after) if after else df).drop(_BATCH)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return rows with new keys, materializing the anti-join if any. ``df`` is read twice."""
        folders = self._complete(self._live(), dates_of=df)
        return (
            materialize(_exclude_existing_keys(df, self._load(folders), self.key))
            if folders
            else df
        )

    def append(self, df: DataFrame) -> None:
        """Commit ``df`` as the next batch. It must already be filtered by :meth:`unseen`."""
        live_versions = self._live()
        batch_id = max(live_versions.values(), default=0) + 1
        after = batch_id - max(
            span for span in (1, *self.spans) if batch_id % span == 0
        )
        batch = df.withColumn(_BATCH, F.lit(batch_id)).select(*self.columns)
        self._commit(
            batch.union(self._folders_after(live_versions, after)),
            batch_id,
            live_versions,
            f"_after{after}",
        )

    def _live(self) -> dict[str, int]:
        """Map each committed folder not superseded by compaction to its last batch number."""
        live_versions, upper_bound = {}, math.inf
        for folder, batch_id in reversed(self._versions().items()):
            if batch_id <= upper_bound:
                match = re.search(r"_after(\d+)_", posixpath.basename(folder))
                live_versions[folder], upper_bound = batch_id, (
                    int(match[1]) if match else batch_id - 1
                )
        return live_versions

    def _folders_after(self, versions: dict[str, int], after: int) -> DataFrame:
        return self._load(
            [folder for folder, batch_id in versions.items() if batch_id > after]
        )


@dataclass
class Snapshot(_VersionedTable):
    """A mutable table. A write replaces all rows or, if partitioned, the affected partitions."""

    def read(self, dates_of: DataFrame | None = None) -> DataFrame:
        """Read the current rows, pruned to the partitions present in ``dates_of`` if given."""
        return self._load(self._current(dates_of))

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table with ``df``. No-op if it already has a committed version."""
        if not self._versions():
            self.replace(df, version=0)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Commit ``df`` as ``version``, which defaults to the next version number."""
        live_paths = self._current() if self._written else []
        self._commit(df, self.version + 1 if version is None else version, live_paths)

    def catch_up(
        self, journal: Journal, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``merge_fn`` to the unprocessed journal rows and commit the result.

        The commit uses the journal's batch number as its version, so rows are merged exactly once.
        """
        current_version = self.version
        target_version = journal.version
        if target_version > current_version:
            self.replace(merge_fn(journal.read(after=current_version)), target_version)

    def _current(self, dates_of: DataFrame | None = None) -> list[str]:
        """List the latest committed folder for the table or, if partitioned, for each partition."""
        if not self.partition:
            return list(self._versions())[-1:]
        folders = self._complete(self._versions(), dates_of)
        return list({posixpath.basename(folder): folder for folder in folders}.values())
