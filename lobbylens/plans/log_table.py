"""Incremental loading of the pollers' text logs into a table shared by all log analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.analytics.log_audit import rebuild_polls_from_log, stray_lines
from lobbylens.rules import DEFAULT_RULE, DEFAULT_WORDING, AlertRule, Wording
from lobbylens.sources.scratch import materialize
from lobbylens.sources.stores import IdempotentAppendTable
from lobbylens.sources.text_log import find_earliest_unseen_mtime, scan_numbered_log

_LINES_SCHEMA = "feed string, file string, line_no bigint, log_id bigint, line string"
_KEY_COLUMNS = ["log_id", "line_no"]


def _file_digest(table: DataFrame) -> int:
    """Hash the table's file names. Every write changes the hash, even a partial one."""
    return hash(frozenset(table.inputFiles()))


class LogTable:
    """A plain Parquet table of numbered lines, with all the columns of ``activity_log``."""

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self._table = IdempotentAppendTable(
            spark, table_dir, _LINES_SCHEMA, key=_KEY_COLUMNS, together=["log_id"]
        )
        # Cached line offset for each log file, valid only while the table's digest is unchanged.
        self._progress: DataFrame | None = None
        self._digest: int | None = None

    def load(self, log_dir: str) -> None:
        """Append complete lines missing from the table. Safe to interrupt and rerun.

        Each file resumes after its last stored line. Only files with gaps from an interrupted load
        are compared with the table line by line.

        If the table is unchanged since this instance's last load, neither the table nor log files
        older than the earliest modified one are scanned. Otherwise both are scanned in full, so
        reuse one instance across loads, or move rotated files out once they are loaded.
        """
        spark, existing = self._table.spark, self.read()
        if _file_digest(existing) == self._digest:
            offsets = materialize(self._progress)
            min_mtime = find_earliest_unseen_mtime(spark, log_dir, offsets)
            if min_mtime is not None:
                self._carry_on(log_dir, offsets, min_mtime)
            return
        max_line_no = F.max("line_no")
        has_gaps = (F.count("*") != max_line_no).alias("gaps")
        offsets = materialize(
            existing.groupBy("log_id").agg(max_line_no.alias("line_no"), has_gaps)
        )
        contiguous_logs = offsets.filter(~F.col("gaps"))
        logs_with_gaps = offsets.filter("gaps")
        if logs_with_gaps.isEmpty():
            self._carry_on(
                log_dir, contiguous_logs.withColumn("stamp", F.lit(None).cast("long"))
            )
        else:
            overlap = existing.join(logs_with_gaps, "log_id", "semi")
            self._table.add(
                scan_numbered_log(spark, log_dir, after=contiguous_logs), overlap
            )

    def _carry_on(
        self, log_dir: str, offsets: DataFrame, min_mtime: int | None = None
    ) -> None:
        """Append lines after ``offsets`` to a table without gaps, and cache the new offsets."""
        scanned = []
        lines = scan_numbered_log(
            self._table.spark, log_dir, offsets, min_mtime, scanned.append
        )
        self._table.add(lines, stored=lines.limit(0))
        previous = offsets.select("log_id", "line_no", F.col("stamp").alias("earlier"))
        by_file = previous.unionByName(scanned[0], allowMissingColumns=True).groupBy(
            "log_id"
        )
        stamp = F.coalesce(F.max("stamp"), F.max("earlier")).alias("stamp")
        self._progress = by_file.agg(F.max("line_no").alias("line_no"), stamp)
        self._digest = _file_digest(self.read())

    def read(self) -> DataFrame:
        """Return all loaded lines."""
        return self._table.read()

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of lines as they are loaded."""
        return self._table.spark.readStream.schema(_LINES_SCHEMA).parquet(
            self._table.path
        )


def recover_polls(
    spark: SparkSession,
    log_dir: str,
    output_dir: str,
    rule: AlertRule = DEFAULT_RULE,
    wording: Wording = DEFAULT_WORDING,
) -> DataFrame:
    """The polls in a text log of this wording; other lines go to ``<output_dir>/stray_lines``."""
    lines = scan_numbered_log(spark, log_dir)
    quarantine = IdempotentAppendTable(
        spark, f"{output_dir}/stray_lines", _LINES_SCHEMA, key=_KEY_COLUMNS
    )
    quarantine.add(stray_lines(lines, rule, wording))
    return rebuild_polls_from_log(lines, wording, copies=False)
