"""Queries that run the batch jobs on archived tables.

Each function converts the archive to the job's input format (landed files or successive batches),
runs the job in a new subdirectory of the shared checkpoint directory, and returns its stored
output.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.operators import quota
from lobbylens.operators.messages import render_log_lines
from lobbylens.operators.polls import poll_activity
from lobbylens.operators.reports import label_peaks, label_reports
from lobbylens.plans import intake, report
from lobbylens.plans.directory import ServerDirectory
from lobbylens.plans.history import PollHistory, ReportHistory
from lobbylens.plans.log_table import recover_polls
from lobbylens.plans.monitor import Monitor, Outbox, run_monitor, write_log
from lobbylens.queries import inputs
from lobbylens.rules import Wording
from lobbylens.sources.counters import scan_counter_files, write_counter_files
from lobbylens.sources.deliveries import cut_deliveries
from lobbylens.sources.landing import land_responses
from lobbylens.sources.scratch import materialize, scratch_folder, temporary_folder
from lobbylens.sources.text_log import append_log

# Split on LF only, so an archived line containing a carriage return is read back as one line.
_LINE_END = "\n"
_LAST_CUTOFF = date(2024, 3, 11)


@contextmanager
def _temp_landing_dir(spark: SparkSession, data_dir: str) -> Iterator[str]:
    with temporary_folder(spark, "landing") as landing_dir:
        land_responses(inputs.responses(spark, data_dir), landing_dir)
        yield landing_dir


@contextmanager
def _temp_log_dir(spark: SparkSession, data_dir: str) -> Iterator[str]:
    with temporary_folder(spark, "log") as log_dir:
        # Use the input partition ID as the last sort key to spread duplicate lines across tasks.
        lines = inputs.log(spark, data_dir).withColumn("split", F.spark_partition_id())
        append_log(lines, log_dir, ["log_id", "line_no", "split"], compress=True)
        yield log_dir


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation result for every landed response and quarantine the rejected ones."""
    with _temp_landing_dir(spark, data_dir) as input_dir:
        return intake.validate_responses(
            spark, input_dir, scratch_folder(spark, "validation")
        )


def ingest_response_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the responses in three batches and return the typed poll archive."""
    archive = intake.PollArchive(spark, scratch_folder(spark, "archive"))
    for batch in cut_deliveries(inputs.responses(spark, data_dir), "landed_ts", 3):
        archive.merge(batch)
    return archive.read().drop("landed_ts")


def server_directory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert servers from three batches of responses and return the server directory."""
    directory = ServerDirectory(spark, scratch_folder(spark, "directory"))
    for batch in cut_deliveries(inputs.responses(spark, data_dir), "landed_ts", 3):
        directory.merge(batch)
    return directory.read()


def monitor_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor once, writing its log, outbox and ledger, and return its decisions."""
    output_dir = scratch_folder(spark, "monitor")
    feeds = inputs.feeds(spark, data_dir)
    with _temp_landing_dir(spark, data_dir) as input_dir:
        return run_monitor(spark, input_dir, output_dir, feeds=feeds)


def monitor_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from the pollers' saved counters and return the decisions of two successive runs."""
    quota_files = inputs.quota_files(spark, data_dir)
    monitor = Monitor(spark, scratch_folder(spark, "monitor"))
    monitor.start_from(quota_files)
    for batch in cut_deliveries(inputs.responses(spark, data_dir), "poll_ts", 2):
        monitor.merge(batch)
    decisions = quota.attach_quota(
        monitor.read(), quota.build_ledger_from_counters(quota_files)
    )
    return decisions.select(
        "poll_id", "feed", "poll_ts", "top_players", "carried", "decision", "sent_after"
    )


def _build_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    monitor = Monitor(spark, scratch_folder(spark, "monitor"))
    monitor.start_from(inputs.quota_files(spark, data_dir))
    monitor.merge(inputs.responses(spark, data_dir))
    return monitor.ledger.read()


def monitor_quota_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quota usage per feed and day after merging the polls into the saved counters."""
    return quota.mark_current(_build_ledger(spark, data_dir))


def export_counter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each feed's current count to a counter file for its poller; return the contents."""
    output_dir = scratch_folder(spark, "counters")
    write_counter_files(
        quota.format_counter_files(_build_ledger(spark, data_dir)), output_dir
    )
    return scan_counter_files(spark, output_dir).select("feed", "content")


def monitor_log_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monitor log with a poller's custom wording and parse it back into polls."""
    wording = Wording(
        "All quiet :|", "Crowd spotted", "Mail on its way", "No mail (limit 4)."
    )
    output_dir = scratch_folder(spark, "round-trip")
    decisions = materialize(
        quota.classify_polls(poll_activity(inputs.polls(spark, data_dir)))
    )
    write_log(decisions, f"{output_dir}/log", wording=wording)
    message = (
        F.when(F.col("active"), wording.active).otherwise(wording.idle).alias("message")
    )
    return recover_polls(
        spark, f"{output_dir}/log", output_dir, wording=wording
    ).select(
        "feed", "poll_ts", message, "active", "top_server", "top_players", "alerted"
    )


def compact_poll_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after merging three batches and compacting polls before 11 March 2024."""
    history = PollHistory(spark, scratch_folder(spark, "history"))
    batches = cut_deliveries(inputs.responses(spark, data_dir), "landed_ts", 3)
    for batch_no, batch in enumerate(batches, start=1):
        history.merge(batch)
        history.compact(_LAST_CUTOFF - timedelta(weeks=len(batches) - batch_no))
    return history.read()


def report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of the daily report values with its validity dates."""
    history = ReportHistory(spark, scratch_folder(spark, "reports"))
    history.refresh(inputs.log(spark, data_dir))
    return history.read()


def monitor_activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the log lines for the archived polls."""
    decisions = materialize(
        quota.classify_polls(poll_activity(inputs.polls(spark, data_dir)))
    )
    write_log(decisions, scratch_folder(spark, "log"))
    return render_log_lines(decisions)


def monitor_alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue each alert from the archive for its feed's recipients and return the outbox."""
    alerts = quota.select_due_alerts(poll_activity(inputs.polls(spark, data_dir)))
    outbox = Outbox(spark, scratch_folder(spark, "monitor"))
    outbox.add(alerts, inputs.feeds(spark, data_dir))
    return outbox.read()


def rejected_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the log lines that the reports cannot parse and return the quarantined rows."""
    quarantine_dir = scratch_folder(spark, "rejected-lines")
    return report.quarantine_log_lines(inputs.log(spark, data_dir), quarantine_dir)


def report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the text log and return the three stored reports."""
    output_dir = scratch_folder(spark, "reports")
    with _temp_log_dir(spark, data_dir) as log_dir:
        return label_reports(
            report.refresh_reports(spark, log_dir, output_dir, _LINE_END)
        )


def report_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log in three incremental batches and return the stored peaks."""
    peaks = report.StoredPeaks(spark, scratch_folder(spark, "reports"))
    for batch in cut_deliveries(inputs.log(spark, data_dir), "line_no", 3):
        peaks.merge(batch)
    return label_peaks(peaks.read())


def monitor_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three reports from the existing log plus the lines that the monitor appends."""
    output_dir = scratch_folder(spark, "reports")
    with _temp_landing_dir(spark, data_dir) as input_dir, _temp_log_dir(
        spark, data_dir
    ) as log_dir:
        reports = report.monitor_and_report(
            spark, input_dir, log_dir, output_dir, _LINE_END
        )
    return label_reports(reports)
