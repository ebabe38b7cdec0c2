"""Queries that run the streaming jobs over archived tables.

The archive is replayed into a landing folder one delivery at a time. After each delivery, the
stream resumes from its checkpoint, processes the available data and stops. Each query returns its
job's final stored output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lobbylens.plans.job import Job
from lobbylens.queries import inputs
from lobbylens.sources.deliveries import cut_deliveries
from lobbylens.sources.landing import land_responses, stream_responses
from lobbylens.sources.scratch import scratch_folder, temporary_folder
from lobbylens.streaming.alarms import SilentFeedDetector
from lobbylens.streaming.logs import DeliveryOutcomes, LiveReports
from lobbylens.streaming.monitor import FeedStatus, LiveMonitor, PollSummaries
from lobbylens.streaming.runner import follow
from lobbylens.streaming.sessions import ServerSessions
from lobbylens.streaming.sliding import SlidingPeaks

_NUM_DELIVERIES = 2


def _stream_as_json(responses: DataFrame, folder: str) -> DataFrame:
    land_responses(responses, folder)
    return stream_responses(responses.sparkSession, folder)


def _stream_as_parquet(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("append").parquet(folder)
    return df.sparkSession.readStream.schema(df.schema).parquet(folder)


def _replay(
    df: DataFrame,
    arrival_col: str,
    job: Job,
    to_stream: Callable[[DataFrame, str], DataFrame] = _stream_as_parquet,
) -> DataFrame:
    with temporary_folder(df.sparkSession, "replay") as folder:
        for delivery in cut_deliveries(df, arrival_col, _NUM_DELIVERIES):
            stream = to_stream(delivery, f"{folder}/landing")
            follow(stream, job, f"{folder}/checkpoint").awaitTermination()
    return job.read()


def monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live monitor's alert decisions. Late-arriving polls never trigger an alert."""
    job = LiveMonitor(
        spark, scratch_folder(spark, "monitor"), inputs.feeds(spark, data_dir)
    )
    return _replay(
        inputs.responses(spark, data_dir), "landed_ts", job, _stream_as_json
    ).drop("top_server")


def stream_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each incoming response: whether it has players and which server is busiest."""
    job = PollSummaries(spark, scratch_folder(spark, "summaries"))
    return _replay(inputs.responses(spark, data_dir), "landed_ts", job, _stream_as_json)


def stream_feed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status of each feed."""
    job = FeedStatus(
        spark, scratch_folder(spark, "status"), inputs.feeds(spark, data_dir)
    )
    return _replay(inputs.responses(spark, data_dir), "landed_ts", job)


def stream_sliding_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each feed's activity over one-hour windows that slide every 15 minutes."""
    job = SlidingPeaks(spark, scratch_folder(spark, "sliding"))
    return _replay(inputs.responses(spark, data_dir), "landed_ts", job)


def stream_server_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's play sessions."""
    job = ServerSessions(spark, scratch_folder(spark, "sessions"))
    return _replay(inputs.responses(spark, data_dir), "landed_ts", job)


def stream_silent_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alarm for each time a feed received no responses for 30 minutes."""
    job = SilentFeedDetector(spark, scratch_folder(spark, "alarms"))
    return _replay(
        inputs.responses(spark, data_dir).select("feed", "landed_ts"), "landed_ts", job
    )


def report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three reports, updated incrementally as log lines arrive."""
    job = LiveReports(spark, scratch_folder(spark, "reports"))
    return _replay(inputs.log(spark, data_dir), "line_no", job)


def stream_delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each logged alert to the delivery error that followed it, if any."""
    job = DeliveryOutcomes(spark, scratch_folder(spark, "outcomes"))
    return _replay(inputs.log(spark, data_dir), "line_no", job)
