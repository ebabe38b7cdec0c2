"""Run a job as a Structured Streaming query."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lobbylens.plans.job import Job


def follow(
    stream: DataFrame, job: Job, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that merges a micro-batch of ``stream`` into ``job`` every ``interval``.

    Without an interval, process all available data and stop. When restarted from the same
    ``checkpoint_dir``, Spark replays the interrupted batch, which is safe as the job is idempotent.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream.writeStream.foreachBatch(lambda batch, _: job.merge(batch))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
