"""Long-running Structured Streaming jobs.

Each job implements ``merge(batch)``, which merges a micro-batch into its tables, and ``read()``.
:func:`follow` runs a job on a streaming DataFrame::

    job = FeedStatus(spark, output_dir, feeds)
    follow(stream_responses(spark, landing_dir), job, checkpoint_dir, interval="5 minutes")

Responses can arrive days late and must still be counted, and a per-key stateful operator would send
a high-volume feed to a single task. Jobs therefore keep state in their own tables. State that grows
over time is partitioned by date, so a micro-batch rewrites only the affected partitions.
"""

from lobbylens.streaming.runner import follow

__all__ = ["follow"]
