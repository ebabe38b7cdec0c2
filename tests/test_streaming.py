"""Tests that streaming results are unaffected by batching, duplicate input or interruptions."""

import pytest

from lobbylens.plans.directory import ServerDirectory
from lobbylens.queries import inputs
from lobbylens.sources.landing import (
    land_responses_atomically,
    land_responses,
    stream_responses,
)
from lobbylens.streaming import follow
from lobbylens.streaming.alarms import SilentFeedDetector
from lobbylens.streaming.logs import DeliveryOutcomes
from lobbylens.streaming.monitor import FeedStatus, LiveMonitor, PollSummaries
from lobbylens.streaming.sessions import ServerSessions
from lobbylens.streaming.sliding import SlidingPeaks
from tests.support import (
    assert_matches_sql,
    at,
    body,
    create_df,
    log_rows,
    response,
    rows,
)

OUT_OF_ORDER_DELIVERIES = (2, 0, 2, 1)


@pytest.mark.parametrize(
    "name, job_type",
    [
        ("stream_polls", PollSummaries),
        ("stream_server_sessions", ServerSessions),
        ("stream_feed_status", FeedStatus),
        ("server_directory_upsert", ServerDirectory),
    ],
)
def test_merge_handles_out_of_order_and_duplicate_polls(
    spark, awkward_dir, tmp_path, name, job_type
):
    extra_args = [inputs.feeds(spark, awkward_dir)] if job_type is FeedStatus else []
    for batch_index in OUT_OF_ORDER_DELIVERIES:
        job = job_type(spark, str(tmp_path), *extra_args)
        job.merge(
            inputs.responses(spark, awkward_dir).filter(f"poll_id % 3 = {batch_index}")
        )
    assert_matches_sql(job.read(), name, awkward_dir)


def test_sliding_windows_count_late_and_duplicate_polls_once(
    spark, awkward_dir, tmp_path
):
    landing_dir = str(tmp_path / "in")
    job = SlidingPeaks(spark, str(tmp_path / "out"))
    for batch_index in OUT_OF_ORDER_DELIVERIES:
        land_responses(
            inputs.responses(spark, awkward_dir).filter(f"poll_id % 3 = {batch_index}"),
            landing_dir,
        )
        follow(
            stream_responses(spark, landing_dir), job, str(tmp_path / "progress")
        ).awaitTermination()
    assert_matches_sql(job.read(), "stream_sliding_peaks", awkward_dir)


def test_sliding_windows_count_polls_that_are_years_late(spark, tmp_path):
    timestamps = [at("2024-01-10 12:00"), at("2021-05-05 05:05"), at("1970-01-01")]
    job = SlidingPeaks(spark, str(tmp_path))
    for poll_id in (0, 1, 2, 2):
        files_before_merge = set(tmp_path.rglob("*.parquet"))
        job.merge(
            create_df(
                spark,
                [response(poll_id, timestamps[poll_id], body(("A", 11)))],
                "poll_responses",
            )
        )
    assert set(tmp_path.rglob("*.parquet")) == files_before_merge
    windows = rows(job.read().drop("feed"))
    assert [window[1:] for window in windows] == [(1, 1, 11, 11.0)] * 12
    assert windows[0][0] == at("1969-12-31 23:15")


def test_recipients_updated_mid_stream_receive_next_alert(spark, tmp_path):
    landing_dir = str(tmp_path / "in")
    feeds_dir = str(tmp_path / "feeds")
    polls = [response(n, at(f"2024-01-01 1{n}:00"), body(("A", 11))) for n in range(2)]

    def update_recipients_and_land(recipients: str, responses: list[tuple]) -> None:
        create_df(spark, [("1/map", 1, "map", recipients)], "feeds").write.parquet(
            feeds_dir, "overwrite"
        )
        land_responses_atomically(
            create_df(spark, responses, "poll_responses"), landing_dir
        )

    # The email addresses are placeholders.
    update_recipients_and_land("a@example.com", polls[:1])
    job = LiveMonitor(spark, str(tmp_path / "out"), feeds_dir)
    query = follow(
        stream_responses(spark, landing_dir),
        job,
        str(tmp_path / "progress"),
        "1 second",
    )
    try:
        query.processAllAvailable()
        update_recipients_and_land("b@example.com,c@example.com", polls)
        # Wait twice: the first call may return on a file listing started before the new files landed.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    expected = [(0, "a@example.com"), (1, "b@example.com"), (1, "c@example.com")]
    assert rows(job.outbox.read(), "poll_id", "recipient") == expected


def test_delivery_outcomes_handle_out_of_order_and_duplicate_log_lines(
    spark, awkward_dir, tmp_path
):
    job = DeliveryOutcomes(spark, str(tmp_path))
    for batch_index in OUT_OF_ORDER_DELIVERIES:
        job.merge(inputs.log(spark, awkward_dir).filter(f"line_no % 3 = {batch_index}"))
    assert_matches_sql(job.read(), "stream_delivery_outcomes", awkward_dir)


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_delivery_error_matches_alert_across_week_boundary(spark, tmp_path, order):
    lines = log_rows(
        [
            "2024-01-07 23:59:00 - INFO - Sending alert",
            "2024-01-08 00:02:00 - ERROR - Delivery failed: refused ",
        ]
    )
    job = DeliveryOutcomes(spark, str(tmp_path))
    for line_index in order:
        job.merge(create_df(spark, [lines[line_index]], "activity_log"))
    assert rows(job.read(), "line_no", "error") == [(1, "refused")]


def test_late_poll_merges_sessions_across_midnight(spark, tmp_path):
    timestamps = ["2024-01-01 23:40", "2024-01-02 00:10", "2024-01-01 23:55"]
    polls = [response(n, at(ts), body(("A", n + 1))) for n, ts in enumerate(timestamps)]
    job = ServerSessions(spark, str(tmp_path))
    job.merge(create_df(spark, polls[:2], "poll_responses"))
    assert job.read().count() == 2
    job.merge(create_df(spark, polls[2:], "poll_responses"))
    assert rows(job.read()) == [
        ("1/map", "A", at(timestamps[0]), at(timestamps[1]), 3, 3)
    ]


def test_alarm_fires_on_global_event_time_and_resolves_when_feed_resumes(
    spark, tmp_path
):
    job = SilentFeedDetector(spark, str(tmp_path))

    def merge_and_get_alarms(feed, time):
        failed_fetch = response(1, at(f"2024-01-01 {time}"), None, feed)
        job.merge(create_df(spark, [failed_fetch], "poll_responses"))
        return rows(job.read(), "feed", "alarm_ts", "resumed_ts")

    assert (
        merge_and_get_alarms("quiet", "10:00")
        == merge_and_get_alarms("lively", "10:30")
        == []
    )
    assert merge_and_get_alarms("lively", "10:31") == [
        ("quiet", at("2024-01-01 10:30"), None)
    ]
    assert merge_and_get_alarms("quiet", "10:40") == [
        ("quiet", at("2024-01-01 10:30"), at("2024-01-01 10:40"))
    ]


class FailBeforeCommit(LiveMonitor):
    """Monitor that processes a micro-batch, then fails before Spark commits it."""

    def merge(self, responses_df):
        super().merge(responses_df)
        raise InterruptedError
