"""Audit historical text logs for monitor behaviour and report parsing errors."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobbylens.functions import clock, log_line
from lobbylens.operators.activity import filter_occupied, read_activity
from lobbylens.operators.groups import ROWS_PER_TASK, join_lookup
from lobbylens.operators.records import (
    line_block_id,
    line_bitmask,
    parse_log_records,
    count_distinct_lines_partial,
)
from lobbylens.operators.timeline import Timeline
from lobbylens.rules import DEFAULT_RULE, DEFAULT_WORDING, AlertRule, Wording
from lobbylens.sources.scratch import materialize

FAILURE_SECONDS = 180

# Matches an email address in a lowercased error message.
_ADDRESS_PATTERN = "[a-z0-9._+-]+@[a-z0-9.-]+"

_FILE_KEYS = ["feed", "log_id"]
_ROWS_PER_SLICE = 16384

_CHUNK_KEYS = ["log_id", "stretch", "feed"]
_LINES_PER_CHUNK = 1024
# Each task sorts its lines twice: by line number and then by poll.
_LINES_PER_TASK = ROWS_PER_TASK // 2


def _slice_id(position_col: str) -> Column:
    return F.floor(F.col(position_col) / _ROWS_PER_SLICE)


def _chunk_id() -> Column:
    return F.floor(F.col("line_no") / _LINES_PER_CHUNK).alias("stretch")


def _split_into_chunks(log: DataFrame, copies: bool) -> tuple[DataFrame, int]:
    """Split the log into chunks of consecutive lines and return them with a partition count.

    Deduplicating all lines would hold a whole input split in memory, so ``copies=True`` only
    deduplicates skewed chunks (``stretch``) that exceed a tenth of a task's target size.
    """
    lines = log.select(*_FILE_KEYS, _chunk_id(), "line_no", "line")
    chunk_sizes = lines.groupBy(*_CHUNK_KEYS).count()
    is_skewed = F.col("count") > _LINES_PER_TASK // 10
    total_lines, has_skew = chunk_sizes.agg(
        F.sum("count"), F.bool_or(is_skewed)
    ).first()
    if copies and has_skew:
        skewed_chunks = F.broadcast(chunk_sizes.filter(is_skewed))
        deduped = join_lookup(lines, skewed_chunks, *_CHUNK_KEYS, how="semi").distinct()
        lines = join_lookup(lines, skewed_chunks, *_CHUNK_KEYS, how="anti").union(
            deduped
        )
    min_partitions = math.ceil((total_lines or 0) / _LINES_PER_TASK)
    return lines, max(
        min_partitions, 2 * log.sparkSession.sparkContext.defaultParallelism
    )


def _merge_poll_records(parts: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate a poll's records into one row. Can be reapplied to merge partial aggregates."""
    return parts.groupBy(*keys).agg(
        F.min("line_no").alias("line_no"),
        F.max("poll_ts").alias("poll_ts"),
        F.min("top").alias("top"),
        *[
            F.bool_or(flag).alias(flag)
            for flag in ("active", "alerted", "failed", "at_edge")
        ],
    )


def rebuild_polls_from_log(
    log: DataFrame, wording: Wording = DEFAULT_WORDING, copies: bool = True
) -> DataFrame:
    """Reconstruct one row per logged poll. A poll spans from its opening line up to the next one.

    Records are shuffled once and aggregated into polls within each chunk of lines. Only the first
    and last partial polls of a chunk are then merged across chunk boundaries.

    Duplicate lines do not affect the result but can skew a task, so skewed chunks are deduplicated
    first. Pass ``copies=False`` to skip this for lines that were numbered on read.
    """
    lines, num_partitions = _split_into_chunks(log, copies)
    info = F.col("info")
    players = log_line.message_players(info)
    count_line = F.struct(
        "line_no",
        log_line.message_server(info).alias("top_server"),
        players.alias("top_players"),
    )
    is_status_or_error = (
        info.isin(wording.idle, wording.active, wording.alert) | info.isNull()
    )
    records = parse_log_records(lines).filter(
        is_status_or_error | info.contains(log_line.COUNT_SEPARATOR)
    )
    records = records.select(
        *_FILE_KEYS,
        _chunk_id(),
        "line_no",
        F.when(info.isin(wording.idle, wording.active), F.col("ts")).alias("poll_ts"),
        info.eqNullSafe(wording.active).alias("active"),
        F.when(players.isNotNull(), count_line).alias("top"),
        info.eqNullSafe(wording.alert).alias("alerted"),
        info.isNull().alias("failed"),
    )
    start_line_no = F.when(F.col("poll_ts").isNotNull(), F.col("line_no"))
    chunk_window = Window.partitionBy(*_CHUNK_KEYS).orderBy("line_no")
    is_last = F.lead("line_no").over(chunk_window).isNull()
    tagged_records = (
        records.repartition(num_partitions, *_CHUNK_KEYS)
        .withColumns(
            {"start": F.max(start_line_no).over(chunk_window), "last": is_last}
        )
        .withColumn("at_edge", F.col("start").isNull() | F.col("last"))
    )
    partial_polls = materialize(
        _merge_poll_records(tagged_records, *_CHUNK_KEYS, "start").drop(
            "stretch", "start"
        )
    )

    boundary_timeline = Timeline(
        materialize(partial_polls.filter("at_edge")),
        _FILE_KEYS,
        ["line_no"],
        _slice_id("line_no"),
    )
    boundary_parts = boundary_timeline.with_earlier(owner=(F.max, start_line_no))
    boundary_polls = _merge_poll_records(
        boundary_parts, *_FILE_KEYS, F.coalesce(start_line_no, "owner")
    ).select(*partial_polls.columns)
    polls = partial_polls.filter(~F.col("at_edge")).union(boundary_polls)
    return polls.filter(F.col("poll_ts").isNotNull()).select(
        "log_id",
        "line_no",
        "feed",
        "poll_ts",
        "active",
        "top.top_server",
        F.coalesce("top.top_players", F.when(~F.col("active"), 0)).alias("top_players"),
        "alerted",
        "failed",
    )


def stray_lines(
    log: DataFrame, rule: AlertRule = DEFAULT_RULE, wording: Wording = DEFAULT_WORDING
) -> DataFrame:
    """Return non-blank lines that are not a known message, a player count or an ERROR record."""
    line = F.col("line")
    info = log_line.message(line, "INFO")
    is_known_message = info.isin(
        wording.idle, wording.active, wording.alert, wording.limit_notice(rule)
    )
    is_valid = log_line.is_record(line) & (
        info.isNull() | is_known_message | log_line.message_players(info).isNotNull()
    )
    return log.filter((F.trim(line) != "") & ~is_valid)


def log_misreads(log: DataFrame) -> DataFrame:
    """Count lines the reports misparse: false player counts and truncated or missing names."""
    reported_name = F.col("reported_name")
    true_name = F.col("true_name")
    readings = filter_occupied(read_activity(log)).withColumns(
        {
            "reported_name": F.col("server_name"),
            "true_name": log_line.logged_server(F.col("line")),
        }
    )
    error_kind = (
        F.when(true_name.isNull(), "false_count")
        .when(reported_name == log_line.UNNAMED_SERVER, "name_lost")
        .otherwise("name_cut")
    )
    mismatches = readings.filter(~reported_name.eqNullSafe(true_name)).withColumn(
        "kind", error_kind
    )
    keys = ["feed", "kind", "reported_name", "true_name"]
    return (
        count_distinct_lines_partial(
            mismatches, keys, F.max("online_players").alias("peak")
        )
        .groupBy(*keys)
        .agg(F.sum("lines").alias("lines"), F.max("peak").alias("peak"))
    )


def log_quota_audit(
    log: DataFrame, rule: AlertRule = DEFAULT_RULE, wording: Wording = DEFAULT_WORDING
) -> DataFrame:
    """Compare logged alerts with those expected from the logged player counts, per file and day.

    ``early_limit_notices`` counts limit notices logged before the quota was exhausted. Each line
    type is aggregated into one bitmask per block, which deduplicates lines and preserves order.
    """
    info = F.col("info")
    conditions = {
        "eligible": log_line.message_players(info) > rule.threshold,
        "alerts": info == wording.alert,
        "notices": info == wording.limit_notice(rule),
    }
    keys = [*_FILE_KEYS, "day"]
    blocks = materialize(
        parse_log_records(log)
        .groupBy(
            *_FILE_KEYS, clock.day("ts").alias("day"), line_block_id().alias("block")
        )
        .agg(
            *[
                line_bitmask(condition).alias(line_type)
                for line_type, condition in conditions.items()
            ]
        )
    )
    running_totals = Timeline(blocks, keys, ["block"], _slice_id("block")).with_earlier(
        sent=(F.sum, F.bit_count("alerts"))
    )
    remaining_quota = rule.daily_limit - F.coalesce("sent", F.lit(0))
    early_notice_mask = F.col("notices").bitwiseAND(
        _mask_below_nth_bit(F.col("alerts"), remaining_quota)
    )
    daily_counts = running_totals.groupBy(*keys).agg(
        F.sum(F.bit_count("eligible")).alias("eligible_polls"),
        F.sum(F.bit_count("alerts")).alias("logged_alerts"),
        F.sum(F.bit_count(early_notice_mask)).alias("early_limit_notices"),
    )
    logged = F.col("logged_alerts")
    expected = F.least("eligible_polls", F.lit(rule.daily_limit))
    verdict = (
        F.when(logged > expected, "over")
        .when(logged < expected, "under")
        .otherwise("ok")
    )
    return daily_counts.select(
        *keys,
        "eligible_polls",
        expected.alias("expected_alerts"),
        logged,
        verdict.alias("verdict"),
        "early_limit_notices",
    )


def _mask_below_nth_bit(bits: Column, n: Column) -> Column:
    """Return a mask of positions below the ``n``-th set bit, or all ones if fewer bits are set."""
    low_masks = F.array(*[F.lit((1 << width) - 1).cast("long") for width in range(64)])
    widest_mask = F.array_max(
        F.filter(low_masks, lambda mask: F.bit_count(bits.bitwiseAND(mask)) < n)
    )
    return F.when(n <= 0, 0).when(F.bit_count(bits) < n, -1).otherwise(widest_mask)


def delivery_events(log: DataFrame, wording: Wording = DEFAULT_WORDING) -> DataFrame:
    """Extract distinct alert and delivery failure events. ``error`` is set only for failures."""
    line, error = F.col("line"), F.col("error")
    records = parse_log_records(
        log.filter(line.endswith(wording.alert) | line.contains(wording.failure))
    )
    events = records.filter(
        (F.col("info") == wording.alert) | error.startswith(wording.failure)
    )
    error_message = F.trim(F.substr(error, F.lit(len(wording.failure) + 1)))
    return events.select(
        "log_id", "line_no", "feed", "ts", error_message.alias("error")
    ).distinct()


def delivery_failure_causes(
    log: DataFrame, wording: Wording = DEFAULT_WORDING
) -> DataFrame:
    """Aggregate delivery failures by month and cause, masking email addresses and numbers."""
    events = delivery_events(
        log.filter(F.col("line").contains(wording.failure)), wording
    )
    masked_error = F.regexp_replace(F.lower("error"), _ADDRESS_PATTERN, "<address>")
    cause = F.regexp_replace(masked_error, "[0-9]+", "#")
    return (
        events.filter(F.col("error").isNotNull())
        .groupBy(clock.month_start("ts").alias("month_start"), cause.alias("cause"))
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("feed").alias("affected_feeds"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def delivery_outcomes(
    events: DataFrame, tolerance_seconds: int = FAILURE_SECONDS
) -> DataFrame:
    """Match each alert to the next failure in its file within the following ``tolerance_seconds``.

    Clocks can jump backwards, so both line order and timestamp order must be checked. Each alert
    is joined to the distinct failure *timestamps* in range rather than to individual failures,
    and a window function finds the next failure by line number for each timestamp.
    """
    is_failure = F.col("error").isNotNull()
    attempts = events.filter(~is_failure).select(
        *_FILE_KEYS, "line_no", F.col("ts").alias("sent_ts")
    )
    failures = events.filter(is_failure).withColumnRenamed("ts", "failed_ts")
    failures = failures.withColumn("failure", F.struct("line_no", "failed_ts", "error"))

    slot = clock.slot("failed_ts", tolerance_seconds)
    failure_times = failures.select(*_FILE_KEYS, "failed_ts").distinct()
    candidates = (
        attempts.withColumn("slot", clock.slot("sent_ts", tolerance_seconds))
        .join(
            failure_times.withColumn("slot", F.explode(F.array(slot - 1, slot))),
            [*_FILE_KEYS, "slot"],
        )
        .filter(
            clock.seconds_between("sent_ts", "failed_ts").between(0, tolerance_seconds)
        )
    )
    next_failure_window = Window.partitionBy(*_FILE_KEYS, "failed_ts").orderBy(
        F.desc("line_no")
    )
    matches = (
        candidates.unionByName(failures, allowMissingColumns=True)
        .withColumn("failure", F.min("failure").over(next_failure_window))
        .filter(F.col("sent_ts").isNotNull())
    )
    attempt_keys = ["log_id", "line_no", "feed", "sent_ts"]
    return (
        attempts.unionByName(matches, allowMissingColumns=True)
        .groupBy(*attempt_keys)
        .agg(F.min("failure").alias("failure"))
        .select(*attempt_keys, "failure.failed_ts", "failure.error")
    )
