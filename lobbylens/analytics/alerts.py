"""Evaluate the alert rule's effectiveness and backtest alternative rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobbylens.functions import clock, server_list
from lobbylens.operators import quota
from lobbylens.operators.groups import top_n_per_group
from lobbylens.operators.polls import (
    POLL_ORDER,
    filter_over_threshold,
    dedupe_polls,
    summarise_polls,
)
from lobbylens.rules import DEFAULT_RULE, AlertRule
from lobbylens.sources.scratch import materialize


def _top_player_counts(polls: DataFrame, *columns: str) -> DataFrame:
    return dedupe_polls(
        summarise_polls(polls), "feed", "poll_ts", "top_players", *columns
    )


def alert_rule_sweep(
    polls: DataFrame,
    thresholds: Sequence[int] = (5, 10, 15, 20),
    daily_limits: Sequence[int] = (1, 2, 4, 8),
) -> DataFrame:
    """Backtest alert counts per feed for every combination of threshold and daily limit.

    Polls are aggregated once per feed and day, and only those counts are exploded per rule.
    """
    threshold_counts = [
        F.struct(
            F.lit(threshold).alias("threshold"),
            F.count_if(AlertRule(threshold).busy()).alias("eligible"),
        )
        for threshold in thresholds
    ]
    daily_counts = (
        _top_player_counts(polls)
        .groupBy("feed", clock.day("poll_ts"))
        .agg(F.array(*threshold_counts).alias("counts"))
    )
    eligible = F.col("eligible")
    limit = F.col("daily_limit")
    return (
        daily_counts.select("feed", F.inline("counts"))
        .withColumn("daily_limit", F.explode(F.lit(list(daily_limits))))
        .groupBy("feed", "threshold", "daily_limit")
        .agg(
            F.sum(eligible).alias("eligible_polls"),
            F.sum(F.least(eligible, limit)).alias("alerts"),
            F.count_if(eligible > 0).alias("alert_days"),
            F.count_if(eligible > limit).alias("capped_days"),
        )
    )


def throttle_alerts(
    candidates: DataFrame, limit: int, cooldown_seconds: int
) -> DataFrame:
    """Select the first ``limit`` candidates per feed and day, at least ``cooldown_seconds`` apart.

    Each selection depends on the previous one, so a day's polls are reduced sequentially. Only the
    first poll in each second can be selected, which caps the array at 86,400 elements regardless
    of how many pollers monitor the feed.
    """
    first_per_second = candidates.groupBy("feed", "poll_ts").agg(
        F.min(F.struct(*POLL_ORDER, "top_players")).alias("poll")
    )
    daily_polls = first_per_second.groupBy("feed", clock.day("poll_ts")).agg(
        F.sort_array(F.collect_list("poll")).alias("polls")
    )

    def has_cooldown_elapsed(poll: Column, last_alert: Column) -> Column:
        return last_alert.isNull() | (
            poll["poll_ts"] - last_alert["poll_ts"]
            >= clock.interval_seconds(cooldown_seconds)
        )

    selected_polls = quota.select_within_quota(
        F.col("polls"), limit, has_cooldown_elapsed
    )
    return daily_polls.select(
        "feed", F.posexplode(selected_polls).alias("pos", "poll")
    ).select(
        "poll.poll_id",
        "feed",
        "poll.poll_ts",
        "poll.top_players",
        (F.col("pos") + 1).alias("alert_no"),
    )


def alerts_with_cooldown(
    polls: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    cooldown_seconds: int = clock.HOUR_SECONDS,
) -> DataFrame:
    """Simulate ``rule`` with at least ``cooldown_seconds`` between a feed's same-day alerts."""
    if cooldown_seconds <= 0:
        raise ValueError("cooldown must be positive")
    return throttle_alerts(
        filter_over_threshold(summarise_polls(polls), rule),
        rule.daily_limit,
        cooldown_seconds,
    )


def quota_exhaustion_days(
    polls: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Find days when a feed exhausted its alert quota, and summarise the suppressed polls."""
    decisions = quota.classify_polls(
        filter_over_threshold(_top_player_counts(polls), rule), rule
    )
    is_alert = F.col("decision") == "alert"
    top_players = F.col("top_players")
    exhausts_quota = is_alert & (F.col("sent_after") == rule.daily_limit)
    daily_stats = decisions.groupBy("feed", "day").agg(
        F.min("poll_ts").alias("first_alert_ts"),
        F.max(F.when(exhausts_quota, F.col("poll_ts"))).alias("exhausted_ts"),
        F.max(F.when(is_alert, top_players)).alias("alerted_peak"),
        F.count_if(~is_alert).alias("missed_polls"),
        F.max(F.when(~is_alert, top_players)).alias("missed_peak"),
    )
    return daily_stats.filter(F.col("exhausted_ts").isNotNull())


def alert_follow_through(
    polls: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    delay_seconds: int = 1800,
    tolerance_seconds: int = 900,
) -> DataFrame:
    """Classify the state of each alerted server ``delay_seconds`` after the alert.

    Uses the feed's first poll within the following ``tolerance_seconds``. Alerts and polls are
    joined on time buckets of that length, so each poll matches only a few alerts. An inner join
    lets adaptive query execution split a skewed bucket's polls across tasks.
    """
    summaries = materialize(_top_player_counts(polls, "top_server", "names", "players"))
    alert_cols = ["poll_id", "feed", "poll_ts", "top_server", "top_players"]
    window_start = F.col("poll_ts") + clock.interval_seconds(delay_seconds)
    first_slot = clock.slot(window_start, tolerance_seconds)
    alerts = quota.select_due_alerts(summaries.select(*alert_cols), rule).select(
        *alert_cols
    )
    later_polls = summaries.select(
        F.col("feed").alias("later_feed"),
        clock.slot("poll_ts", tolerance_seconds).alias("later_slot"),
        F.col("poll_ts").alias("later_ts"),
        F.col("poll_id").alias("later_poll_id"),
        "names",
        "players",
    )
    join_conditions = [
        F.col("feed") == F.col("later_feed"),
        F.col("slot") == F.col("later_slot"),
        F.col("later_ts").between(
            window_start, window_start + clock.interval_seconds(tolerance_seconds)
        ),
    ]
    players = server_list.get_player_count(
        F.col("names"), F.col("players"), F.col("top_server")
    )
    observation = F.struct("later_ts", "later_poll_id", players.alias("later_players"))
    follow_ups = (
        alerts.withColumn("slot", F.explode(F.array(first_slot, first_slot + 1)))
        .hint("shuffle_hash")
        .join(later_polls, join_conditions)
        .select(*alert_cols, observation.alias("finding"))
        .unionByName(alerts, allowMissingColumns=True)
        .groupBy(*alert_cols)
        .agg(F.min("finding").alias("first"))
        .select(*alert_cols, "first.later_poll_id", "first.later_players")
    )
    outcome = (
        F.when(F.col("later_poll_id").isNull(), "unseen")
        .when(F.col("later_players").isNull(), "gone")
        .when(rule.busy("later_players"), "busy")
        .otherwise("faded")
    )
    return follow_ups.withColumn("outcome", outcome)


def recipient_daily_digest(
    polls: DataFrame, feeds: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Aggregate alerts into one row per recipient and day. Email addresses are normalised."""
    daily_alerts = (
        quota.select_due_alerts(_top_player_counts(polls), rule)
        .groupBy("feed", "day")
        .agg(F.count("*").alias("alerts"), F.max("top_players").alias("players"))
    )
    addresses = F.transform(
        F.split("recipients", ","), lambda address: F.lower(F.trim(address))
    )
    recipient = F.explode(F.array_remove(F.array_distinct(addresses), "")).alias(
        "recipient"
    )
    return (
        daily_alerts.join(feeds.select("feed", recipient), "feed")
        .groupBy("recipient", "day")
        .agg(
            F.sum("alerts").alias("alerts"),
            F.count("*").alias("alerting_feeds"),
            F.max("players").alias("best_players"),
            F.min_by("feed", F.struct(-F.col("players"), "feed")).alias("best_feed"),
        )
    )


def reconcile_late_polls(polls: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Return the ``missed`` and ``extra`` live alerts caused by late-arriving polls."""
    arrivals = quota.flag_late(materialize(_top_player_counts(polls, "landed_ts")))
    eligible = filter_over_threshold(arrivals, rule).withColumn(
        "day", clock.day("poll_ts")
    )
    # The first on-time polls are the live alerts; adding the first late ones covers all due alerts.
    candidates = top_n_per_group(
        eligible, ["feed", "day", "late"], POLL_ORDER, rule.daily_limit
    )
    row_num = F.row_number().over(
        Window.partitionBy("feed", "day").orderBy(*POLL_ORDER)
    )
    difference = F.when(F.col("late"), "missed").otherwise("extra").alias("difference")
    return (
        candidates.withColumn("due", row_num <= rule.daily_limit)
        .filter(F.col("due") == F.col("late"))
        .select("poll_id", "feed", "poll_ts", "top_players", difference)
    )
