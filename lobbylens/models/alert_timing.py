"""Learn when to send each feed's daily quota of alerts.

The baseline rule exhausts the quota on the first busy polls, often hours before the peak. This
module backtests a grid of policies on every past day and selects, per feed, the one whose alerts
came closest to the daily peaks. Policies use no lookahead, so a live monitor could apply them.
"""

import json
from collections.abc import Sequence
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobbylens.functions import clock
from lobbylens.models.holdout import mark_holdout
from lobbylens.operators.groups import join_lookup, repartition_by_keys, top_n_per_group
from lobbylens.operators.polls import POLL_ORDER, summarise_polls
from lobbylens.rules import DEFAULT_RULE, AlertRule
from lobbylens.sources.scratch import materialize


class Policy(NamedTuple):
    """Parameters that control when a day's alerts fire.

    The first alert requires more than ``min_players``, at or after ``start_hour``. Each later alert
    requires a cooldown of ``pause_minutes`` and a count above ``growth`` times the last alert's.
    """

    start_hour: int
    min_players: int
    pause_minutes: int
    growth: float


def policy_grid(rule: AlertRule = DEFAULT_RULE) -> list[Policy]:
    """Return the candidate policies for the grid search. The first is the baseline rule."""
    thresholds = (rule.threshold, rule.threshold * 2)
    param_grid = product((0, 6, 12, 18), thresholds, (15, 45), (1.05, 1.2, 1.4))
    return [
        Policy(0, rule.threshold, 0, 0.0),
        *(Policy(*params) for params in param_grid),
    ]


def alert_candidates(polls: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Return the deduplicated busy polls as ``feed, day, poll``.

    All other polls collapse into one null ``poll`` per feed and day. The result is materialized.
    """
    poll = F.when(rule.busy(), F.struct(*POLL_ORDER, "top_players")).alias("poll")
    day = clock.day("poll_ts").alias("day")
    return materialize(
        repartition_by_keys(
            summarise_polls(polls).select("feed", day, poll), "poll", "feed"
        ).distinct()
    )


def _replay_policies(
    candidates: DataFrame, trials: DataFrame, daily_limit: int
) -> DataFrame:
    """Replay ``trials`` of a policy on a ``feed`` and ``day``, adding ``poll, alert_no`` per alert.

    Each alert is the earliest qualifying poll after the previous alert. A minimum supports partial
    aggregation, so a day's polls never need to be shuffled into a single partition.
    """
    poll, last_alert = F.col("poll"), F.col("last")
    poll_ts = poll["poll_ts"]
    players = poll["top_players"]
    first_alert_due = (players > F.col("min_players")) & (
        F.hour(poll_ts) >= F.col("start_hour")
    )
    growth_met = players > last_alert["top_players"] * F.col("growth")
    cooldown_met = poll_ts - last_alert["poll_ts"] >= clock.interval_seconds(
        60
    ) * F.col("pause_minutes")

    alerts, active_trials = [], trials
    for alert_no in range(1, max(daily_limit, 1) + 1):
        eligible = join_lookup(
            candidates.filter(poll.isNotNull()),
            active_trials,
            "feed",
            "day",
            how="inner",
        )
        eligible = eligible.filter(
            first_alert_due
            if alert_no == 1
            else (poll > last_alert) & growth_met & cooldown_met
        )
        next_alerts = materialize(
            eligible.groupBy(*trials.columns).agg(F.min(poll).alias("poll"))
        )
        alerts.append(next_alerts.withColumn("alert_no", F.lit(alert_no)))
        active_trials = next_alerts.withColumnRenamed("poll", "last")
    return reduce(DataFrame.union, alerts).filter(F.col("alert_no") <= daily_limit)


def _policy_array(policies: Sequence[Policy]) -> Column:
    fields = "start_hour: int, min_players: int, pause_minutes: int, growth: double"
    policies_json = json.dumps([policy._asdict() for policy in policies])
    return F.from_json(F.lit(policies_json), f"array<struct<{fields}>>")


def learn_alert_timing(
    candidates: DataFrame, rule: AlertRule = DEFAULT_RULE, prior_days: float = 10
) -> DataFrame:
    """Select a :class:`Policy` per feed from :func:`alert_candidates`, with holdout metrics.

    *Capture* is the highest alerted player count on a busy day as a fraction of that day's peak.
    Policies are ranked by capture on the feed's earlier busy days (``train_days``), smoothed with
    ``prior_days`` pseudo-observations at the policy's mean over all feeds, so a feed with little
    history gets a policy that works well globally. ``capture`` and the baseline ``plain_capture``
    are measured on the busy ``test_days``, and are null if there are none.
    """
    is_holdout = F.col("held_out")
    capture = F.col("capture")
    daily_peaks = candidates.groupBy("feed", "day").agg(
        F.max("poll.top_players").alias("peak")
    )
    policies = F.posexplode(_policy_array(policy_grid(rule))).alias("number", "policy")
    grid = materialize(mark_holdout(daily_peaks, "day")).select("*", policies)
    trials = grid.filter(F.col("peak").isNotNull()).select(
        "feed", "day", "number", "policy.*"
    )
    alerted_peaks = (
        _replay_policies(candidates, trials, rule.daily_limit)
        .groupBy("feed", "day", "number")
        .agg(F.max("poll.top_players").alias("announced"))
    )
    metrics = materialize(
        grid.join(alerted_peaks, ["feed", "day", "number"], "left")
        .withColumn("capture", F.coalesce("announced", F.lit(0)) / F.col("peak"))
        .groupBy("feed", "number", "policy")
        .agg(
            F.count(F.when(~is_holdout, capture)).alias("train_days"),
            F.sum(F.when(~is_holdout, capture)).alias("train_total"),
            F.count(F.when(is_holdout, capture)).alias("test_days"),
            F.avg(F.when(is_holdout, capture)).alias("capture"),
        )
        .fillna({"train_total": 0})
    )
    global_means = metrics.groupBy("number").agg(
        F.try_divide(F.sum("train_total"), F.sum("train_days")).alias("overall")
    )
    baseline = F.max(F.when(F.col("number") == 0, capture)).over(
        Window.partitionBy("feed")
    )
    # Safe to broadcast: there is only one global mean per policy.
    scored = metrics.join(F.broadcast(global_means), "number").withColumn(
        "plain_capture", baseline
    )
    smoothed_score = F.round(F.col("train_total") + F.col("overall") * prior_days, 9)
    return top_n_per_group(
        scored, ["feed"], [smoothed_score.desc(), "number"], 1
    ).select("feed", "policy.*", "train_days", "test_days", "capture", "plain_capture")


def timed_alerts(
    candidates: DataFrame, policies: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return the :func:`alert_candidates` that fire under each feed's policy in ``policies``."""
    feed_days = candidates.select("feed", "day").distinct()
    trials = feed_days.join(policies.select("feed", *Policy._fields), "feed")
    alerts = _replay_policies(candidates, trials, rule.daily_limit)
    return alerts.select(
        "poll.poll_id", "feed", "poll.poll_ts", "poll.top_players", "alert_no"
    )
