"""Detect servers that inflate their player counts.

There are no labelled examples, so the score is based on likelihood ratios. Each *signal* occurs
occasionally on legitimate servers, at a baseline rate measured over all servers, and in most of
the observable hours on a server using the corresponding inflation method. Being the only busy
server on a quiet map is not evidence by itself, since that is what alerts are meant to report; it
can only strengthen another signal.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobbylens.functions import clock, server_list
from lobbylens.operators.polls import entries, build_snapshots
from lobbylens.operators.quota import select_due_alerts
from lobbylens.rules import DEFAULT_RULE, AlertRule
from lobbylens.sources.scratch import materialize

# Smaller counts are often constant or made up of bots, and are not worth inflating.
_MIN_PLAYERS = 5
# Assumed signal rate for inflated servers, and the cap on the baseline rate for legitimate ones.
_INFLATED_SIGNAL_RATE = 0.7
_MAX_BASELINE_SIGNAL_RATE = 0.3
# Hours in the same evening are correlated, so each counts as a fraction of an observation.
_HOUR_WEIGHT = 0.5
# A popular server can be at capacity for an evening, but not for this many hours of a day, which
# would include off-peak hours.
_FULL_HOURS = 14
# Maximum odds multiplier from the ``lonely`` signal.
_MAX_SUPPORT = 5.0


def _inflation_signals(rule: AlertRule) -> dict[str, Column]:
    """Return a boolean aggregate per signal for one server-hour, which is null if unknown."""
    players = F.col("players")
    has_min_players = F.max(players) >= _MIN_PLAYERS
    has_min_duration = F.max("poll_ts") - F.min("poll_ts") >= clock.interval_seconds(
        1800
    )
    return {
        # The player count is constant.
        "frozen": F.when(
            has_min_players & has_min_duration, F.min(players) == F.max(players)
        ),
        # The reported player count exceeds the server's capacity.
        "overfull": F.when(has_min_players, F.bool_or(players > F.col("max_players"))),
        # Bots account for nearly all of the count, and never exceed it.
        "bot_filled": F.when(
            has_min_players, F.bool_and(F.col("bots").between(players * 0.8, players))
        ),
        # The server stays busy while the rest of its feed is empty.
        "lonely": F.when(F.max("elsewhere") < 1, F.min(players) > rule.threshold),
    }


def _mask_frozen_at_capacity(hours: DataFrame) -> DataFrame:
    """Null out ``frozen`` in hours at capacity, unless the server was full nearly all day."""
    day_window = Window.partitionBy("feed", "name", F.floor(F.col("hour") / 24))
    is_full_all_day = (
        F.count_if(F.col("full") & F.col("frozen")).over(day_window) >= _FULL_HOURS
    )
    return hours.withColumn(
        "frozen", F.when(~F.col("full") | is_full_all_day, F.col("frozen"))
    )


def inflated_server_scores(
    polls: DataFrame, rule: AlertRule = DEFAULT_RULE, prior: float = 0.02
) -> DataFrame:
    """Return an inflation ``score`` from 0 to 1 per feed and name, with the supporting evidence.

    ``polls`` must be decoded with ``details=["capacities", "bots"]``. ``prior`` is the score of a
    server with no evidence either way. ``sign`` names the strongest signal when the score is
    above 0.5; such servers should be excluded from alerts and reports.
    """
    signals = _inflation_signals(rule)
    is_full = F.bool_or(F.col("players").eqNullSafe(F.col("max_players")))
    polls_with_totals = polls.withColumns(
        {"total": server_list.total(F.col("players")), "others": F.size("players") - 1}
    )
    server_stats = materialize(
        entries(polls_with_totals)
        .withColumn(
            "elsewhere", F.try_divide(F.col("total") - F.col("players"), "others")
        )
        .groupBy(
            "feed", "name", clock.slot("poll_ts", clock.HOUR_SECONDS).alias("hour")
        )
        .agg(
            is_full.alias("full"),
            *[expr.alias(signal) for signal, expr in signals.items()],
        )
        .transform(_mask_frozen_at_capacity)
        .groupBy("feed", "name")
        .agg(
            F.count("*").alias("listed_hours"),
            *[F.count_if(signal).alias(f"{signal}_hours") for signal in signals],
            *[F.count(signal).alias(f"{signal}_checks") for signal in signals],
        )
    )
    rates = [
        ((F.sum(f"{s}_hours") + 1) / (F.sum(f"{s}_checks") + 100)).alias(s)
        for s in signals
    ]
    baseline_rates = server_stats.agg(*rates).first()

    def likelihood_ratio(signal: str) -> Column:
        baseline = min(
            baseline_rates[signal] or _MAX_BASELINE_SIGNAL_RATE,
            _MAX_BASELINE_SIGNAL_RATE,
        )
        positive_hours = F.col(f"{signal}_hours")
        negative_hours = F.col(f"{signal}_checks") - positive_hours
        evidence_for = positive_hours * F.log(F.lit(_INFLATED_SIGNAL_RATE / baseline))
        evidence_against = negative_hours * F.log(
            F.lit((1 - baseline) / (1 - _INFLATED_SIGNAL_RATE))
        )
        return F.exp(
            F.least((evidence_for - evidence_against) * _HOUR_WEIGHT, F.lit(500.0))
        )

    ratios = {signal: likelihood_ratio(signal) for signal in signals}
    support = F.least(F.greatest(ratios.pop("lonely"), F.lit(1.0)), F.lit(_MAX_SUPPORT))
    odds = sum(ratios.values()) / len(ratios) * support * prior / (1 - prior)
    strongest_signal = F.greatest(
        *[
            F.struct(r.alias("ratio"), F.lit(signal).alias("sign"))
            for signal, r in ratios.items()
        ]
    )
    return server_stats.select(
        "feed",
        "name",
        (odds / (1 + odds)).alias("score"),
        F.when(odds > 1, strongest_signal["sign"]).alias("sign"),
        "listed_hours",
        *[f"{signal}_hours" for signal in signals],
    )


def trusted_alerts(
    polls: DataFrame,
    scores: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    max_score: float = 0.5,
) -> DataFrame:
    """Return the alerts that are due after excluding servers that score above ``max_score``."""
    flagged_servers = scores.filter(F.col("score") > max_score).select("feed", "name")
    servers = entries(
        build_snapshots(polls.select("poll_id", "feed", "poll_ts", "names", "players"))
    )
    summaries = (
        servers.filter(rule.busy("players"))
        .join(flagged_servers, ["feed", "name"], "left_anti")
        .groupBy("poll_id", "feed", "poll_ts")
        .agg(
            F.max_by("name", F.struct("players", -F.col("pos"))).alias("top_server"),
            F.max("players").alias("top_players"),
        )
    )
    return select_due_alerts(summaries, rule).drop("day")
