"""Predict the probability that a feed exceeds the alert threshold in the next hour."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lobbylens.functions import clock
from lobbylens.models.holdout import mark_holdout
from lobbylens.operators.records import hourly_peaks
from lobbylens.rules import DEFAULT_RULE, AlertRule
from lobbylens.sources.scratch import materialize

# Logged counts have at most nine digits.
_COUNT_RANGE = 10**9


def _build_hourly_features(readings: DataFrame, rule: AlertRule) -> DataFrame:
    """Build features for each observed hour that directly follows another, using only past data."""
    # Pack the second and the count into one long, so max() picks the hour's last reading.
    second_of_hour = (F.minute("ts") * 60 + F.second("ts")).cast("long")
    closing_count = (
        F.max(second_of_hour * _COUNT_RANGE + F.col("players")) % _COUNT_RANGE
    )
    hourly = hourly_peaks(readings, closing_count.alias("closing")).withColumn(
        "busy", rule.busy("peak")
    )

    feed_window = Window.partitionBy("feed").orderBy("hour_start")
    hour_of_day_window = Window.partitionBy("feed", F.hour("hour_start")).orderBy(
        "hour_start"
    )

    def estimate_busy_rate(window: WindowSpec, prior: Column | float) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return (F.count_if("busy").over(preceding) + prior) / (
            F.count("*").over(preceding) + 1
        )

    last_count = F.lag("closing").over(feed_window)
    feed_busy_rate = estimate_busy_rate(feed_window, 0.5)
    features = [
        F.least(last_count / (rule.threshold + 1), F.lit(2.0)),
        last_count > rule.threshold,
        last_count == 0,
        F.log1p(F.lag("peak").over(feed_window)),
        feed_busy_rate,
        estimate_busy_rate(hour_of_day_window, feed_busy_rate),
    ]
    time_gap = F.col("hour_start") - F.lag("hour_start").over(feed_window)
    hourly_features = mark_holdout(hourly, "hour_start").select(
        "feed",
        "hour_start",
        "busy",
        "held_out",
        F.array(*[feature.cast("double") for feature in features]).alias("features"),
        (time_gap == clock.interval_seconds(clock.HOUR_SECONDS)).alias("follows"),
    )
    return hourly_features.filter("follows").drop("follows")


def predict_busy_next_hour(
    readings: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Score each feed's holdout hours with one logistic regression trained on all earlier days.

    The features are the previous hour's closing and peak counts, and the feed's historical busy
    rate, both overall and for that hour of day.
    """
    dataset = materialize(_build_hourly_features(readings, rule)).withColumns(
        {"features": array_to_vector("features"), "label": F.col("busy").cast("double")}
    )
    train = dataset.filter(~F.col("held_out"))
    test = dataset.filter("held_out")
    if train.isEmpty():
        return test.select(
            "feed", "hour_start", "busy", F.lit(0.5).alias("probability")
        )
    model = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(train)
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(test).select("feed", "hour_start", "busy", probability)
