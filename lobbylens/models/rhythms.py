"""Weekly seasonality model per feed, used to forecast peaks and impute heatmap cells.

Most feeds are polled for only some hours on a few days, so a plain mean per weekday and hour would
be mostly empty. The model starts from a shared daily cosine curve and weekend factor, fits the
curve's scale and phase to each feed, and then corrects it with the feed's kernel-smoothed hourly
residuals. Hyperparameters are tuned on a validation split of the training rows.
"""

import math
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lobbylens.functions import clock
from lobbylens.models.holdout import mark_holdout
from lobbylens.operators.records import hourly_peaks
from lobbylens.sources.scratch import materialize


class RhythmParams(NamedTuple):
    """Hyperparameters of the seasonality model.

    Peaks are raised to ``power`` before fitting, so that outliers do not inflate the estimate.
    ``swing`` is the daily curve's amplitude relative to its mean. Residuals are smoothed with a
    Gaussian kernel of bandwidth ``bend_hours`` and shrunk by ``bend_prior`` pseudo-samples.
    """

    power: float
    swing: float
    bend_hours: float
    bend_prior: float


_PARAM_GRID = [
    RhythmParams(*values)
    for values in product((0.5, 1.0), (0.5, 0.9), (1.0, 3.0), (1.0, 4.0))
]
_NEIGHBOUR_PRIORS = (0.25, 1.0, 4.0, 16.0)


def _explode_range(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _daily_seasonality(hour_col: str) -> Column:
    return 1 + F.col("swing") * F.cos(
        (F.col(hour_col) - F.col("crest")) * (2 * math.pi / 24)
    )


def _weekday_factor(samples: DataFrame) -> Column:
    """Return the weekend or workday multiplier of a feed's mean peak, pooled across all feeds."""
    peak = F.col("peak")
    is_weekend = F.col("weekday") >= 6
    day_types = {"weekend": is_weekend, "workday": ~is_weekend}
    per_feed = samples.groupBy("feed").agg(
        *[
            F.sum(F.when(cond, peak).otherwise(0)).alias(name)
            for name, cond in day_types.items()
        ],
        *[
            (F.count_if(cond) * F.avg(peak)).alias(f"flat_{name}")
            for name, cond in day_types.items()
        ],
    )
    ratios = [(F.sum(name) + 1) / (F.sum(f"flat_{name}") + 1) for name in day_types]
    weekend_factor, workday_factor = per_feed.agg(*ratios).first()
    return F.when(is_weekend, weekend_factor or 1.0).otherwise(workday_factor or 1.0)


def _fit(samples: DataFrame, param_grid: list[RhythmParams]) -> DataFrame:
    """Fit an ``estimate`` per feed, parameter set and cell. ``samples`` is read three times."""
    model_keys = ["feed", *RhythmParams._fields]
    param_structs = F.array(*[F.struct(*map(F.lit, params)) for params in param_grid])
    day_factor = _weekday_factor(samples)
    total, count = F.col("total"), F.col("count")
    hourly_stats = (
        samples.select("*", F.inline(param_structs).alias(*RhythmParams._fields))
        .groupBy(*model_keys, F.col("hour").alias("seen"))
        .agg(
            F.sum(F.pow(F.col("peak") / day_factor, "power")).alias("total"),
            F.count("*").alias("count"),
        )
    )

    seasonality = _daily_seasonality("seen")
    scale = F.sum(total) / F.sum(count * seasonality)
    loss = scale**2 * F.sum(count * seasonality**2) - 2 * scale * F.sum(
        total * seasonality
    )
    best_fits = (
        hourly_stats.withColumn("crest", _explode_range(0, 23))
        .groupBy(*model_keys, "crest")
        .agg(F.round(loss, 6).alias("misfit"), scale.alias("height"))
        .groupBy(*model_keys)
        .agg(F.min(F.struct("misfit", "height", "crest")).alias("best"))
        .select(*model_keys, "best.height", "best.crest")
    )

    hour_diff = F.abs(F.col("hour") - F.col("seen"))
    weight = F.exp(
        -F.pow(F.least(hour_diff, 24 - hour_diff) / F.col("bend_hours"), 2) / 2
    )
    residual = total - count * F.col("height") * seasonality
    correction = F.sum(weight * residual) / (
        F.sum(weight * count) + F.col("bend_prior")
    )
    level = F.greatest(
        F.col("height") * _daily_seasonality("hour") + correction, F.lit(0.0)
    )
    estimate = F.pow("level", 1 / F.col("power")) * day_factor
    return (
        hourly_stats.join(best_fits, model_keys)
        .withColumn("hour", _explode_range(0, 23))
        .groupBy(*model_keys, "hour", "height", "crest")
        .agg(level.alias("level"))
        .withColumn("weekday", _explode_range(1, 7))
        .select(*model_keys, "weekday", "hour", estimate.alias("estimate"))
    )


def weekly_rhythms(samples: DataFrame, validation: Column) -> DataFrame:
    """Fit an ``estimate`` for each feed's 168 cells from ``feed, weekday, hour, peak`` samples.

    A grid search trains on the rows outside ``validation`` and selects the :class:`RhythmParams`
    with the lowest validation MAE, then refits on all rows. ``samples`` is read several times.
    """
    cell_keys = ["feed", "weekday", "hour"]
    mae = F.round(F.avg(F.abs(F.col("estimate") - F.col("peak"))), 9)
    predictions = _fit(samples.filter(~validation), _PARAM_GRID).join(
        samples.filter(validation), cell_keys
    )
    errors = {
        RhythmParams(*row[:-1]): row[-1]
        for row in predictions.groupBy(*RhythmParams._fields).agg(mae).collect()
    }
    best_params = min(_PARAM_GRID, key=lambda params: errors.get(params, math.inf))
    return _fit(samples, [best_params]).select(*cell_keys, "estimate")


def _hour_samples(readings: DataFrame) -> DataFrame:
    time_cols = {"weekday": clock.weekday("hour_start"), "hour": F.hour("hour_start")}
    return hourly_peaks(readings).withColumns(time_cols)


def forecast_hourly_peaks(readings: DataFrame) -> DataFrame:
    """Forecast the hourly peaks of each feed's latest days from the days before them.

    Each row includes the ``actual`` peak and a ``baseline``, the feed's mean training peak.
    """
    held_out = F.col("held_out")
    baseline = F.avg(F.when(~held_out, F.col("peak"))).over(Window.partitionBy("feed"))
    samples = mark_holdout(_hour_samples(readings), "hour_start").withColumn(
        "baseline", baseline
    )
    samples = materialize(samples)
    train_df = materialize(mark_holdout(samples.filter(~held_out), "hour_start"))
    return (
        samples.filter(held_out)
        .join(
            weekly_rhythms(train_df, validation=held_out), ["feed", "weekday", "hour"]
        )
        .withColumnsRenamed({"peak": "actual", "estimate": "predicted"})
        .select("feed", "hour_start", "actual", "baseline", "predicted")
    )


def fill_heatmap_gaps(readings: DataFrame) -> DataFrame:
    """Estimate all 168 heatmap cells of each feed, including those never polled.

    Every fifth diagonal of the heatmap is held out as the ``test`` set. Player counts are
    autocorrelated, so part of each ``train`` cell's residual is added to the neighbouring hours.
    """
    cell_keys = ["feed", "weekday", "hour"]
    fold = (F.col("weekday") + F.col("hour")) % 5
    role = F.when(fold == 0, "test").otherwise("train")
    observed = materialize(
        readings.groupBy(
            "feed", clock.weekday("ts").alias("weekday"), F.hour("ts").alias("hour")
        )
        .agg(F.max("players").alias("observed"))
        .withColumn("role", role)
    )
    is_train = F.col("role") == "train"
    samples = observed.filter(is_train).withColumnRenamed("observed", "peak")
    base_estimates = weekly_rhythms(samples, validation=fold == 2)
    cells = base_estimates.join(observed, cell_keys, "left").fillna({"role": "gap"})

    residual = F.when(is_train, F.col("observed") - F.col("estimate"))
    week_window = Window.partitionBy("feed").orderBy("weekday", "hour")
    neighbours = [
        (F.lag(residual, k).over(week_window), math.exp(1 - abs(k)))
        for k in (-3, -2, -1, 1, 2, 3)
    ]
    weighted_sum = sum(
        F.coalesce(value, F.lit(0.0)) * weight for value, weight in neighbours
    )
    total_weight = sum(
        value.isNotNull().cast("int") * weight for value, weight in neighbours
    )
    cells = materialize(
        cells.withColumns({"passed_on": weighted_sum, "support": total_weight})
    )

    # A cell's correction excludes its own residual, so the prior can be tuned on the train cells.
    candidates = [
        F.greatest(
            F.col("estimate") + F.col("passed_on") / (F.col("support") + prior),
            F.lit(0.0),
        )
        for prior in _NEIGHBOUR_PRIORS
    ]
    errors = [
        F.round(F.avg(F.abs(candidate - F.col("observed"))), 9)
        for candidate in candidates
    ]
    errors = [error or 0 for error in cells.filter(is_train).agg(*errors).first()]
    estimate = candidates[errors.index(min(errors))]
    return cells.select(*cell_keys, "observed", "role", estimate.alias("estimate"))
