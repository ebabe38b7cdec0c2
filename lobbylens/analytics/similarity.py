"""Find maps of the same game with similar weekly activity profiles."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from lobbylens.functions import clock
from lobbylens.functions.kernels import (
    WEEK_CELLS,
    top_cosine_matches,
    dense_profiles,
    unit_profiles,
)
from lobbylens.operators.groups import repartition_by_keys, top_n_per_group, with_totals
from lobbylens.sources.scratch import materialize

_TIE_DECIMALS = 9


def _weekly_profiles(readings: DataFrame) -> DataFrame:
    """Build each feed's sparse heatmap as parallel arrays of nonzero ``cells`` and ``peaks``."""
    hour_of_week = (clock.weekday("ts") - 1) * 24 + F.hour("ts")
    return (
        readings.where(F.col("players") > 0)
        .groupBy("feed", hour_of_week.alias("cells"))
        .agg(F.max("players").alias("peaks"))
        .groupBy("feed")
        .agg(F.sort_array(F.collect_list(F.struct("cells", "peaks"))).alias("profile"))
        .select("feed", "profile.cells", "profile.peaks")
    )


def _assign_blocks(profiles: DataFrame, block_factor: float) -> DataFrame:
    """Add a ``block`` key that groups feeds of the same game with a similar peak time of day."""
    block_size = F.sqrt("game_size") * block_factor
    peak_cell = F.array_max(F.arrays_zip("peaks", "cells"))["cells"]
    phase = (peak_cell % 24 * 7 + F.floor(peak_cell / 24)) / WEEK_CELLS
    bucketed = with_totals(profiles, "app_id", game_size=F.count("*")).withColumn(
        "direction", F.floor(phase * F.ceil(F.col("game_size") / block_size))
    )
    with_counts = with_totals(bucketed, "app_id", "direction", crowd=F.count("*"))
    salt = F.pmod(F.xxhash64("feed"), F.ceil(F.col("crowd") / block_size))
    return with_counts.select(
        *profiles.columns, F.xxhash64("app_id", "direction", salt).alias("block")
    )


def _block_upper_bounds(candidates: DataFrame) -> DataFrame:
    """Compute the element-wise maximum of the normalized profiles in each ``target`` block."""
    norm = F.sqrt(
        F.aggregate("peaks", F.lit(0.0), lambda acc, peak: acc + F.pow(peak, 2))
    )
    return (
        candidates.select("*", norm.alias("norm"))
        .select("app_id", "block", "norm", F.inline(F.arrays_zip("cells", "peaks")))
        .groupBy("app_id", F.col("block").alias("target"), "cells")
        .agg(F.max(F.col("peaks") / F.col("norm")).alias("peaks"))
        .groupBy("app_id", "target")
        .agg(F.collect_list(F.struct("cells", "peaks")).alias("profile"))
        .select("app_id", "target", "profile.cells", "profile.peaks")
    )


def _cogroup(left: DataFrame, right: DataFrame, *keys: str) -> PandasCogroupedOps:
    # Both sides share a lineage, so re-alias one side's columns to avoid ambiguous references.
    sides = [
        repartition_by_keys(side, *keys).groupBy(*keys)
        for side in (left, right.toDF(*right.columns))
    ]
    return sides[0].cogroup(sides[1])


def route(blocks: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    """Replicate each profile to every ``target`` block that could contain one of its top matches.

    Matches within a feed's own block give a lower bound on its top similarities. Its dot product
    with a target block's element-wise maximum gives an upper bound on any match in that block.
    """

    def route_block(
        block_profiles: pd.DataFrame, target_bounds: pd.DataFrame
    ) -> pd.DataFrame:
        vectors = unit_profiles(block_profiles)
        query_indices, _, cosines = top_cosine_matches(
            vectors, vectors, count + 1, _TIE_DECIMALS
        )
        by_query = pd.Series(cosines).groupby(query_indices)
        lower_bounds = (
            by_query.min().where(by_query.size() > count, 0).to_numpy()
            - 2 * 10**-_TIE_DECIMALS
        )
        upper_bounds = vectors @ dense_profiles(target_bounds).T
        rows, targets = np.nonzero(
            (upper_bounds > 0) & (upper_bounds >= lower_bounds[:, None])
        )
        return block_profiles.iloc[rows].assign(
            target=target_bounds["target"].to_numpy()[targets]
        )

    bounds = (
        blocks.select("app_id", "block")
        .distinct()
        .join(_block_upper_bounds(candidates), "app_id")
    )
    profiles = blocks.drop("app_id")
    schema = profiles.withColumn("target", F.col("block")).schema
    return _cogroup(profiles, bounds, "block").applyInPandas(route_block, schema)


def similar_feeds(
    readings: DataFrame, feeds: DataFrame, count: int = 3, block_factor: float = 8
) -> DataFrame:
    """Return each feed's ``count`` nearest neighbors in its game by heatmap cosine similarity.

    The result is exact. Most feeds share some busy hour, so a join on cells would produce nearly
    every pair. Instead, a game with n feeds is split into blocks of ``block_factor * sqrt(n)``
    feeds, and each feed is compared only with the blocks that :func:`route` cannot prune. A task
    multiplies the profiles routed from one block by those of a target block and emits only the top
    matches.
    """

    def match_block_pair(queries: pd.DataFrame, targets: pd.DataFrame) -> pd.DataFrame:
        targets = targets.sort_values("feed")
        # Request one extra match, since a feed matches itself within its own block.
        i, j, cosines = top_cosine_matches(
            unit_profiles(queries), unit_profiles(targets), count + 1, _TIE_DECIMALS
        )
        names = queries["feed"].to_numpy()[i], targets["feed"].to_numpy()[j]
        return pd.DataFrame(
            {"feed": names[0], "other_feed": names[1], "similarity": cosines}
        )

    profiles = materialize(
        _weekly_profiles(readings).join(feeds.select("feed", "app_id"), "feed")
    )
    blocks = materialize(_assign_blocks(profiles, block_factor))
    # Ties are broken by name, so only the first few feeds with identical profiles can be matches.
    candidates = top_n_per_group(
        blocks, ["app_id", "cells", "peaks"], ["feed"], count + 1
    )
    query_profiles = materialize(route(blocks, candidates, count))

    pair_keys = ["block", "target"]
    target_profiles = candidates.withColumnRenamed("block", "target").join(
        query_profiles.select(*pair_keys).distinct(), "target"
    )
    matches = (
        _cogroup(query_profiles, target_profiles, *pair_keys)
        .applyInPandas(
            match_block_pair, "feed string, other_feed string, similarity double"
        )
        .where(F.col("feed") != F.col("other_feed"))
    )
    score = F.floor(F.col("similarity") * 10**_TIE_DECIMALS + 0.5)
    return top_n_per_group(matches, ["feed"], [score.desc(), "other_feed"], count)
