"""An exact self-join on edit distance that does not compare all pairs.

If two strings are within k edits and the shorter is split into k + 1 segments, one segment appears
unchanged in the longer string at nearly the same offset (Li et al., "Pass-Join", 2011). Strings are
therefore bucketed by segment and compared only within a bucket.

Server names often follow a template, so thousands can share a segment. These oversized buckets are
not joined directly. Their common prefix and suffix are stripped, which does not increase the edit
distance, and the remainders are rebucketed until every bucket is small.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbylens.sources.scratch import materialize


def close_pairs(
    texts: DataFrame, max_edits: int, split_threshold: int = 32
) -> DataFrame:
    """Find same-scope pairs within ``max_edits`` edits among unique ``scope, item, text`` rows.

    Returns ``scope, item_a, item_b, distance`` with the smaller item first. A bucket is split while
    both join sides have more than ``split_threshold`` rows; this never changes the result.
    """
    # Replicate each string per length difference and join side (shorter or longer).
    members = (
        texts.withColumn("extra", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
        .withColumn("longer", F.explode(F.lit([False, True])))
        .withColumn("rest", F.col("text"))
        .withColumn("bucket", F.xxhash64("scope", "extra", _shorter_length()))
    )
    stripped = F.substr("rest", F.col("head") + 1, F.length("rest") - F.col("shared"))
    pair_dfs = []
    while True:
        members = _split_buckets(members, max_edits)
        # Materialize so that the join inputs are plain shuffles and AQE can split skewed partitions.
        buckets = materialize(_bucket_stats(members, max_edits, split_threshold))
        pair_dfs.append(
            _pairwise_distances(
                members.join(buckets.filter(~F.col("crowded")), "bucket"), max_edits
            )
        )
        oversized = buckets.filter("crowded")
        if oversized.isEmpty():
            return reduce(DataFrame.union, pair_dfs).distinct()
        members = materialize(
            members.join(oversized, "bucket").withColumn("rest", stripped)
        )


def _shorter_length() -> Column:
    return F.length("rest") - F.when(F.col("longer"), F.col("extra")).otherwise(0)


def _split_buckets(members: DataFrame, max_edits: int) -> DataFrame:
    """Rebucket each row by every candidate segment and remove that segment from ``rest``.

    Only the first segment preceded by as many edits as segments has to match, which bounds its
    shift in the longer string.
    """
    num_segments = max_edits + 1
    segment = F.col("segment")
    shift = F.col("shift")
    remainder = F.col("rest")
    edits_after = max_edits - segment
    shifts = F.sequence(
        F.greatest(-segment, F.col("extra") - edits_after),
        F.least(segment, F.col("extra") + edits_after),
    )
    start = (_shorter_length() * segment / num_segments).cast("int") + shift
    end = (_shorter_length() * (segment + 1) / num_segments).cast("int") + shift
    return (
        members.withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
        .withColumn(
            "shift", F.explode(F.when(F.col("longer"), shifts).otherwise(F.lit([0])))
        )
        .filter((_shorter_length() >= 0) & (start >= 0) & (end <= F.length(remainder)))
        .select(
            "scope",
            "item",
            "text",
            "extra",
            "longer",
            F.concat(F.left(remainder, start), F.substr(remainder, end + 1)).alias(
                "rest"
            ),
            F.xxhash64(
                "bucket", segment, F.substr(remainder, start + 1, end - start)
            ).alias("bucket"),
        )
    )


def _common_prefix(first: Column, last: Column) -> Column:
    """Return the common prefix length of all strings that sort between ``first`` and ``last``."""
    lengths = F.sequence(F.lit(1), F.length(first))
    return F.size(F.filter(lengths, lambda n: F.left(first, n) == F.left(last, n)))


def _bucket_stats(
    members: DataFrame, max_edits: int, split_threshold: int
) -> DataFrame:
    """Return buckets with candidate pairs, plus common affix lengths for the oversized ones."""
    remainder = F.col("rest")
    smaller_side_count = F.least(F.count_if("longer"), F.count_if(~F.col("longer")))
    min_len = F.min(F.length(remainder))
    is_oversized = (smaller_side_count > split_threshold) & (min_len > max_edits)
    prefix_len = _common_prefix(F.min(remainder), F.max(remainder))
    suffix_len = _common_prefix(
        F.min(F.reverse(remainder)), F.max(F.reverse(remainder))
    )
    buckets = members.groupBy("bucket").agg(
        ((smaller_side_count > 0) & (F.min("item") != F.max("item"))).alias("has_pair"),
        is_oversized.alias("crowded"),
        F.when(is_oversized, prefix_len).alias("head"),
        F.when(is_oversized, F.least(prefix_len + suffix_len, min_len)).alias("shared"),
    )
    return buckets.filter("has_pair").drop("has_pair")


def _pairwise_distances(members: DataFrame, max_edits: int) -> DataFrame:
    shorter = members.filter(~F.col("longer"))
    longer = members.filter("longer").select(
        "bucket",
        "scope",
        F.col("item").alias("other"),
        F.col("text").alias("other_text"),
    )
    # Equal-length strings match in both directions, so keep only one ordering.
    is_canonical = (F.col("extra") > 0) | (F.col("item") < F.col("other"))
    pairs = shorter.hint("merge").join(longer, ["bucket", "scope"]).filter(is_canonical)
    return pairs.select(
        "scope",
        F.least("item", "other").alias("item_a"),
        F.greatest("item", "other").alias("item_b"),
        F.levenshtein("text", "other_text", max_edits).alias("distance"),
    ).filter(F.col("distance") >= 0)
