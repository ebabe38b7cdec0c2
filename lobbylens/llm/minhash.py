"""Near-duplicate documents, by one-permutation MinHash, banded buckets and stars.

1. One pass sketches every text. Each shingle is hashed once and falls into one bin; empty bins are
   filled by optimal densification (Shrivastava, 2017). Documents with equal sets become one.
2. Each band of a sketch names a bucket. A bucket's members are paired with its centre alone, so a
   bucket of n documents gives n - 1 candidates. Candidates are confirmed on their full sets.
3. Two members can be alike although neither is like the centre. Where the stars leave a bucket
   divided, an exact bound rules out most members, and the rest are compared in bounded tiles.

So the groups are those that testing every pair of every bucket would give.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lobbylens.llm import ragged
from lobbylens.llm.frames import (
    broadcast_if_small,
    shuffle_cleanup,
    replicate_to_tiles,
    lot,
)
from lobbylens.llm.hashing import hash_sequences, hash_windows, mix
from lobbylens.llm.texts import NOT_SPACE, Texts, as_struct, sliced_arrow_udf
from lobbylens.operators.graphs import connected_components
from lobbylens.operators.groups import (
    join_lookup,
    top_n_per_group,
    unused_name,
    with_totals,
)
from lobbylens.sources.scratch import materialize

# One side of a tile holds about this many shingles, or this many documents, at most.
_SHINGLES_PER_PART = 1 << 19
_PART_DOCUMENTS = 1 << 10
_COLUMNS_AT_ONCE = 2048


@dataclass(frozen=True)
class MinHashConfig:
    """What counts as alike, and how hard to look for it.

    Documents are alike if the Jaccard similarity of their sets of ``shingle_words`` consecutive
    words is ``threshold`` or more. There are as many bands of ``band_rows`` bins as it takes for a
    pair right at the threshold to share no bucket with a chance of ``miss_chance`` at most.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_chance: float = 1e-5

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must lie between 0 and 1, and a shingle needs a word"
            )

    @property
    def bands(self) -> int:
        return math.ceil(math.log(self.miss_chance, 1 - self.threshold**self.band_rows))

    def alike(self, common, left_size, right_size):
        """The similarity test in whole numbers, for columns and arrays alike."""
        share = Fraction(self.threshold).limit_denominator(10**6)
        return (
            common * share.denominator
            >= (left_size - common + right_size) * share.numerator
        )


def _shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, and their bounds."""
    texts = Texts(column)
    words = texts.words(NOT_SPACE)
    hashes = texts.lower_case_hashes(words)
    starts, bounds = ragged.window_starts(words.bounds, width)
    short = (np.diff(bounds) == 0) & (np.diff(words.bounds) > 0)
    wholes = hash_sequences(hashes, words.bounds)[short]
    shingles = np.insert(
        hash_windows(hashes, width)[starts], bounds[:-1][short], wholes
    )
    bounds += ragged.bounds_of(short)
    for start, end in pairwise(bounds):
        shingles[start:end].sort()
    distinct = ragged.change_mask(shingles, ragged.sequence_ids(bounds))
    return shingles[distinct], ragged.bounds_of(distinct)[bounds]


def signatures(shingles: np.ndarray, bounds: np.ndarray, bins: int) -> np.ndarray:
    """A row per sorted set: the least hash in each of ``bins`` equal ranges of all hashes.

    An empty bin tries the others in a random order of its own, the same for every set, and takes
    the value of the first that was not empty.
    """
    ranges = ((shingles >> 32) * np.uint64(bins) >> 32).astype(np.int64)
    cells = ragged.sequence_ids(bounds) * bins + ranges
    least = ragged.change_mask(cells)
    values = np.zeros((len(bounds) - 1, bins), np.uint64)
    filled = np.zeros(values.shape, bool)
    values.put(cells[least], shingles[least])
    filled.put(cells[least], True)

    rows, columns = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    for donors in mix(np.arange(bins * bins)).reshape(bins, bins).argsort(axis=1).T:
        found = filled[rows, donors[columns]]
        values[rows[found], columns[found]] = values[
            rows[found], donors[columns[found]]
        ]
        rows, columns = rows[~found], columns[~found]
    return values


def _sketches(docs: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """``doc_id, n_shingles``, a 128-bit ``digest`` of the set, and its ``buckets``."""

    def sketch(column: pa.Array) -> pa.Array:
        shingles, bounds = _shingle_sets(column, minhash.shingle_words)
        digests = np.column_stack(
            [ragged.sequence_sums(h, bounds) for h in (shingles, mix(shingles))]
        )
        bins = signatures(shingles, bounds, minhash.bands * minhash.band_rows).ravel()
        bands = hash_sequences(bins, np.arange(0, len(bins) + 1, minhash.band_rows))
        buckets = bands ^ mix(np.arange(len(bands)) % minhash.bands)
        return as_struct(
            n_shingles=np.diff(bounds),
            digest=[digest.tobytes() for digest in digests],
            buckets=ragged.as_lists(
                buckets, np.arange(0, len(buckets) + 1, minhash.bands)
            ),
        )

    sketched = sliced_arrow_udf(
        sketch, "n_shingles long, digest binary, buckets array<long>"
    )("text")
    return docs.select("doc_id", sketched.alias("sketch")).select("doc_id", "sketch.*")


def _shared_buckets(originals: DataFrame) -> DataFrame:
    """``bucket, doc_id, centre`` for the members of each bucket that has more than one."""
    entries = originals.select("doc_id", F.explode("buckets").alias("bucket"))
    ends = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), F.max("doc_id").alias("last")
    )
    centres = ends.filter(F.col("centre") < F.col("last")).drop("last")
    return join_lookup(entries, centres.hint("shuffle_hash"), "bucket", how="inner")


def _full_shingle_sets(
    docs: DataFrame, wanted: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """``doc_id, shingles, size`` for the wanted ids only, since a set is larger than its text."""

    def shingles(column: pa.Array) -> pa.Array:
        return ragged.as_lists(*_shingle_sets(column, minhash.shingle_words))

    ids = materialize(wanted.select("doc_id").distinct())
    return (
        docs.join(broadcast_if_small(ids, ids.count()), "doc_id", "semi")
        .select(
            "doc_id",
            sliced_arrow_udf(shingles, "array<long>")("text").alias("shingles"),
        )
        .distinct()
        .withColumn("size", F.size("shingles").cast("long"))
    )


def _confirmed_stars(
    members: DataFrame, sets: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """``doc_id, centre`` for the members that are like their centre, centres included."""
    pairs = members.select("doc_id", "centre").distinct().join(sets, "doc_id")
    pairs = join_lookup(
        pairs,
        sets.toDF("centre", "centre_shingles", "centre_size"),
        "centre",
        how="inner",
    )
    common = F.size(F.array_intersect("shingles", "centre_shingles")).cast("long")
    alike = minhash.alike(common, F.col("size"), F.col("centre_size"))
    return pairs.filter(alike).select("doc_id", "centre")


def _unresolved_candidate_groups(members: DataFrame, stars: DataFrame) -> DataFrame:
    """``circle, doc_id, star`` for the members of buckets that no single star holds together.

    A document's ``star`` is the largest that it belongs to. All buckets with the same largest star
    make one circle, so that a group of near copies is gone through once and not once per band.
    """
    sized = with_totals(stars, "centre", rays=F.count("*"))
    largest = sized.groupBy("doc_id").agg(
        F.max(F.struct("rays", "centre")).alias("largest")
    )
    placed = join_lookup(
        members.filter(F.col("doc_id") != F.col("centre")), largest, "doc_id"
    ).select(
        "bucket",
        "doc_id",
        "largest.rays",
        F.coalesce("largest.centre", "doc_id").alias("star"),
    )
    circles = with_totals(
        materialize(placed),
        "bucket",
        circle=F.max(F.struct("rays", "star"))["star"],
        divided=F.min("star") != F.max("star"),
    )
    return circles.filter("divided").select("circle", "doc_id", "star").distinct()


def _prune_unmatchable_members(circles: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Drop the members whose own shingles, which nobody else in the circle has, rule out any link.

    At best a member has all its other shingles in common with a partner, and that partner has no
    further ones beyond what the smallest set of the circle forces on it.
    """
    holders = (
        circles.select("circle", "doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("circle", "shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
    )
    own = holders.filter(F.col("holders") == 1).groupBy("circle", "doc_id").count()
    counted = with_totals(circles, "circle", smallest=F.min("size")).join(
        own, ["circle", "doc_id"], "left"
    )
    common = F.col("size") - F.coalesce("count", F.lit(0))
    possible = minhash.alike(common, F.col("size"), F.greatest(common, "smallest"))
    return counted.filter(possible).select(*circles.columns)


def _intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """How many shingles each left set has in common with each right set, by matrix products."""
    shingles = [pc.list_flatten(side).to_numpy() for side in (left, right)]
    shared = np.intersect1d(*shingles)
    entries = []
    for side, values in zip((left, right), shingles):
        known = np.isin(values, shared)
        rows = pc.list_parent_indices(side.combine_chunks()).to_numpy()[known]
        entries.append((len(side), rows, np.searchsorted(shared, values[known])))

    common = np.zeros((len(left), len(right)), np.int64)
    for first in range(0, len(shared), _COLUMNS_AT_ONCE):
        width = min(_COLUMNS_AT_ONCE, len(shared) - first)
        blocks = []
        for height, rows, columns in entries:
            inside = (columns >= first) & (columns < first + width)
            blocks.append(np.zeros((height, width), np.float32))
            blocks[-1][rows[inside], columns[inside] - first] = 1
        common += (blocks[0] @ blocks[1].T).astype(np.int64)
    return common


def _spanning_links(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """One link per id that connects the same ids as all the given pairs do."""
    ids, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    ends = ends.reshape(2, len(left))
    roots = np.arange(len(ids))
    while (roots[ends[0]] != roots[ends[1]]).any():
        np.minimum.at(roots, roots[ends].max(axis=0), roots[ends].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return pa.table({"doc_id": ids, "centre": ids[roots]})


def _links_between_stars(circles: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Compare the members outside a circle's own star with all its members, a tile at a time."""

    def link_tile(key: tuple, tile: pa.Table) -> pa.Table:
        left, right = (tile.filter(pc.equal(tile["part"], part)) for part in key[1:])
        common = _intersection_sizes(left["shingles"], right["shingles"])
        sizes = left["size"].to_numpy()[:, None], right["size"].to_numpy()
        rows, columns = np.nonzero(minhash.alike(common, *sizes))
        return _spanning_links(
            left["star"].to_numpy()[rows], right["star"].to_numpy()[columns]
        )

    outside = F.col("star") != F.col("circle")
    load = F.greatest(F.col("size") / _SHINGLES_PER_PART, F.lit(1 / _PART_DOCUMENTS))
    sized = with_totals(
        circles,
        "circle",
        outer_parts=F.ceil(F.sum(F.when(outside, load).otherwise(0))),
        inner_parts=F.ceil(F.sum(F.when(outside, 0).otherwise(load))),
    )
    outer = F.col("outer_parts")
    inner = F.col("inner_parts")
    tiles = replicate_to_tiles(
        sized.filter(outer > 0),
        ["circle", "star", "shingles", "size"],
        part=F.when(outside, lot(outer, "doc_id")).otherwise(
            outer + lot(inner, "doc_id")
        ),
        partners=F.sequence(
            F.lit(0), F.when(outside, outer + inner).otherwise(outer) - 1
        ),
    )
    return tiles.groupBy("circle", "low", "high").applyInArrow(
        link_tile, "doc_id long, centre long"
    )


def _find_duplicate_links(
    docs: DataFrame, sketches: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """``doc_id, centre``: enough links to connect all alike documents that share a bucket."""
    usable = sketches.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    originals = materialize(
        usable.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
        )
    )
    firsts = originals.select("digest", F.col("doc_id").alias("centre"))
    copies = join_lookup(usable.select("doc_id", "digest"), firsts, "digest").drop(
        "digest"
    )

    members = materialize(_shared_buckets(originals))
    sets = materialize(_full_shingle_sets(docs, members, minhash))
    stars = materialize(_confirmed_stars(members, sets, minhash))
    circles = materialize(
        _unresolved_candidate_groups(members, stars).join(sets, "doc_id")
    )
    bridges = _links_between_stars(
        materialize(_prune_unmatchable_members(circles, minhash)), minhash
    )
    return copies.union(stars).union(bridges)


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of a ``doc_id, text`` table.

    ``component_id`` is the smallest id that a chain of alike documents leads to, and the document
    with that id is ``kept``. Words lie between ASCII white space and have A-Z lower-cased. A text
    with too few words for a shingle has its whole word sequence as its only one.

    A null or wordless text has no shingles and is like nothing. A row without an id takes no part:
    it is kept, in the component null. Rows with the same id get the same component. Other columns
    are ignored, and an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    with shuffle_cleanup(docs.sparkSession):
        sketches = materialize(_sketches(docs, minhash))
        roots = connected_components(
            _find_duplicate_links(docs, sketches, minhash)
        ).toDF("doc_id", "root")
    return join_lookup(sketches.select("doc_id", "n_shingles"), roots, "doc_id").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row, with all its columns, of each group of :func:`near_duplicate_groups`.

    Of rows with the same id, one with the greatest text stays. Rows without an id all stay.
    """
    groups = near_duplicate_groups(docs, minhash).filter(F.col("doc_id").isNotNull())
    counted = groups.groupBy("doc_id", "kept").count()
    affected = materialize(counted.filter(~F.col("kept") | (F.col("count") > 1)))
    row_count = affected.count()

    def having(ids: DataFrame, how: str) -> DataFrame:
        return join_lookup(
            docs, broadcast_if_small(ids.select("doc_id"), row_count), "doc_id", how=how
        )

    place = unused_name(docs, "place")
    repeated = having(affected.filter("kept"), "semi")
    once = top_n_per_group(repeated, ["doc_id"], [F.desc("text")], 1, place).drop(place)
    return having(affected, "anti").union(once)
