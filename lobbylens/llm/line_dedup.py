"""Deduplicate lines, paragraphs and passages by hashing normalised text units.

Each text is split into units, the units are grouped by digest across the corpus, and every
occurrence except the earliest is removed.

Line-level comparison would miss a passage pasted into the middle of a line, so each text is also
fingerprinted independently of its line breaks: every 50-word window contributes its 32-word shingle
with the lowest digest (winnowing; Schleimer et al., 2003). Two copies of a passage produce the same
fingerprints, or *anchors*, regardless of position. A second pass compares every shingle within 18
words of a duplicated anchor, extending the match to the passage boundaries. If an anchor's entire
context matches that of an earlier copy, it is marked ``settled`` and its shingles are removed
without further comparison.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lobbylens.llm import ragged
from lobbylens.llm.frames import shuffle_cleanup
from lobbylens.llm.hashing import hash_sequences, hash_spans, hash_windows, mix
from lobbylens.llm.texts import (
    NOT_SPACE,
    Spans,
    Texts,
    as_struct,
    sliced_arrow_udf,
    slices,
)
from lobbylens.operators.groups import join_lookup, unused_name
from lobbylens.sources.scratch import materialize

_UNITS_SCHEMA = """digest long, checksum int, rank long, text_hash long, start int, end int,
    anchor boolean, context long, settled boolean, repeat boolean, recurs boolean"""
_TEXT_KEYS = ["rank", "text_hash"]
_SORT_KEYS = [*_TEXT_KEYS, "start"]
_UNITS_AT_ONCE = 500_000

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_BLANKS = re.compile(rb"[ \t]*")
_REST_OF_LINE = re.compile(rb"[ \t]*(?:\r?\n)*")


@dataclass(frozen=True)
class UnitConfig:
    """Settings for splitting text into deduplication units.

    Lines under ``min_words`` words are ignored, as they repeat by chance. With ``paragraphs``,
    only a blank line ends a unit. Duplicate passages of at least ``passage_words`` words are
    detected regardless of line breaks and removed in full; None compares lines only.

    Lines that overlap a ``protected`` phrase, even one wrapped across lines, are excluded from
    line-level comparison. Phrase matching ignores case and punctuation. These lines can still be
    removed as part of a duplicate passage.
    """

    min_words: int = 5
    paragraphs: bool = False
    passage_words: int | None = 50
    protected: tuple[str, ...] = ()

    @property
    def stretch_words(self) -> int:
        """The shingle length, in words, used for passage matching."""
        return max(1, self.passage_words * 16 // 25)

    @property
    def slack_words(self) -> int:
        """The maximum distance, in words, between shingle starts within a passage window."""
        return self.passage_words - self.stretch_words


def _normalised_hashes(texts: Texts, words: Spans) -> np.ndarray:
    """Hash each word after NFKD normalisation and lowercasing."""
    vocabulary, indexes = texts.vocabulary(words)
    normalised = Texts(pc.utf8_lower(pc.utf8_normalize(vocabulary, "NFKD")))
    return hash_spans(normalised.data, normalised.bounds[:-1], normalised.bounds[1:])[
        indexes
    ]


def _line_bounds(texts: Texts, words: Spans, config: UnitConfig) -> np.ndarray:
    """Return the word offsets that delimit non-blank lines or paragraphs."""
    after_break = np.searchsorted(words.starts, np.flatnonzero(texts.data == ord("\n")))
    is_boundary = (
        np.bincount(after_break, minlength=len(words.starts) + 1) > config.paragraphs
    )
    is_boundary[words.bounds] = True
    return np.flatnonzero(is_boundary)


def _protected_words(
    column: pa.Array, texts: Texts, words: Spans, config: UnitConfig
) -> np.ndarray:
    """Return a mask of the words that belong to a protected phrase."""
    phrase_tokens = (re.findall(r"\w+", phrase) for phrase in config.protected)
    pattern = r"(?i)\b(?:%s)\b" % "|".join(map(r"\W+".join, phrase_tokens))
    phrase_regex = re.compile(pattern.encode())
    is_protected = np.zeros(len(words.starts), bool)
    # Prefilter with Arrow: its search is far faster than Python's, but returns no match offsets.
    for row in np.flatnonzero(
        pc.match_substring_regex(column, pattern).fill_null(False)
    ):
        start, end = texts.bounds[row : row + 2]
        for match in phrase_regex.finditer(texts.data[start:end].tobytes()):
            first = words.ends.searchsorted(start + match.start(), side="right")
            is_protected[first : words.starts.searchsorted(start + match.end())] = True
    return is_protected


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    if width == 1:
        return values
    shift = width // 2
    half_minima = _sliding_minima(values, width - shift)
    return np.minimum(half_minima[:-shift], half_minima[shift:])


def _select_anchors(
    digests: np.ndarray, words: Spans, config: UnitConfig
) -> np.ndarray:
    """Return the word offset of each shingle that has the lowest digest in some passage window."""
    passage_starts, _ = ragged.window_starts(words.bounds, config.passage_words)
    indexed_digests = digests >> 32 << 32 | np.arange(len(digests), dtype=np.uint64)
    minima = _sliding_minima(indexed_digests, config.slack_words + 1)[passage_starts]
    return minima[ragged.change_mask(minima)].astype(np.uint32).astype(np.intp)


def _context_hashes(
    digests: np.ndarray, anchors: np.ndarray, words: Spans, config: UnitConfig
) -> np.ndarray:
    """Hash the words that share a passage window with each anchor, and their relative offsets."""
    rows = np.searchsorted(words.bounds, anchors, side="right") - 1
    min_starts = words.bounds[rows]
    max_starts = words.bounds[rows + 1] - config.stretch_words
    hashes = np.zeros(len(anchors), np.uint64)
    radius = config.slack_words
    for offset in (*range(-radius, radius, config.stretch_words), radius):
        starts = np.clip(anchors + offset, min_starts, max_starts)
        hashes = mix(
            mix(hashes + digests[starts]) + (starts - anchors).astype(np.uint64)
        )
    return hashes


def _unit_rows(
    docs: pa.RecordBatch,
    texts: Texts,
    words: Spans,
    units: tuple,
    contexts: np.ndarray | None = None,
    settled: bool = False,
) -> pa.RecordBatch:
    """Build one row per unit with its 96-bit digest, document sort keys and byte range."""
    starts, ends, digests, checksums = units
    rows = np.searchsorted(words.bounds, starts, side="right") - 1
    return pa.record_batch(
        {
            "digest": digests.view(np.int64),
            "checksum": checksums.astype(np.int32),
            "rank": docs["rank"].take(rows),
            "text_hash": docs["text_hash"].take(rows),
            "start": (words.starts[starts] - texts.bounds[rows]).astype(np.int32),
            "end": (words.ends[ends - 1] - texts.bounds[rows]).astype(np.int32),
            "anchor": np.full(len(rows), contexts is not None),
            "context": (np.zeros_like(digests) if contexts is None else contexts).view(
                np.int64
            ),
            "settled": np.full(len(rows), settled),
        }
    )


def _lines_and_anchors(
    docs: pa.RecordBatch, config: UnitConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the line and anchor units for the first pass of duplicate detection."""
    texts = Texts(docs["text"])
    words = texts.words(NOT_SPACE)
    hashes = _normalised_hashes(texts, words)
    hash_variants = hashes, mix(hashes)

    bounds = _line_bounds(texts, words, config)
    lines = np.flatnonzero(np.diff(bounds) >= config.min_words)
    if config.protected:
        is_protected = _protected_words(docs["text"], texts, words, config)
        lines = lines[~ragged.sequence_sums(is_protected, bounds)[lines]]
    units = (
        bounds[lines],
        bounds[lines + 1],
        *[hash_sequences(h, bounds)[lines] for h in hash_variants],
    )
    yield _unit_rows(docs, texts, words, units)
    if config.passage_words:
        digests, checksums = (
            hash_windows(h, config.stretch_words) for h in hash_variants
        )
        starts = _select_anchors(digests, words, config)
        units = (
            starts,
            starts + config.stretch_words,
            digests[starts],
            checksums[starts],
        )
        yield _unit_rows(
            docs, texts, words, units, _context_hashes(digests, starts, words, config)
        )


def _around_anchors(
    docs: pa.RecordBatch, config: UnitConfig
) -> Iterator[pa.RecordBatch]:
    """Yield every shingle that shares a passage window with one of the ``anchors`` (byte offsets).

    Shingles around a ``settled`` anchor are known duplicates, represented by their earlier copy
    in every comparison, so each consecutive run of them is merged into one unit.
    """
    texts = Texts(docs["text"])
    words = texts.words(NOT_SPACE)
    hashes = _normalised_hashes(texts, words)
    hash_variants = [
        hash_windows(h, config.stretch_words) for h in (hashes, mix(hashes))
    ]
    shingle_starts, bounds = ragged.window_starts(words.bounds, config.stretch_words)

    def is_near_anchor(column: pa.Array) -> np.ndarray:
        offsets = np.repeat(texts.bounds[:-1], pc.list_value_length(column).to_numpy())
        starts = np.sort(offsets + pc.list_flatten(column).to_numpy())
        anchors = np.searchsorted(words.starts, starts)
        radius = config.slack_words
        return anchors.searchsorted(shingle_starts - radius) < anchors.searchsorted(
            shingle_starts + radius + 1
        )

    def build_rows(
        first_starts: np.ndarray, last_starts: np.ndarray, settled: bool
    ) -> pa.RecordBatch:
        units = (
            first_starts,
            last_starts + config.stretch_words,
            *[h[first_starts] for h in hash_variants],
        )
        return _unit_rows(docs, texts, words, units, settled=settled)

    is_confirmed = is_near_anchor(docs["settled"])
    confirmed = shingle_starts[is_confirmed]
    candidates = shingle_starts[is_near_anchor(docs["anchors"]) & ~is_confirmed]
    is_run_start = ragged.change_mask(
        confirmed - np.arange(len(confirmed)), ragged.sequence_ids(bounds)[is_confirmed]
    )
    yield build_rows(
        confirmed[is_run_start], confirmed[np.roll(is_run_start, -1)], settled=True
    )
    yield build_rows(candidates, candidates, settled=False)


def _mark_repeats(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Flag units with an earlier (``repeat``) or later (``recurs``) copy within these batches.

    An anchor with the same context as the preceding copy is marked ``settled``.
    """
    keys = ["digest", "checksum", *_SORT_KEYS]
    units = pa.concat_batches(batches).sort_by([(key, "ascending") for key in keys])
    units = units.filter(ragged.change_mask(*[units[key].to_numpy() for key in keys]))
    is_repeat = ~ragged.change_mask(*[units[key].to_numpy() for key in keys[:2]])
    same_context = (
        is_repeat
        & np.array(units["anchor"])
        & ~ragged.change_mask(units["context"].to_numpy())
    )
    is_settled = np.array(units["settled"]) | same_context
    flags = {
        "settled": is_settled,
        "repeat": is_repeat | is_settled,
        "recurs": np.roll(is_repeat, -1),
    }
    return pa.record_batch(dict(zip(units.column_names, units.columns)) | flags)


def _find_repeats(
    docs: DataFrame,
    config: UnitConfig,
    extract_units: Callable[..., Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Return previously seen ``spans`` and duplicated ``anchors`` for each text that has either.

    Anchors whose context matches an earlier copy are listed separately, in ``settled``.

    Each task flags its local duplicates first, and only the earliest unit per digest is ranked
    globally. This limits skew: a line present in every document adds one row per task to its window
    partition instead of one per document.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            for rows in slices(batch["text"]):
                pending += extract_units(batch[rows], config)
                if sum(map(len, pending)) >= _UNITS_AT_ONCE:
                    yield _mark_repeats(pending)
                    pending = []
        if pending:
            yield _mark_repeats(pending)

    salt = F.when(F.col("repeat"), F.col("rank").bitwiseXOR(F.col("text_hash")))
    window = Window.partitionBy("digest", "checksum", salt).orderBy(*_SORT_KEYS)
    is_repeat = F.col("repeat") | (F.col("place") > 1)
    is_matched_anchor = F.col("anchor") & (
        is_repeat | F.col("recurs") | F.col("next").isNotNull()
    )
    same_context = (
        F.col("anchor") & (F.col("place") > 1) & (F.col("context") == F.col("earliest"))
    )
    is_settled = F.col("settled") | same_context
    spans = F.collect_set(F.when(is_repeat, F.array("start", "end")))
    window_exprs = {
        "place": F.rank(),
        "next": F.lead("start"),
        "earliest": F.first("context"),
    }
    return (
        docs.mapInArrow(process_partition, _UNITS_SCHEMA)
        .withColumns({name: expr.over(window) for name, expr in window_exprs.items()})
        .filter(is_repeat | is_matched_anchor)
        .groupBy(*_TEXT_KEYS)
        .agg(
            F.flatten(F.sort_array(spans)).alias("spans"),
            F.collect_set(
                F.when(is_matched_anchor & ~is_settled, F.col("start"))
            ).alias("anchors"),
            F.collect_set(F.when(is_matched_anchor & is_settled, F.col("start"))).alias(
                "settled"
            ),
        )
    )


def _repeated_spans(docs: DataFrame, config: UnitConfig) -> DataFrame:
    """Return ``rank, text_hash, spans``: the byte ranges of content seen earlier in the corpus."""
    if not config.passage_words:
        return _find_repeats(docs, config, _lines_and_anchors).select(
            *_TEXT_KEYS, "spans"
        )
    # A query's shuffle files are cleaned up only if its plan is also built inside this block.
    with shuffle_cleanup(docs.sparkSession):
        first_pass = materialize(_find_repeats(docs, config, _lines_and_anchors))
        anchors = first_pass.filter(F.size("anchors") + F.size("settled") > 0).drop(
            "spans"
        )
        second_pass = _find_repeats(
            join_lookup(docs, anchors, *_TEXT_KEYS, how="inner"),
            config,
            _around_anchors,
        )
        return materialize(
            first_pass.union(second_pass)
            .filter(F.size("spans") > 0)
            .groupBy(*_TEXT_KEYS)
            .agg(F.flatten(F.collect_list("spans")).alias("spans"))
        )


def _remove_spans(
    text: bytes, spans: np.ndarray
) -> tuple[bytes, list[tuple[int, int]]]:
    """Remove byte ranges and return the remaining text and the removed ranges in code points."""
    merged = []
    for start, end in sorted(spans.reshape(-1, 2).tolist()):
        if merged and not text[merged[-1][1] : start].strip():
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])

    segments = []
    gaps = []
    byte_offset = 0
    char_offset = 0
    for start, end in merged:
        at_line_start = start == 0 or text[start - 1] == ord("\n")
        end = (_REST_OF_LINE if at_line_start else _BLANKS).match(text, end).end()
        segments.append(text[byte_offset:start])
        gap_start = char_offset + len(segments[-1].decode())
        byte_offset = end
        char_offset = gap_start + len(text[start:end].decode())
        gaps.append((gap_start, char_offset))
    return b"".join([*segments, text[byte_offset:]]), gaps


def _remove_spans_batch(column: pa.Array, spans: pa.Array) -> pa.Array:
    texts = column.cast(pa.large_binary()).to_pylist()
    gaps = [[]] * len(column)
    for row in np.flatnonzero(spans.is_valid()):
        texts[row], gaps[row] = _remove_spans(texts[row], spans[row].values.to_numpy())
    return as_struct(
        text=pa.array(texts, pa.string()), gaps=pa.array(gaps, _SPANS_TYPE)
    )


def remove_repeats(
    docs: DataFrame,
    config: UnitConfig = UnitConfig(),
    rank: str = "doc_id",
    gaps: str = "removed",
) -> DataFrame:
    """Deduplicate ``text`` across the corpus, keeping the first occurrence of each unit.

    Occurrences are ordered by the integer column ``rank``, then by offset, so duplicates within a
    text are also removed. Matching ignores case, Unicode compatibility forms, and the type and
    amount of ASCII whitespace. Removing a span also removes trailing spaces and tabs, and removing
    a line also removes its line break. The column ``gaps`` lists the removed ranges as
    ``start, end`` in code points of the original text.

    No rows are dropped, and null or empty texts are unchanged, with no removed ranges. Null ranks
    sort last, and a hash of the text breaks ties. Rows with the same rank and text count as one and
    get the same result. Other columns pass through, but an existing ``gaps`` column is overwritten.
    """
    sort_exprs = F.coalesce(F.col(rank).cast("long"), F.lit(2**63 - 1)), F.xxhash64(
        "text"
    )
    repeats = _repeated_spans(
        docs.select(*sort_exprs, "text").toDF("rank", "text_hash", "text"), config
    )

    *join_keys, spans_col, result_col = (
        unused_name(docs, f"{gaps}_{n}") for n in (*repeats.columns, "result")
    )
    joined = join_lookup(
        docs.withColumns(dict(zip(join_keys, sort_exprs))),
        repeats.toDF(*join_keys, spans_col),
        *join_keys,
    )
    remove_spans_udf = sliced_arrow_udf(
        _remove_spans_batch, "text string, gaps array<struct<start: int, end: int>>"
    )
    return (
        joined.withColumn(result_col, remove_spans_udf("text", spans_col))
        .withColumns(
            {"text": F.col(result_col)["text"], gaps: F.col(result_col)["gaps"]}
        )
        .drop(*join_keys, spans_col, result_col)
    )
