"""License text detection using n-gram matching and diagonal voting.

Each document's word trigrams are hashed and joined with the template trigrams. A hit at word i of
the document and word j of a template votes for the *diagonal* i - j, the offset at which that
template would start. An inserted or deleted word shifts later votes to an adjacent diagonal, so
neighbouring diagonals are merged. Candidates with enough votes are then verified by word-level
alignment.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lobbylens.llm import ragged
from lobbylens.llm.frames import broadcast_if_small
from lobbylens.llm.hashing import hash_windows
from lobbylens.llm.license_templates import TEMPLATES
from lobbylens.llm.texts import Spans, Texts, as_struct, sliced_arrow_udf, byte_class
from lobbylens.operators.groups import join_lookup
from lobbylens.sources.scratch import materialize

_WORD_BYTES = byte_class(bytes.isalnum)
_MATCHES_SCHEMA = """array<struct<first_word: long, end_word: long, start_byte: long, end_byte: long,
    template: int, label: string, score: double>>"""


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a text against a template.

    The score is the number of matching words divided by the length of the template or the matched
    span, whichever is longer. It must be at least ``min_score``. Templates shorter than
    ``fuzzy_words`` words must match exactly, since a single word can change the license.
    Diagonals up to ``drift`` apart are merged.
    """

    gram_words: int = 3
    min_score: float = 0.8
    fuzzy_words: int = 10
    drift: int = 4

    def least_score(self, template_words: int) -> float:
        return self.min_score if template_words >= self.fuzzy_words else 1.0

    def least_votes(self, template_words: int) -> int:
        """Return the vote threshold, assuming each mismatch breaks as many n-grams as possible."""
        max_mismatches = math.floor(
            template_words * (1 / self.least_score(template_words) - 1)
        )
        return max(
            1, template_words - self.gram_words + 1 - max_mismatches * self.gram_words
        )


def _ngram_hashes(column: pa.Array, width: int) -> pa.ListArray:
    """Hash every n-gram of ``width`` words in each text."""
    texts = Texts(column)
    words = texts.words(_WORD_BYTES)
    starts, bounds = ragged.window_starts(words.bounds, width)
    return ragged.as_lists(
        hash_windows(texts.lower_case_hashes(words), width)[starts], bounds
    )


def _extract_words(texts: Texts, words: Spans, first: int, end: int) -> list[bytes]:
    spans = zip(words.starts[first:end], words.ends[first:end])
    return [texts.data[start:stop].tobytes().lower() for start, stop in spans]


def _build_template_index(
    spark: SparkSession, template_texts: pa.Array, config: MatchConfig
) -> DataFrame:
    """Build an inverted index of template n-grams.

    Returns ``gram, template, template_pos``, plus each template's n-gram count (``grams``) and
    vote threshold (``least_votes``).
    """
    ngrams = _ngram_hashes(template_texts, config.gram_words)
    bounds = ngrams.offsets.to_numpy()
    counts = np.diff(bounds)
    template_ids = ragged.sequence_ids(bounds)
    if not counts.all():
        raise ValueError(f"a template needs at least {config.gram_words} words")
    min_votes = np.array(
        [config.least_votes(count + config.gram_words - 1) for count in counts], int
    )
    index = {
        "gram": ngrams.values,
        "template": template_ids,
        "template_pos": ragged.positions_in_sequence(bounds),
        "grams": counts[template_ids],
        "least_votes": min_votes[template_ids],
    }
    return broadcast_if_small(spark.createDataFrame(pa.table(index)), len(template_ids))


def _find_candidates(
    docs: DataFrame, index: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return ``key, template, low, high`` for each diagonal band that meets the vote threshold."""
    ngram_udf = sliced_arrow_udf(
        lambda column: _ngram_hashes(column, config.gram_words), "array<long>"
    )
    diagonals = (
        docs.select("key", ngram_udf("text").alias("hashes"))
        .select("key", F.posexplode("hashes").alias("pos", "gram"))
        .join(index, "gram")
        .withColumn("diagonal", F.col("pos") - F.col("template_pos"))
        .groupBy("key", "template", "grams", "least_votes", "diagonal")
        .agg(F.count_distinct("template_pos").alias("votes"))
    )
    # A diagonal that matches every n-gram is a separate match, however close its neighbours are.
    is_full_match = F.col("votes") == F.col("grams")
    window = Window.partitionBy("key", "template").orderBy(is_full_match, "diagonal")
    extends_band = ~is_full_match & (
        F.col("diagonal") - F.lag("diagonal").over(window) <= config.drift
    )
    return (
        diagonals.withColumn("opens", ~F.coalesce(extends_band, F.lit(False)))
        .withColumn("band", F.count_if("opens").over(window))
        .groupBy("key", "template", "least_votes", "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("diagonal").alias("low"),
            F.max("diagonal").alias("high"),
        )
        .where(F.col("votes") >= F.col("least_votes"))
        .select("key", "template", "low", "high")
    )


def _align(span: list[bytes], template_tokens: list[bytes]) -> tuple[float, int, int]:
    """Return ``(score, start, end)`` for the slice of ``span`` that best matches the template."""
    blocks = SequenceMatcher(
        None, span, template_tokens, autojunk=False
    ).get_matching_blocks()[:-1]
    best = 0.0, 0, 0
    for i, first in enumerate(blocks):
        n_matched = 0
        for last in blocks[i:]:
            n_matched = n_matched + last.size
            end = last.a + last.size
            best = max(
                best,
                (n_matched / max(len(template_tokens), end - first.a), first.a, end),
            )
    return best


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Scan a ``doc_id, text`` table for licenses and return ``doc_id, n_words, matches`` per row.

    ``templates`` holds ``(label, text)`` pairs. Each match has zero-based word and UTF-8 byte
    ranges, the template's index and label, and a score that is 1 for an exact word match.
    Words are split on ASCII punctuation, whitespace and control characters, with A-Z lowercased.

    A null or empty text has no words and no matches. Every row gets its own result, even with a
    null or duplicate id. Other columns are ignored, and an empty table gives an empty result.
    """
    column = pa.array([text for _, text in templates], pa.string())
    spans = Texts(column).words(_WORD_BYTES)
    template_tokens = [
        _extract_words(Texts(column), spans, *spans.bounds[i : i + 2])
        for i in range(len(column))
    ]
    matches_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))

    def verify_row(
        texts: Texts, words: Spans, row: int, candidates: list[dict]
    ) -> list[tuple]:
        doc_start, doc_end = words.bounds[row : row + 2]
        matches = set()
        for template_id, low, high in (candidate.values() for candidate in candidates):
            tokens = template_tokens[template_id]
            start = doc_start + max(low, 0)
            span = _extract_words(
                texts, words, start, min(doc_start + high + len(tokens), doc_end)
            )
            score, first, end = _align(span, tokens)
            if score >= config.least_score(len(tokens)):
                word_range = np.array([first, end]) + start
                byte_range = np.array(
                    [words.starts[word_range[0]], words.ends[word_range[1] - 1]]
                )
                offsets = *(word_range - doc_start), *(byte_range - texts.bounds[row])
                matches.add((*offsets, template_id, templates[template_id][0], score))
        return sorted(matches)

    def verify_batch(text_column: pa.Array, candidates: pa.Array) -> pa.Array:
        texts = Texts(text_column)
        words = texts.words(_WORD_BYTES)
        bands_by_row = enumerate(candidates.to_pylist())
        matches = [
            verify_row(texts, words, row, row_bands) if row_bands else []
            for row, row_bands in bands_by_row
        ]
        return as_struct(
            n_words=np.diff(words.bounds), matches=pa.array(matches, matches_type)
        )

    keyed_docs = docs.select(
        "doc_id", "text", F.xxhash64("doc_id", "text").alias("key")
    )
    bands = materialize(
        _find_candidates(
            keyed_docs, _build_template_index(docs.sparkSession, column, config), config
        )
    )
    bands_by_key = bands.groupBy("key").agg(
        F.collect_list(F.struct("template", "low", "high")).alias("bands")
    )
    result = sliced_arrow_udf(verify_batch, f"n_words long, matches {_MATCHES_SCHEMA}")(
        "text", "bands"
    )
    return (
        join_lookup(keyed_docs, broadcast_if_small(bands_by_key, bands.count()), "key")
        .select("doc_id", result.alias("result"))
        .select("doc_id", "result.*")
    )
