"""Language identification with calibrated rejection.

The model is trained on a bounded sample of labelled rows and applied to each document's full text.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbylens.llm.frames import lot
from lobbylens.llm.subword_model import SubwordModel, TrainingConfig, train
from lobbylens.llm.texts import as_struct, sliced_arrow_udf
from lobbylens.operators.groups import top_n_per_group, unused_name

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_LETTER = r"\p{L}"
# Excerpt lengths in code points. Each sampled text yields two excerpts of each length.
_EXCERPT_LENGTHS = (16, 32, 64, 128, 256, 512)
_CALIBRATE_EVERY = 5
_HASH_RANGE = 1 << 40


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained ``model`` and the ``languages`` that map to its classes, starting at class 1."""

    languages: tuple[str, ...]
    model: SubwordModel | None

    def _identify(self, column: pa.Array) -> pa.Array:
        class_ids = np.zeros(len(column), int)
        scores = np.zeros(len(column))
        if self.model:
            valid_rows = np.flatnonzero(
                pc.match_substring_regex(column, _LETTER).fill_null(False)
            )
            probs = self.model.probabilities(column)[1:, valid_rows]
            class_ids[valid_rows], scores[valid_rows] = probs.argmax(
                axis=0
            ) + 1, probs.max(axis=0)
        return as_struct(
            lang_pred=pa.array([UNDETERMINED, *self.languages]).take(class_ids),
            score=scores,
        )

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted language (``lang_pred``) and probability (``score``)."""
        return sliced_arrow_udf(self._identify, "lang_pred string, score double")(text)


def _sample_per_language(
    labelled: DataFrame, counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language, with a hash-ordered ``rank``."""
    cutoffs = [
        (lang, math.ceil(_HASH_RANGE * min(1, 4 * sample_size / n)))
        for lang, n in counts.items()
    ]
    cutoff = F.create_map(*[F.lit(item) for entry in cutoffs for item in entry])[
        F.col("lang")
    ]
    sampled = labelled.filter(lot(F.lit(_HASH_RANGE), "text") < cutoff).filter(
        F.col("text").rlike(_LETTER)
    )
    return top_n_per_group(
        sampled.distinct(), ["lang"], [F.xxhash64("text")], sample_size
    )


def _extract_excerpts(sample: DataFrame) -> pa.Table:
    """Collect ``lang, rank, text`` excerpts taken at pseudorandom offsets in the sampled texts.

    Short excerpts are the most informative for training.
    """
    lengths = F.array(*map(F.lit, _EXCERPT_LENGTHS * 2))
    exploded = sample.select("*", F.posexplode(lengths).alias("cut", "length"))
    num_offsets = F.greatest(F.length("text") - F.col("length"), F.lit(0)) + 1
    excerpt = F.substring(
        "text", (lot(num_offsets, "rank", "cut") + 1).cast("int"), F.col("length")
    )
    excerpts = exploded.select("lang", "rank", "cut", excerpt.alias("text")).toArrow()
    return excerpts.sort_by([(name, "ascending") for name in ("lang", "rank", "cut")])


def learn_languages(
    docs: DataFrame, max_rows: int = 4000, config: TrainingConfig = TrainingConfig()
) -> LanguageIdentifier:
    """Train on the ``text`` and ``lang`` of up to ``max_rows`` rows, split evenly by language.

    Each sampled row yields about 2,000 code points of excerpts, which bounds the data collected to
    the driver. Every fifth row is held out to calibrate the scores; with too few rows, calibration
    is skipped. Rows with a null value or no letters are excluded, and duplicates count once. If no
    rows remain, the returned identifier has no languages.
    """
    labelled = docs.select("lang", "text").filter(F.col("lang").isNotNull())
    counts = dict(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > min(MAX_LANGUAGES, max_rows):
        raise ValueError(
            f"lang has more than {min(MAX_LANGUAGES, max_rows)} different values"
        )
    excerpts = (
        _extract_excerpts(
            _sample_per_language(labelled, counts, max_rows // len(counts))
        )
        if counts
        else None
    )
    if not excerpts:
        return LanguageIdentifier((), None)

    languages, language_indices = np.unique(excerpts["lang"], return_inverse=True)
    texts = excerpts["text"].combine_chunks()
    classes = language_indices + 1
    held_out = excerpts["rank"].to_numpy() % _CALIBRATE_EVERY == 0
    model = train(
        texts.filter(~held_out), classes[~held_out], len(languages) + 1, config
    )
    if held_out.any():
        model = model.calibrate(texts.filter(held_out), classes[held_out])
    return LanguageIdentifier(tuple(languages), model)


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.7
) -> DataFrame:
    """Return ``doc_id, lang_pred, score, accepted`` for each row of a ``doc_id, text`` table.

    ``score`` is the calibrated probability that ``lang_pred`` is correct; texts scoring below
    ``min_score`` are rejected. Texts that are null or have no letters get ``und`` with score 0, as
    do all texts if the identifier has no languages. Ties are broken by language name. Rows are
    scored independently, regardless of id. Other columns are ignored, and empty input gives empty
    output.
    """
    predictions = docs.select("doc_id", identifier.identify("text").alias("found"))
    return predictions.select(
        "doc_id", "found.*", (F.col("found.score") >= min_score).alias("accepted")
    )


def drop_rejected(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.7
) -> DataFrame:
    """Filter to the rows that :func:`identify_languages` accepts, keeping all input columns."""
    prediction_col = unused_name(docs, "found")
    scored_docs = docs.withColumn(prediction_col, identifier.identify("text"))
    return scored_docs.filter(F.col(prediction_col)["score"] >= min_score).drop(
        prediction_col
    )
