"""A linear softmax classifier over averaged hashed subword embeddings (Joulin et al., 2016).

Class 0 is the "unknown" class. It is trained on random buckets, since the subwords of an unseen
script hash to effectively random buckets.
"""

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lobbylens.llm import ragged
from lobbylens.llm.hashing import hash_spans
from lobbylens.llm.texts import Texts, byte_class

_LETTER_BYTES = byte_class(bytes.isalpha)
_GRAM_BYTES = (2, 3, 4)
# The golden-ratio multiplier of Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Bags of subwords as a ragged array: (bucket indexes, bag bounds).
Bags = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and SGD settings. Training runs ``steps`` batches of ``batch_size`` examples."""

    bucket_bits: int = 17
    dimensions: int = 16
    steps: int = 600
    batch_size: int = 32
    learning_rate: float = 1.0
    seed: int = 0


def _word_bags(
    column: pa.Array, bucket_bits: int
) -> tuple[Bags, np.ndarray, np.ndarray]:
    """Return a bag per distinct word, each word's vocabulary index, and each text's word bounds.

    Words are lower-cased and padded with spaces. The subwords are the byte 2-, 3- and 4-grams at
    each position, truncated at the end of the word; the last one is replaced by the whole word.
    """
    texts = Texts(column)
    spans = texts.words(_LETTER_BYTES)
    vocabulary, indexes = texts.vocabulary(spans)
    space, separator = (pa.scalar(text, vocabulary.type) for text in (" ", ""))
    words = Texts(
        pc.binary_join_element_wise(space, pc.utf8_lower(vocabulary), space, separator)
    )

    starts, bounds = ragged.window_starts(words.bounds, 2)
    remaining = np.repeat(words.bounds[1:], np.diff(bounds)) - starts
    padded = np.concatenate([words.data, np.zeros(4, np.uint8)])
    windows = np.ndarray(len(words.data), "<u4", padded, strides=1)[starts]
    windows &= np.array([(1 << 8 * n) - 1 for n in range(5)], np.uint32).take(
        remaining, mode="clip"
    )
    ngrams = np.column_stack(
        [windows & np.uint32((1 << 8 * n) - 1) for n in _GRAM_BYTES]
    )
    ngrams[bounds[1:] - 1, -1] = hash_spans(
        words.data, words.bounds[:-1], words.bounds[1:]
    )
    buckets = (ngrams.ravel() * _HASH_MULTIPLIER >> (32 - bucket_bits)).astype(np.intp)
    return (buckets, bounds * len(_GRAM_BYTES)), indexes, spans.bounds


def _select_bags(bags: Bags, indexes: np.ndarray) -> Bags:
    buckets, bounds = bags
    sizes = bounds[indexes + 1] - bounds[indexes]
    return buckets[ragged.concat_ranges(bounds[indexes], sizes)], ragged.bounds_of(
        sizes
    )


def _bag_sums(embeddings: np.ndarray, bags: Bags) -> np.ndarray:
    """Sum the embedding columns of each bag's buckets, returning one column per bag."""
    return np.stack(
        [ragged.sequence_sums(row.take(bags[0]), bags[1]) for row in embeddings]
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


@dataclass(frozen=True)
class SubwordModel:
    """``embeddings`` has one column per bucket; ``weights`` and ``bias`` have one row per class.

    Averaging discards the text length, which should affect confidence. The logits are therefore
    scaled by ``sharpness * min(subword_count / enough, 1) ** growth``.
    """

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    enough: int = 1

    def _logits(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits (one column per text) and each text's subword count."""
        bags, indexes, bounds = _word_bags(
            column, self.embeddings.shape[1].bit_length() - 1
        )
        counts = np.maximum(
            ragged.sequence_sums(np.diff(bags[1]).take(indexes), bounds), 1
        )
        averages = (
            _bag_sums(_bag_sums(self.embeddings, bags), (indexes, bounds)) / counts
        )
        return self.weights @ averages + self.bias, counts

    def _calibrated(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(
            logits * self.sharpness * np.minimum(counts / self.enough, 1) ** self.growth
        )

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """Return class probabilities, with one row per class and one column per text."""
        return self._calibrated(*self._logits(column))

    def calibrate(self, column: pa.Array, labels: np.ndarray) -> "SubwordModel":
        """Return a copy with the logit scaling that maximizes the likelihood of held-out examples.

        Labels are smoothed as in Platt scaling, to avoid overconfidence on small samples.
        """
        logits, counts = self._logits(column)
        targets = np.full(logits.shape, 1 / (len(labels) + 2) / len(logits))
        targets[labels, np.arange(len(labels))] = 1
        candidates = [
            replace(self, sharpness=scale, growth=exponent, enough=counts.max())
            for scale, exponent in product(
                np.geomspace(0.25, 16, 19), np.linspace(0, 1, 6)
            )
        ]

        def log_likelihood(model: SubwordModel) -> float:
            return (targets * np.log(model._calibrated(logits, counts) + 1e-300)).sum()

        return max(candidates, key=log_likelihood)


def train(
    column: pa.Array, labels: np.ndarray, num_classes: int, config: TrainingConfig
) -> SubwordModel:
    """Train on texts labelled 1 to ``num_classes - 1``, with linear learning-rate decay."""
    rng = np.random.default_rng(config.seed)
    num_buckets = 1 << config.bucket_bits
    word_bags, indexes, word_bounds = _word_bags(column, config.bucket_bits)
    embeddings = np.zeros((config.dimensions, num_buckets), np.float32)
    weights = rng.standard_normal((num_classes, config.dimensions)).astype(np.float32)
    bias = np.zeros((num_classes, 1), np.float32)

    sample_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(labels),
        (config.steps, config.batch_size),
        p=sample_weights / sample_weights.sum(),
    )
    num_unknown = max(1, config.batch_size // 8)
    for step, batch in enumerate(batches):
        words, bounds = _select_bags((indexes, word_bounds), batch)
        features, feature_bounds = _select_bags(word_bags, words)
        bounds = feature_bounds[bounds]
        targets = labels[batch]
        features[: bounds[num_unknown]] = rng.integers(
            num_buckets, size=bounds[num_unknown]
        )
        targets[:num_unknown] = 0

        sizes = np.diff(bounds)
        inverse_sizes = (1 / np.maximum(sizes, 1)).astype(np.float32)
        averages = _bag_sums(embeddings, (features, bounds)) * inverse_sizes
        errors = _softmax(weights @ averages + bias)
        errors[targets, np.arange(len(batch))] -= 1
        errors *= config.learning_rate * (1 - step / config.steps)
        for row, gradient in zip(embeddings, weights.T @ errors * inverse_sizes):
            np.subtract.at(row, features, np.repeat(gradient, sizes))
        weights -= errors @ averages.T / len(batch)
        bias -= errors.mean(axis=1, keepdims=True)
    return SubwordModel(embeddings, weights, bias)
