"""Pack tokenized documents into as few training sequences as possible.

Only the histogram of piece lengths is collected to the driver. The resulting plan gives the number
of sequences per packing pattern, and the n-th piece of a length is assigned to its n-th slot.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lobbylens.llm import ragged
from lobbylens.llm.cutting_stock import Pattern, plan_sequences
from lobbylens.llm.frames import broadcast_if_small, lot
from lobbylens.llm.texts import NOT_SPACE, Texts, sliced_arrow_udf
from lobbylens.operators.groups import unused_name
from lobbylens.sources.scratch import materialize

_ID_BYTES = 4
_PROBE_TEXT = b" It's  one\ttwo,\r\n3 4\x0b. .\x0cof the\n"
_WORDS_PER_BATCH = 128
_PIECES_PER_SALT_BUCKET = 50_000
_SLOT_COLUMNS = ["length", "first", "end", "times", "sequence_id", "offset"]


class _Encoder:
    """Encodes texts as little-endian uint32 token ids.

    If the tokenizer splits on whitespace and discards it, a text's ids are those of its words, so
    each word only needs tokenizing once. ``known`` caches about ``cache_size`` words.
    """

    def __init__(
        self, tokenizer: Tokenizer, known: dict[bytes, bytes], cache_size: int
    ) -> None:
        self._tokenizer = tokenizer
        self._known = known
        self._room = cache_size
        self._by_word = self._tokenize(_PROBE_TEXT) == b"".join(
            self._tokenize_words(_PROBE_TEXT.split())
        )

    def _tokenize(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(text.decode(), add_special_tokens=False)
        return np.array(encoding.ids, "<u4").tobytes()

    def _tokenize_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Tokenize words in batches to reduce call overhead, then split the ids by token offset."""
        for batch_start in range(0, len(words), _WORDS_PER_BATCH):
            batch = [
                f" {word.decode()}"
                for word in words[batch_start : batch_start + _WORDS_PER_BATCH]
            ]
            encoding = self._tokenizer.encode("".join(batch), add_special_tokens=False)
            starts = [start for start, _ in encoding.offsets]
            bounds = (
                np.searchsorted(starts, ragged.bounds_of(list(map(len, batch))))
                * _ID_BYTES
            )
            ids = np.array(encoding.ids, "<u4").tobytes()
            yield from [ids[start:end] for start, end in pairwise(bounds.tolist())]

    def __call__(self, column: pa.Array) -> list[bytes]:
        texts = Texts(column)
        if not self._by_word:
            return [self._tokenize(text) for text in texts.cut(texts.bounds)]
        # Evict the newest cache entries first, as they are mostly rare words.
        while len(self._known) > self._room:
            self._known.popitem()
        spans = texts.words(NOT_SPACE)
        vocabulary, indexes = texts.vocabulary(spans)
        words = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        encoded_words = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(encoded_words) if ids is None]
        for index, ids in zip(
            cache_misses, self._tokenize_words(words[cache_misses].tolist())
        ):
            encoded_words[index] = self._known[words[index]] = ids
        ids = Texts(pa.array(encoded_words, pa.binary()).take(indexes))
        return ids.cut(ids.bounds[spans.bounds])


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_id: int = 0,
    cached_words: int = 1_000_000,
) -> DataFrame:
    """Tokenize a ``doc_id, text`` table into ``doc_id, piece, start, length, ids`` rows.

    Each document is encoded as its token ids followed by ``eos_id``. Only documents longer than
    ``capacity`` are split, into full pieces and a remainder. ``ids`` holds little-endian uint32
    values, and ``start`` is the piece's token offset in the document. ``tokenizer_file`` is a
    ``tokenizers`` JSON file. Each Python worker caches the ids of ``cached_words`` words, at about
    200 bytes each; a smaller cache trades speed for memory without affecting the results.

    A null or empty text yields one piece containing only ``eos_id``. Rows with null or duplicate
    ids are processed like any other. Other columns are ignored.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Workers reuse broadcast values across tasks, so the word cache persists too.
    encoder_state = docs.sparkSession.sparkContext.broadcast((tokenizer, {}))
    eos = eos_id.to_bytes(_ID_BYTES, "little")
    max_bytes = capacity * _ID_BYTES

    def encode_pieces(column: pa.Array) -> pa.Array:
        encoded = (
            ids + eos for ids in _Encoder(*encoder_state.value, cached_words)(column)
        )
        pieces = [
            [ids[i : i + max_bytes] for i in range(0, len(ids), max_bytes)]
            for ids in encoded
        ]
        return pa.array(pieces, pa.list_(pa.binary()))

    tokenized = docs.select(
        "doc_id",
        sliced_arrow_udf(encode_pieces, "array<binary>")("text").alias("pieces"),
    )
    return tokenized.select(
        "doc_id", F.posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / _ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def _slots(spark: SparkSession, plan: Counter[Pattern]) -> DataFrame:
    """Return one row per pattern and length, covering that length's pieces ``[first, end)``.

    They fill sequences starting at ``sequence_id``, ``times`` pieces each, beginning at ``offset``.
    """
    slots, assigned, sequence_id = [], Counter(), 0
    for pattern, num_sequences in sorted(plan.items()):
        offset = 0
        for length, per_sequence in sorted(Counter(pattern).items(), reverse=True):
            first = assigned[length]
            assigned[length] += per_sequence * num_sequences
            slots.append(
                (length, first, assigned[length], per_sequence, sequence_id, offset)
            )
            offset += per_sequence * length
        sequence_id += num_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return broadcast_if_small(
        spark.createDataFrame(pa.table(list(columns), _SLOT_COLUMNS)), len(slots)
    )


def _number_pieces(pieces: DataFrame, demand: np.ndarray, index_col: str) -> DataFrame:
    """Number the pieces of each length from 0, salting the length to spread it across tasks."""
    salt_col = unused_name(pieces, "lane")
    offset_col = unused_name(pieces, "before")
    num_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_size = np.clip(
        demand.sum() // (8 * num_partitions), 1, _PIECES_PER_SALT_BUCKET
    )
    num_buckets = F.get(F.lit(demand // bucket_size + 1), F.col("length").cast("int"))
    salted = pieces.withColumn(salt_col, lot(num_buckets, "doc_id", "piece"))

    offset = F.sum("count").over(
        Window.partitionBy("length").orderBy(salt_col)
    ) - F.col("count")
    offsets = (
        salted.groupBy("length", salt_col)
        .count()
        .select("length", salt_col, offset.alias(offset_col))
    )
    rank = F.row_number().over(
        Window.partitionBy("length", salt_col).orderBy("doc_id", "piece")
    )
    numbered = salted.join(offsets, ["length", salt_col]).withColumn(
        index_col, F.col(offset_col) + rank - 1
    )
    return numbered.select(*pieces.columns, index_col)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table with ``doc_id, piece, length``.

    A sequence's pieces are contiguous from offset 0 and total at most ``capacity`` tokens. Every
    row gets its own position, including duplicates, and empty input yields no sequences. Raises
    ``ValueError`` if a length is null, below 1 or above the capacity. Existing ``sequence_id`` and
    ``offset`` columns are replaced; all others are passed through.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    demand = np.zeros(capacity + 1, np.int64)
    for size, count in pieces.groupBy(length).count().collect():
        demand[size] = count
    if demand[0]:
        raise ValueError(f"{demand[0]} pieces have no length from 1 to {capacity}")

    index_col = unused_name(pieces, "number")
    slot_col = unused_name(pieces, "slot")
    slots = _slots(pieces.sparkSession, plan_sequences(demand)).select(
        F.struct("*").alias(slot_col)
    )
    length, first, end, per_sequence, sequence_id, offset = (
        F.col(slot_col)[field] for field in _SLOT_COLUMNS
    )
    in_slot = (
        (F.col("length") == length)
        & (F.col(index_col) >= first)
        & (F.col(index_col) < end)
    )
    index_in_slot = F.col(index_col) - first
    return (
        _number_pieces(pieces, demand, index_col)
        .join(slots, in_slot)
        .select(
            *pieces.columns,
            (sequence_id + F.floor(index_in_slot / per_sequence)).alias("sequence_id"),
            (offset + index_in_slot % per_sequence * length).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``sequence_id, ids, pieces``: each sequence's concatenated ids and piece metadata."""
    piece = F.struct("offset", "doc_id", "piece", "length", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    return grouped.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.transform("pieces", lambda entry: entry.dropFields("ids")).alias("pieces"),
    )
