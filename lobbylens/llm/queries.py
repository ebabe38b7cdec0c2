"""The corpus operators as functions of ``(spark, data_dir)``, with their production settings.

``data_dir`` contains the Parquet tables ``documents``, ``embeddings``, ``pages`` and
``conversations``. Vocabularies are read from the directory set in the ``TOKENIZER_DIR``
environment variable.
"""

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.llm import url_filter
from lobbylens.llm.embedding_dedup import near_duplicate_vectors
from lobbylens.llm.language_id import identify_languages, learn_languages
from lobbylens.llm.license_templates import TEMPLATES
from lobbylens.llm.licenses import scan_licenses
from lobbylens.llm.line_dedup import remove_repeats
from lobbylens.llm.minhash import MinHashConfig, near_duplicate_groups
from lobbylens.llm.packing import tokenize_into_pieces, pack
from lobbylens.llm.unigram import UnigramModel, encode_documents

PIECE_VOCABULARY = "piece_bpe_32k.model"
PACKING_VOCABULARY = "word_bpe_49k.json"

# Licence phrases whose exact match positions are reported.
BASE_WORDINGS = ("under the MIT License", "Apache License, Version 2", "CC BY-NC")

# Manually curated URL allow/block list, as (verdict, host, path).
URL_LIST = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def vocabulary_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError("set TOKENIZER_DIR to the folder with the tokenizers' files")
    return os.path.join(directory, filename)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's near-duplicate links and group within its label, at cosine 0.93."""
    return near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.93
    )


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages, keeping first occurrences, and report the removed spans."""
    cleaned = remove_repeats(read_corpus(spark, data_dir).select("doc_id", "text"))
    lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    return cleaned.withColumns(
        {
            "removed_chars": F.aggregate(
                lengths, F.lit(0), lambda total, length: total + length
            ),
            "longest_removed": F.coalesce(F.array_max(lengths), F.lit(0)),
        }
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and the match positions of ``BASE_WORDINGS``."""

    def join_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    template_ids = [
        i for i, (_, phrase) in enumerate(TEMPLATES) if phrase in BASE_WORDINGS
    ]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(template_ids)
    )
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        join_labels(base_matches).alias("base_labels"),
        join_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to its text."""
    model = UnigramModel.from_file(vocabulary_file(PIECE_VOCABULARY))
    return encode_documents(read_corpus(spark, data_dir), model)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by ``URL_LIST``, falling back to rules mined from the listed pages."""
    pages = read_corpus(spark, data_dir, "pages")
    entries = spark.createDataFrame(
        pa.table(list(zip(*URL_LIST)), ["verdict", "host", "path"])
    )
    rules = url_filter.mine_rules(url_filter.label_by_list(pages, entries))
    return url_filter.classify_urls(pages, entries, rules)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_corpus(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predicted = identify_languages(docs, learn_languages(docs.filter(~held_out)))
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = tokenize_into_pieces(
        read_corpus(spark, data_dir), vocabulary_file(PACKING_VOCABULARY)
    )
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a word-bigram Jaccard similarity of 0.8."""
    return near_duplicate_groups(
        read_corpus(spark, data_dir), MinHashConfig(shingle_words=2)
    )
