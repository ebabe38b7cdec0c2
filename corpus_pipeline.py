"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lobbylens.llm.language_id import drop_rejected, learn_languages
from lobbylens.llm.license_templates import TEMPLATES
from lobbylens.llm.line_dedup import UnitConfig, remove_repeats
from lobbylens.llm.minhash import MinHashConfig, drop_near_duplicates
from lobbylens.llm.packing import tokenize_into_pieces, pack
from lobbylens.llm.queries import PACKING_VOCABULARY, read_corpus, vocabulary_file
from lobbylens.operators.groups import unused_name
from lobbylens.sources.scratch import scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the ``lang`` column and drop the documents it rejects.

    Documents whose text is null or has no letters are dropped. If no row has a language label,
    the result is empty.
    """
    return drop_rejected(docs, learn_languages(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates with MinHash, keeping one row with the smallest id per cluster.

    Uses five-word shingles and a similarity threshold of 0.8.
    """
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, threshold=0.8))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and passages, keeping the first occurrence, and drop emptied documents.

    Lines matching a known license template are preserved, since a notice applies to every
    document that carries it. ``n_chars`` is recomputed from the cleaned text.
    """
    gaps_col = unused_name(docs, "gaps")
    unit_config = UnitConfig(
        protected=tuple(license_text for _, license_text in TEMPLATES)
    )
    cleaned = remove_repeats(docs, unit_config, gaps=gaps_col)
    is_emptied = (F.size(gaps_col) > 0) & ~F.col("text").rlike(r"\S")
    return (
        cleaned.filter(~is_emptied)
        .withColumn("n_chars", F.length("text").cast("long"))
        .drop(gaps_col)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 2,048-token sequences.

    Returns each document's pieces with their token ids and sequence positions. Every row is
    packed; a null or empty text yields only the end token.
    """
    # Earlier stages have grown the executor heaps, leaving less memory for Python workers.
    return pack(
        tokenize_into_pieces(
            docs, vocabulary_file(PACKING_VOCABULARY), cached_words=300_000
        )
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each output as Parquet to shared scratch storage."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        output_path = scratch_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
