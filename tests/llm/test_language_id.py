"""Tests for language identification on held-out texts. The three toy languages are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lobbylens.llm import queries
from lobbylens.llm.language_id import drop_rejected, identify_languages, learn_languages
from tests.llm.support import collect_by_id, documents, random_text, select, table
from tests.support import assert_same, rows

ALPHABETS = {"aa": "aeioulmn", "bb": "aeioustr", "cc": "аеиоуклм"}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(1)
    skewed_langs = ["aa"] * 8 + ["bb", "cc"]
    labelled = [
        (lang, random_text(rng, 60, ALPHABETS[lang])) for lang in skewed_langs * 40
    ]
    labelled += [labelled[0]] * 200 + [
        (None, "no label"),
        ("dd", None),
        ("ee", "12 34"),
    ]
    return learn_languages(
        table(spark, labelled, LABELLED_SCHEMA, "rank", "length"), max_rows=400
    )


def test_identifies_held_out_texts_and_rejects_unknown_scripts(spark, identifier):
    assert identifier.languages == tuple(ALPHABETS)
    rng = random.Random(2)
    alphabets = [
        *ALPHABETS.items(),
        (None, "αβγδεζηθικλμ"),
        (None, "夜空星月山川海風"),
    ] * 30
    docs = [
        (n, random_text(rng, 25, alphabet).title())
        for n, (_, alphabet) in enumerate(alphabets)
    ]
    predictions = collect_by_id(identify_languages(documents(spark, docs), identifier))
    accepted = [
        predictions[n].lang_pred if predictions[n].accepted else None for n, _ in docs
    ]
    assert accepted == [lang for lang, _ in alphabets]


def test_edge_case_rows_and_column_name_collisions(spark, identifier):
    rng = random.Random(3)
    mixed_text = random_text(rng, 20_000, ALPHABETS["aa"]) + random_text(
        rng, 200_000, ALPHABETS["bb"]
    )
    short_text = random_text(rng, 20, ALPHABETS["cc"])
    records = [
        (1, None),
        (2, ""),
        (3, "12 + ½ = 🪁 —"),
        (4, mixed_text),
        *[(None, short_text)] * 2,
    ]
    docs = documents(spark, records, "found", "score", "lang_pred")
    expected = (
        [(n, "und", False) for n in (1, 2, 3)]
        + [(4, "bb", True)]
        + [(None, "cc", True)] * 2
    )
    assert_same(
        rows(identify_languages(docs, identifier), "doc_id", "lang_pred", "accepted"),
        expected,
    )
    assert_same(
        rows(drop_rejected(docs, identifier)),
        [(*doc, *["filler"] * 3) for doc in records[3:]],
    )


def test_empty_tables(spark, identifier):
    assert identify_languages(documents(spark, []), identifier).isEmpty()
    empty_model = learn_languages(table(spark, [], LABELLED_SCHEMA))
    assert rows(identify_languages(documents(spark, [(1, "a")]), empty_model)) == [
        (1, "und", 0, False)
    ]


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(select(sample_dir, "SELECT doc_id, lang FROM documents"))
    held_out = (
        queries.document_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert 0.28 < len(held_out) / len(labels) < 0.38
    assert (
        np.mean(
            [row.accepted and row.lang_pred == labels[row.doc_id] for row in held_out]
        )
        > 0.98
    )


def test_short_text_scores_are_calibrated(spark, sample_dir):
    docs = queries.read_corpus(spark, sample_dir)
    model = learn_languages(docs.filter("doc_id % 2 = 0"))
    starts = F.explode(F.sequence(F.lit(200), F.lit(400), F.lit(20))).alias("start")
    snippets = docs.filter("doc_id % 2 = 1 AND n_chars > 420").select(
        "lang", "text", starts
    )
    predictions = snippets.select(
        "lang", model.identify(F.expr("substr(text, start, 12)")).alias("found")
    )
    correct, scores = np.array(
        rows(predictions.selectExpr("lang = found.lang_pred", "found.score"))
    ).T
    assert scores.mean() == pytest.approx(correct.mean(), abs=0.05)
    assert correct[scores >= 0.7].mean() > 0.9 and correct[scores < 0.7].mean() < 0.75
