"""Compare licence scans with a brute-force search on synthetic, sometimes garbled, texts."""

import random
import re

import pytest

from lobbylens.llm import frames, queries, sql
from lobbylens.llm.license_templates import TEMPLATES
from lobbylens.llm.licenses import scan_licenses
from tests.llm.support import collect_by_id, documents, random_text, select
from tests.support import assert_same, rows


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_short_templates_match_brute_force_search(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    templates = [("triple", "a a a"), ("rhyme", "a b a b"), ("mixed", "b é 2 a")]
    fragments = ["a ", "A-", "a\n", "b_", "B, ", "é ", "2.", "É ", "a"]
    docs = [(n, "".join(rng.choices(fragments, k=3 * n))) for n in range(150)]
    results = collect_by_id(scan_licenses(documents(spark, docs), templates))
    for doc_id, text in docs:
        words = re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
        expected = [
            (start, label, 1.0)
            for start in range(len(words))
            for label, template in templates
            if words[start:][: len(template.split())] == template.encode().split()
        ]
        assert results[doc_id].n_words == len(words)
        assert [
            (m.first_word, m.label, m.score) for m in results[doc_id].matches
        ] == expected


def test_matches_notices_with_insertions_and_deletions(spark):
    notice = dict(TEMPLATES)["bsd"]
    edited = notice.replace("and use ", "and any use ").replace(
        "are permitted", "permitted"
    )
    shuffled = " ".join(sorted(notice.split(", ")))[::-1]
    docs = [
        (1, f"Née 🪁: {edited}. The end"),
        (2, notice[:70]),
        (3, shuffled),
        (4, "the MIT License"),
    ]
    results = collect_by_id(scan_licenses(documents(spark, docs)))
    [match] = results[1].matches
    assert match.label == "bsd" and 0.9 < match.score < 1 and match.first_word == 2
    assert docs[0][1].encode()[match.start_byte : match.end_byte].decode() == edited
    assert not any(results[doc_id].matches for doc_id in (2, 3, 4))


def test_edge_case_rows_and_column_name_collisions(spark):
    long_text = random_text(random.Random(2), 300_000, "xyz") + " CC BY-NC"
    docs = [
        (1, None),
        (2, ""),
        (3, "cc by"),
        (3, "nc cc by nc"),
        (4, long_text),
        (None, "cc-by-nc"),
    ]
    result_df = scan_licenses(
        documents(spark, [*docs, docs[-1]], "key", "matches", "gram")
    )
    expected = [
        (1, 0, None),
        (2, 0, None),
        (3, 2, None),
        (3, 4, 1),
        (4, 300_003, 300_000),
    ]
    first_match_df = result_df.selectExpr(
        "doc_id", "n_words", "get(matches, 0).first_word"
    )
    assert_same(rows(first_match_df), expected + [(None, 3, 0)] * 2)


def test_accepts_empty_table_and_rejects_short_template(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, []), [("short", "two words")])


def test_query_matches_sql_and_adds_labels(spark, sample_dir):
    actual = rows(queries.license_findings(spark, sample_dir))
    assert_same(
        [row[:6] for row in actual], select(sample_dir, sql.BASE_LICENSE_PLACES)
    )
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) <= {
            "",
            *labels.split(","),
        } and score == bool(labels)
    assert {"gpl-3", "all-rights-reserved"} <= {row[6] for row in actual}
