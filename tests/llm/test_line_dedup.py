"""Compare line and passage deduplication with a rank-ordered scan on synthetic texts."""

import random

import pytest

from lobbylens.llm import line_dedup, queries
from lobbylens.llm.line_dedup import UnitConfig, remove_repeats
from tests.llm.support import collect_by_id, documents, random_text, select, table
from tests.support import assert_same, rows


def remove_spans(text: str, spans) -> str:
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def test_line_dedup_matches_sequential_scan(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_UNITS_AT_ONCE", 10)
    rng = random.Random(1)
    line_pool = [random_text(rng, rng.randint(1, 9), "abcéñ夜🪁") for _ in range(60)]
    transforms = [
        str,
        str.upper,
        lambda line: line.replace(" ", " \t"),
        lambda line: line.replace("é", "e\u0301"),
    ]
    docs = [
        (
            n,
            "".join(
                rng.choice(transforms)(line) + "\n"
                for line in rng.choices(line_pool, k=n % 7)
            ),
        )
        for n in range(80)
    ]
    results = collect_by_id(
        remove_repeats(documents(spark, docs[::-1]), UnitConfig(passage_words=None))
    )

    seen = set()
    for doc_id, text in docs:
        expected = ""
        for line in text.splitlines(keepends=True):
            tokens = tuple(line.lower().replace("e\u0301", "é").split())
            expected += line if len(tokens) < 5 or tokens not in seen else ""
            seen.add(tokens)
        assert (
            results[doc_id].text
            == expected
            == remove_spans(text, results[doc_id].removed)
        )


def test_removes_duplicate_passages_within_and_across_lines(spark):
    rng = random.Random(2)
    passages = [random_text(rng, length) for length in [50] * 10 + [51, 70, 200]]
    docs, contexts = [], {}
    for n in range(4 * len(passages)):
        prefix = random_text(rng, 20 + n, "ABCDEFGH")
        suffix = random_text(rng, 30, "ABCDEFGH")
        passage = passages[n % len(passages)].replace(" ", "\n", n // len(passages) * 9)
        docs.append((n, f"{prefix} {passage} {suffix}"))
        contexts[n] = prefix, suffix
    results = collect_by_id(remove_repeats(documents(spark, docs)))

    for n, text in docs:
        prefix, suffix = contexts[n]
        assert results[n].text == remove_spans(text, results[n].removed)
        assert results[n].text.startswith(prefix) and results[n].text.endswith(suffix)
        n_removed = len(text.split()) - len(results[n].text.split())
        length = len(passages[n % len(passages)].split())
        assert (
            n_removed == 0 if n < len(passages) else n_removed >= max(32, length - 36)
        )


def test_paragraph_dedup_with_custom_rank_column(spark):
    docs = [
        (1, 9, "a b\nc d\n\nmore\n"),
        (2, 3, "top\n \nA b c\nd"),
        (3, None, "a b\n\nc d"),
    ]
    ranked_df = table(spark, docs, "doc_id long, age int, text string")
    result_df = remove_repeats(
        ranked_df, UnitConfig(min_words=2, paragraphs=True), rank="age"
    )
    assert rows(result_df, "doc_id", "text") == [
        (1, "more\n"),
        (2, docs[1][2]),
        (3, docs[2][2]),
    ]


def test_edge_case_rows_and_column_name_collisions(spark):
    line = "a line of five words"
    other_line = "one more line to share"
    long_text = random_text(random.Random(3), 300_000)
    docs = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, line),
        (4, line),
        (None, line),
        (None, None),
    ]
    docs += [
        (5, long_text),
        (6, long_text),
        (7, f"x\n{other_line}"),
        (7, f"x\n{other_line.upper()}"),
    ]
    extra_columns = ["rank", "digest", "spans", "removed_rank", "removed"]
    result_df = remove_repeats(documents(spark, docs, *extra_columns))
    assert result_df.columns == ["doc_id", "text", *extra_columns]
    expected = [
        *docs[:5],
        (None, ""),
        (None, None),
        (5, long_text),
        (6, ""),
        (7, f"x\n{other_line}"),
        (7, "x\n"),
    ]
    lowercased_df = result_df.selectExpr("doc_id", "lower(text)", "removed_rank")
    assert_same(rows(lowercased_df), [(*doc, "filler") for doc in expected])


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_query_trims_every_document_with_a_duplicate_passage(spark, sample_dir):
    results = collect_by_id(queries.repeated_text(spark, sample_dir))
    seen = set()
    n_affected = 0
    for doc_id, text in select(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1"
    ):
        tokens = text.lower().split()
        passage_hashes = {
            hash(tuple(tokens[n : n + 50])) for n in range(len(tokens) - 49)
        }
        assert results[doc_id].text == remove_spans(text, results[doc_id].removed)
        assert results[doc_id].removed_chars == len(text) - len(results[doc_id].text)
        if passage_hashes & seen:
            n_affected += 1
            assert results[doc_id].removed
        seen |= passage_hashes
    assert n_affected > 50


def test_removes_duplicate_passages_at_exact_boundaries(spark):
    rng = random.Random(4)
    source = random_text(rng, 1500).split()
    docs, expected, seen = [], [], set()
    for n in range(60):
        start, length = rng.randrange(1300), rng.choice([50, 51, 68, 200])
        context = [
            random_text(rng, size, "0123456789").split()
            for size in (n % 3 * 9, n % 4 * 9)
        ]
        # Each pair of documents shares an excerpt; excerpts of different pairs share no words.
        if n % 2 == 0:
            excerpt = [f"{word}é{n}" for word in source[start : start + length]]
        tokens = context[0] + excerpt + context[1]
        passages = [tuple(tokens[i : i + 50]) for i in range(len(tokens) - 49)]
        removed = {
            i + k
            for i, passage in enumerate(passages)
            if passage in seen
            for k in range(50)
        }
        seen.update(passages)
        docs.append((n, " ".join(tokens)))
        expected.append([word for i, word in enumerate(tokens) if i not in removed])
    results = collect_by_id(remove_repeats(documents(spark, docs)))
    actual = [results[n].text.split() for n, _ in docs]
    assert sum(map(len, actual)) == sum(map(len, expected))
    assert actual == expected


@pytest.mark.parametrize("tasks", [1, 8])
def test_long_duplicate_emits_bounded_comparison_rows(spark, monkeypatch, tasks):
    emitted_rows = spark.sparkContext.accumulator(0)
    original_fn = line_dedup._around_anchors

    def counting_wrapper(docs, config):
        for batch in original_fn(docs, config):
            emitted_rows.add(len(batch))
            yield batch

    monkeypatch.setattr(line_dedup, "_around_anchors", counting_wrapper)
    passage = random_text(random.Random(5), 2000)
    docs = [(n, f"start{n} {passage} end{n}") for n in range(8)]
    result_df = remove_repeats(documents(spark, docs).repartition(tasks))
    expected = [docs[0], *[(n, f"start{n} end{n}") for n in range(1, 8)]]
    assert rows(result_df, "doc_id", "text") == expected
    assert 0 < emitted_rows.value < 2500


@pytest.mark.parametrize("period", [1, 2, 7, 40])
def test_periodic_text_keeps_only_first_period(spark, period):
    words = [f"word{n}" for n in range(period)]
    text = " ".join((words * 100)[: period + 51])
    assert (
        collect_by_id(remove_repeats(documents(spark, [(1, text)])))[1].text.split()
        == words
    )
