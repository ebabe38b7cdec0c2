"""Per-stage and end-to-end tests of the corpus pipeline on synthetic texts."""

import random

import corpus_pipeline
from tests.llm.support import random_text, table
from tests.llm.test_packing import count_valid_sequences
from tests.support import rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_handle_injected_cases_and_preserve_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    alphabets = {"aa": "aeioulmn", "bb": "aeioustr"}

    def generate_text(n_words: int) -> str:
        return random_text(rng, n_words, alphabets["aa"])

    clean = [
        (n, random_text(rng, 150, alphabets[lang]), lang)
        for n, lang in enumerate([*alphabets] * 15)
    ]
    passage = " ".join(clean[4][1].split()[20:100])
    rejected = [
        (40, None, "aa"),
        (41, "", "bb"),
        (42, "1 2 3", None),
        (43, random_text(rng, 50, "αβγδεζηθ"), None),
    ]
    duplicates = [
        (50, clean[0][1].upper(), "aa"),
        (51, clean[2][1] + " one", "aa"),
        clean[1],
    ]
    overlapping = [
        (60, f"{generate_text(90)} {passage} {generate_text(90)}", "aa"),
        (61, f"{clean[6][1]}\n{clean[8][1]}", "aa"),
    ]
    edge_cases = [(None, generate_text(80), "aa"), (70, generate_text(100_000), None)]
    records = [
        (*doc, None, None)
        for doc in clean + rejected + duplicates + overlapping + edge_cases
    ]
    docs_df = table(
        spark,
        records,
        DOCUMENTS_SCHEMA,
        "found",
        "kept",
        "gaps",
        "removed",
        "length",
        "offset",
    )

    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1] if results else docs_df, "").write.parquet(
            str(tmp_path / name)
        )
        results.append(spark.read.parquet(str(tmp_path / name)))
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])

    expected_ids = [None, *range(30), 60, 70]
    ids_by_stage = [[doc_id for (doc_id,) in rows(df, "doc_id")] for df in results]
    assert ids_by_stage[0] == [None, 0, 1, *range(1, 30), 50, 51, 60, 61, 70]
    assert ids_by_stage[1] == [None, *range(30), 60, 61, 70]
    assert ids_by_stage[2] == expected_ids and set(ids_by_stage[3]) == set(expected_ids)
    texts = dict(rows(results[2], "doc_id", "text"))
    assert all(texts[doc_id] == text for doc_id, text, _ in clean + edge_cases)
    assert (
        passage not in texts[60]
        and results[2].filter("n_chars != length(text)").isEmpty()
    )
    assert count_valid_sequences(results[3], 2048) > 1


def test_run_on_an_empty_table(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns[-2:] == ["sequence_id", "offset"] and packed_df.isEmpty()


def test_removes_short_duplicate_lines_but_preserves_license_lines(spark):
    notices = (
        "Released under the MIT License.\n"
        "This wörk is licensed under the GNU General\npublic license, version 3, like all others.\n"
        "A short heading\n"
    )
    text = f"Sign up for our newsletter\n{notices}Share this page with all of your friends\n"
    docs_df = table(
        spark, [(n, text, "aa", None, None) for n in range(9)], DOCUMENTS_SCHEMA
    )
    result_df = corpus_pipeline.cut_repeated_text(spark, docs_df, "")
    assert rows(result_df, "doc_id", "text") == [
        (0, text),
        *[(n, notices) for n in range(1, 9)],
    ]
