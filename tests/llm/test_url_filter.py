"""Compare URL lists and mined rules with a Python reference on synthetic URLs and labels."""

import random
from collections import Counter
from itertools import combinations

from lobbylens.llm import queries
from lobbylens.llm.url_filter import MiningConfig, classify_urls, mine_rules
from tests.llm.support import collect_by_id, select, table
from tests.support import assert_same, rows

LABELLED_SCHEMA = "url string, blocked boolean"
PAGES_SCHEMA = "page_id long, url string"
ENTRIES_SCHEMA = "verdict string, host string, path string"
RULES_SCHEMA = "tokens array<string>, confidence double, support double"


def test_mined_rules_match_brute_force(spark):
    rng = random.Random(1)
    labelled = []
    url_counts = Counter()
    blocked_counts = Counter()
    for site_id in range(400):
        words = set(
            rng.sample(["free", "pills", "casino", "news", "win", "shop", "art"], 3)
        )
        is_blocked = (
            {"free", "pills"} <= words or "casino" in words and "news" not in words
        )
        labelled.append((f"https://site{site_id}/{'-'.join(words)}", is_blocked))
        for size in (1, 2, 3):
            itemsets = list(
                combinations(sorted(f"path:{word}" for word in words), size)
            )
            url_counts.update(itemsets)
            blocked_counts.update(itemsets * is_blocked)
    candidates = {
        tokens
        for tokens, count in blocked_counts.items()
        if count >= max(10, 0.9 * url_counts[tokens])
    }
    expected = [
        (
            " ".join(tokens),
            blocked_counts[tokens] / url_counts[tokens],
            blocked_counts[tokens] / 400,
        )
        for tokens in candidates
        if not candidates & set(combinations(tokens, len(tokens) - 1))
    ]
    labelled_df = table(
        spark,
        [*labelled, *labelled[:50], (None, True), ("x://y", None)],
        LABELLED_SCHEMA,
        "key",
    )
    rules_df = mine_rules(labelled_df, MiningConfig(min_confidence=0.9))
    assert_same(
        rows(rules_df.selectExpr("array_join(tokens, ' ')", "confidence", "support")),
        expected,
    )
    assert "path:free path:pills" in {rule[0] for rule in expected}


def test_mines_rule_from_urls_with_many_shared_tokens(spark):
    shared_path = "/".join(f"w{n}" for n in range(100))
    labelled = [
        (f"http://a.example/{shared_path}/{'spam' * (n % 2)}/{n}", n % 2 == 1)
        for n in range(60)
    ]
    rules_df = mine_rules(
        table(spark, labelled, LABELLED_SCHEMA), MiningConfig(basket_size=6)
    )
    assert [rule.tokens for rule in rules_df.collect()] == [["path:spam"]]


def test_list_entries_take_precedence_over_mined_rules(spark):
    long_path = "/" + "a/" * 200_000
    cases = [
        (
            "HTTP://WWW.Example.NET/en/x?q=://y",
            "www.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net?/", "example.net", "", None, "allow"),
        ("http://É.planet/#a/b", "É.planet", "/", None, "allow"),
        ("://org/fr/free/pills", "org", "/fr/free/pills", "org/fr/", "allow"),
        (
            f"http://a.org{long_path}Pills\nfree",
            "a.org",
            f"{long_path}Pills\nfree",
            None,
            "block",
        ),
        ("http://pills.org/free/free", "pills.org", "/free/free", None, "allow"),
        ("http://tie.com/", "tie.com", "/", "tie.com/", "block"),
        *[(url, "", "", None, "allow") for url in ("example.net/free/pills", "", None)],
    ]
    pages = [(page_id, url) for page_id, (url, *_) in enumerate(cases)]
    pages += [pages[0], (None, pages[1][1])]
    entries = [
        *queries.URL_LIST,
        ("allow", "tie.com", "/"),
        ("block", "tie.com", "/"),
        ("block", None, ""),
    ]
    classified_df = classify_urls(
        table(spark, pages, PAGES_SCHEMA, "host", "rule", "key"),
        table(spark, entries, ENTRIES_SCHEMA, "url"),
        table(spark, [(["path:free", "path:pills"], 1.0, 0.1)] * 2, RULES_SCHEMA),
    )
    expected_by_url = {url: result for url, *result in cases}
    expected = [(page_id, *expected_by_url[url]) for page_id, url in pages]
    assert_same(
        rows(classified_df, "page_id", "host", "path", "rule", "verdict"), expected
    )


def test_empty_tables(spark):
    rules_df = mine_rules(table(spark, [], LABELLED_SCHEMA))
    assert rules_df.isEmpty()
    assert classify_urls(
        table(spark, [], PAGES_SCHEMA), table(spark, [], ENTRIES_SCHEMA), rules_df
    ).isEmpty()


def test_query_applies_list_and_mined_rules_without_python_udfs(
    spark, sample_dir, capsys
):
    classified_df = queries.url_verdicts(spark, sample_dir)
    classified_df.explain()
    plan = capsys.readouterr().out
    assert not any(word in plan for word in ("Python", "Pandas", "Arrow"))
    results = collect_by_id(classified_df)
    for page_id, url in select(sample_dir, "SELECT page_id, url FROM pages"):
        matches = [
            entry for entry in queries.URL_LIST if f".{entry[1]}{entry[2]}" in url
        ]
        if matches:
            verdict, host, path = matches[-1]
            assert (results[page_id].rule, results[page_id].verdict) == (
                host + path,
                verdict,
            )
    assert {page.verdict for page in results.values() if page.rule is None} == {
        "allow",
        "block",
    }


def test_mined_rules_match_brute_force_for_long_urls(spark):
    rng = random.Random(2)
    labelled = []
    url_counts = Counter()
    blocked_counts = Counter()
    correlated_tokens = [f"hint{n}" for n in range(13)]
    for site_id in range(400):
        words = {word for word in ("free", "pills", "now", "win") if rng.random() < 0.6}
        is_blocked = {"free", "pills", "now"} <= words
        # Individually, correlated tokens predict the label better than the words that determine it.
        words |= set(correlated_tokens * (is_blocked or rng.random() < 0.15))
        labelled.append((f"https://site{site_id}/{'-'.join(words)}", is_blocked))
        for size in (1, 2, 3, 4):
            itemsets = list(
                combinations(sorted(f"path:{word}" for word in words), size)
            )
            url_counts.update(itemsets)
            blocked_counts.update(itemsets * is_blocked)
    candidates = {
        rule
        for rule, count in blocked_counts.items()
        if count >= 10 and count / url_counts[rule] >= 0.95
    }
    expected = [
        (
            " ".join(rule),
            blocked_counts[rule] / url_counts[rule],
            blocked_counts[rule] / 400,
        )
        for rule in candidates
        if not candidates & set(combinations(rule, len(rule) - 1))
    ]
    rules_df = mine_rules(table(spark, labelled, LABELLED_SCHEMA))
    actual = rows(
        rules_df.selectExpr("array_join(tokens, ' ')", "confidence", "support")
    )
    assert len(actual) == len(expected)
    assert_same(actual, expected)
    assert "path:free path:now path:pills" in {rule[0] for rule in expected}
