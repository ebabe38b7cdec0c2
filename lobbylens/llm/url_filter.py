"""URL filtering with a curated allow/block list and association rules, using only Spark built-ins.

FP-growth mines the URL token sets that predict the "blocked" label with enough support and
confidence. If URLs have too many tokens for FP-growth, a level-wise search finds the same rules.
An inverted index from tokens to rules then finds the rules that each URL matches.
"""

from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lobbylens.operators.groups import join_lookup
from lobbylens.sources.scratch import materialize

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Basket item that represents the label. Every URL token contains a colon, so they cannot collide.
_BLOCKED = "blocked"


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    A rule must hold for at least a ``min_support`` fraction of the distinct labelled URLs and for
    at least ``min_urls`` of them, with a confidence of at least ``min_confidence``.

    FP-growth enumerates every subset of a frequent itemset, which is intractable when many URLs
    share dozens of tokens. If any URL has more than ``basket_size`` frequent tokens, mining falls
    back to a level-wise search. Both methods produce the same rules.
    """

    min_support: float = 0.005
    min_urls: int = 10
    min_confidence: float = 0.95
    basket_size: int = 12


def _url_part(url_col: str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url_col, F.lit("")), _URL_PARTS_PATTERN, group)


def host(url_col: str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lower-casing A-Z."""
    return F.translate(_url_part(url_col, 1), ascii_uppercase, ascii_lowercase)


def path(url_col: str) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _url_part(url_col, 2)


def tokens(url_col: str) -> Column:
    """Extract distinct lower-cased tokens as ``host:word``, ``path:word`` and ``query:word``."""

    def tokenize(group: int, prefix: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(_url_part(url_col, group)), F.lit(_WORD_PATTERN), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(prefix), word))

    return F.array_distinct(
        F.concat(tokenize(1, "host:"), tokenize(2, "path:"), tokenize(3, "query:"))
    )


def _url_key(url_col: str) -> Column:
    """Hash the URL to a compact key, so long URLs are not repeated in every exploded token row."""
    return F.unhex(F.md5(F.coalesce(url_col, F.lit("")))).alias("key")


def _baskets(labelled: DataFrame, min_count: float) -> DataFrame:
    """Return ``blocked, items`` per labelled URL, where ``items`` is its sorted frequent tokens."""
    url_tokens = labelled.select(
        _url_key("url"), "blocked", F.explode_outer(tokens("url")).alias("token")
    )
    counts = url_tokens.groupBy("token").agg(F.count_if("blocked").alias("hits"))
    frequent_tokens = counts.filter(F.col("hits") >= min_count).selectExpr(
        "token", "token AS item"
    )
    return (
        join_lookup(url_tokens, frequent_tokens, "token")
        .groupBy("key", "blocked")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .drop("key")
    )


def _leave_one_out_subsets() -> Column:
    """Explode ``tokens`` into one row per subset that omits a single token."""
    subsets = F.transform(
        "tokens", lambda token: F.array_except("tokens", F.array(token))
    )
    return F.explode(subsets).alias("shorter")


def _mine_rules_fp_growth(
    baskets: DataFrame, num_urls: int, min_count: float, config: MiningConfig
) -> DataFrame:
    """Mine rules with FP-growth from all frequent itemsets over the tokens and the label."""
    label = F.array_compact(F.array(F.when(F.col("blocked"), _BLOCKED)))
    fp_growth = FPGrowth(
        minSupport=min(1.0, min_count / num_urls), minConfidence=config.min_confidence
    )
    rules = materialize(
        fp_growth.fit(baskets.select(F.concat("items", label).alias("items")))
        .associationRules.filter(F.array_contains("consequent", _BLOCKED))
        .select(F.sort_array("antecedent").alias("tokens"), "confidence", "support")
    )
    redundant_rules = rules.select("tokens", _leave_one_out_subsets()).join(
        rules.select(F.col("tokens").alias("shorter")), "shorter", "semi"
    )
    return rules.join(redundant_rules, "tokens", "anti")


def _mine_rules_levelwise(
    baskets: DataFrame, num_urls: int, min_count: float, config: MiningConfig
) -> DataFrame:
    """Mine rules level by level (Apriori-style), pruning itemsets that have a redundant token.

    A token is redundant if the itemset matches no more allowed URLs (``misses``) without it. It is
    then redundant in every superset too, so pruning the itemset loses no rules.
    """
    num_allowed = baskets.filter(~F.col("blocked")).count()
    projected = baskets.groupBy("items").agg(
        F.count_if("blocked").alias("hits"),
        F.count_if(~F.col("blocked")).alias("misses"),
    )
    projected = projected.withColumn("tokens", F.array().cast("array<string>"))
    confidence = F.col("hits") / (F.col("hits") + F.col("misses"))
    is_confident = confidence >= config.min_confidence
    prefixes, rules = None, []
    while prefixes is None or not prefixes.isEmpty():
        candidates = projected.select(
            "*", F.posexplode("items").alias("place", "token")
        ).select(
            F.array_append("tokens", F.col("token")).alias("tokens"),
            F.slice("items", F.col("place") + 2, F.size("items")).alias("items"),
            "hits",
            "misses",
        )
        itemsets = candidates.groupBy("tokens").agg(
            *[F.sum(c).alias(c) for c in ("hits", "misses")]
        )
        itemsets = itemsets.filter(F.col("hits") >= min_count)
        if prefixes is None:
            itemsets = itemsets.withColumn("needless", F.lit(False))
        else:
            itemsets = (
                itemsets.select("*", _leave_one_out_subsets())
                .join(
                    prefixes.toDF("shorter", "stem_misses", "stem_qualifies"), "shorter"
                )
                .filter(F.col("stem_misses") > F.col("misses"))
                .groupBy("tokens", "hits", "misses")
                .agg(
                    F.count("*").alias("of_use"),
                    F.bool_or("stem_qualifies").alias("needless"),
                )
                .filter(F.col("of_use") == F.size("tokens"))
            )
        itemsets = materialize(itemsets)
        new_rules = itemsets.filter(is_confident & ~F.col("needless"))
        rules.append(new_rules.select("tokens", confidence, F.col("hits") / num_urls))
        prefixes = itemsets.filter(F.col("misses").between(1, num_allowed - 1))
        prefixes = prefixes.select("tokens", "misses", is_confident)
        projected = materialize(
            join_lookup(candidates, prefixes.select("tokens"), "tokens", how="semi")
        )
    return reduce(DataFrame.union, rules).toDF("tokens", "confidence", "support")


def mine_rules(labelled: DataFrame, config: MiningConfig = MiningConfig()) -> DataFrame:
    """Mine blocking rules (``tokens, confidence, support``) from a ``url, blocked`` table.

    A rule is pruned if it still qualifies with one token removed. Input rows are deduplicated, and
    rows with a null are dropped. The result is empty if there are no blocked URLs.
    """
    labelled = materialize(labelled.select("url", "blocked").dropna().distinct())
    num_urls = max(1, labelled.count())
    min_count = max(config.min_support * num_urls, config.min_urls - 0.5)
    baskets = materialize(_baskets(labelled, min_count))
    use_fp_growth = baskets.filter(F.size("items") > config.basket_size).isEmpty()
    return (_mine_rules_fp_growth if use_fp_growth else _mine_rules_levelwise)(
        baskets, num_urls, min_count, config
    )


def _best_mined_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``key, mined``: the highest-confidence rule whose tokens all occur in the URL."""
    name = F.array_join("tokens", " & ").alias("name")
    rule = F.struct("confidence", "support", name, F.size("tokens").alias("size"))
    inverted_index = rules.select(
        rule.alias("rule"), F.explode("tokens").alias("token")
    ).distinct()
    return (
        urls.select(_url_key("url"), F.explode(tokens("url")).alias("token"))
        .join(inverted_index, "token")
        .groupBy("key", "rule")
        .count()
        .filter(F.col("count") == F.col("rule.size"))
        .groupBy("key")
        .agg(F.max("rule").alias("mined"))
    )


def _best_list_entries(urls: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``url, listed``: the longest matching entry, found by joining on host suffixes."""
    entries = entries.dropna(subset=["verdict", "host", "path"])
    max_depth = entries.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    suffixes = F.array(
        *[F.substring_index(host("url"), ".", -n - 1) for n in range(max_depth)]
    )
    name = F.concat("host", "path")
    return (
        urls.select("url", F.explode(F.array_distinct(suffixes)).alias("host"))
        .join(entries.select("verdict", "host", "path"), "host")
        .filter(path("url").startswith(F.col("path")))
        .groupBy("url")
        .agg(
            F.max(F.struct(F.length(name), "verdict", name.alias("name"))).alias(
                "listed"
            )
        )
    )


def label_by_list(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``url, blocked`` for URLs that match the list, as training data for rule mining."""
    matches = _best_list_entries(pages.select("url").distinct(), entries)
    return matches.select("url", (F.col("listed.verdict") == "block").alias("blocked"))


def classify_urls(pages: DataFrame, entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Classify each ``page_id, url`` row as allowed or blocked.

    Returns ``page_id, host, path, rule, verdict, mined_rule, confidence``.

    ``entries`` is the curated list, with ``verdict`` (allow or block), ``host`` and ``path``. An
    entry matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    match is reported as ``rule`` and sets the verdict; block wins ties. Any other URL is blocked
    if it matches one of the mined ``rules``.

    A null or malformed URL has an empty host and path and is allowed. Every input row is kept,
    including those with a null or duplicate id. Other columns are ignored, and empty input yields
    an empty result.
    """
    urls = materialize(pages.select("url").distinct())
    with_list_matches = join_lookup(
        pages.select("page_id", "url", _url_key("url")),
        _best_list_entries(urls, entries),
        "url",
    )
    mined_verdict = F.when(F.col("mined").isNull(), "allow").otherwise("block")
    return join_lookup(with_list_matches, _best_mined_rules(urls, rules), "key").select(
        "page_id",
        host("url").alias("host"),
        path("url").alias("path"),
        F.col("listed.name").alias("rule"),
        F.coalesce("listed.verdict", mined_verdict).alias("verdict"),
        F.col("mined.name").alias("mined_rule"),
        "mined.confidence",
    )
