"""Allow or block URLs with manual rules and rules mined from labelled URLs, using only built-in functions.

FP-growth finds frequent token itemsets in blocked URLs. These candidates are then counted over all labelled URLs and
filtered by support and confidence. For matching, an inverted index stores each rule under one of its tokens, so a URL
is only compared with rules whose index token it contains.
"""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import first_match
from millrace.llm.frames import join_and_replace_columns, row_key, materialize
from millrace.operators.joins import broadcast_join

ALLOW, BLOCK = "allow", "block"

# FP-growth enumerates every subset of a frequent basket, so long URLs are split into overlapping baskets of this size.
_BASKET_TOKENS = 10


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if missing."""
    return _ascii_lower(_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if missing."""
    return _url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct alphabetic tokens in the host and path, such as ``host:example`` and ``path:news``."""

    def tokenize_part(part: Column, prefix: str) -> Column:
        return F.transform(
            F.regexp_extract_all(part, F.lit(r"\p{L}+"), 0),
            lambda word: F.concat(F.lit(prefix), word),
        )

    return F.array_union(
        tokenize_part(url_host(url), "host:"),
        tokenize_part(_ascii_lower(url_path(url)), "path:"),
    )


def match_manual_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of the rules, such as ``example.org/es/``, that fits; null if none does.

    A rule fits its host and all subdomains, if the path starts with the rule's. Of equally long rules, one that blocks
    comes first.
    """
    conditions = {}
    for rule in sorted(
        rules, key=lambda name: (-len(name), rules[name] != BLOCK, name)
    ):
        domain, slash, path_prefix = rule.partition("/")
        conditions[rule] = (
            (host == domain) | host.endswith(f".{domain}")
        ) & path.startswith(slash + path_prefix)
    return first_match(conditions) if conditions else F.lit(None).cast("string")


def manual_rule_verdict(rule: Column, rules: Mapping[str, str]) -> Column:
    """Map a ``match_manual_rule`` result to ``allow`` or ``block``, or to null if no rule matched."""
    block_rules = [name for name, verdict in rules.items() if verdict == BLOCK]
    return F.when(rule.isin(block_rules), BLOCK).when(rule.isNotNull(), ALLOW)


def mine_block_rules(
    labelled_urls: DataFrame,
    url: str = "url",
    blocked: str = "blocked",
    min_confidence: float = 0.9,
    min_support: float = 0.001,
    min_count: int = 5,
    max_tokens: int = 3,
) -> DataFrame:
    """Mine token itemsets that predict a blocked URL, returning ``tokens, support, confidence``.

    A rule must occur in at least ``min_count`` blocked URLs and ``min_support`` of the blocked URLs' baskets, and at
    least ``min_confidence`` of the URLs it matches must be blocked. Supersets of other rules are dropped. Null labels
    are ignored, and URLs are deduplicated per label. With ``max_tokens=3`` there are at most ``175 / min_support``
    candidates, regardless of the input.
    """
    urls = (
        labelled_urls.select(F.col(url).alias("url"), F.col(blocked).alias("blocked"))
        .dropna()
        .distinct()
    )
    examples = materialize(
        urls.select(url_tokens(F.col("url")).alias("has"), "blocked"), "url-examples"
    )
    url_counts = examples.groupBy("has").agg(
        F.count_if("blocked").alias("blocked"), F.count("*").alias("urls")
    )

    candidates = _find_frequent_itemsets(examples, min_support, min_count).filter(
        F.size("tokens") <= max_tokens
    )
    rule_stats = (
        _join_matching_rules(url_counts, candidates)
        .groupBy("tokens")
        .agg(
            F.sum("blocked").alias("support"),
            (F.sum("blocked") / F.sum("urls")).alias("confidence"),
        )
    )
    strong_rules = materialize(
        rule_stats.filter(
            (F.col("support") >= min_count) & (F.col("confidence") >= min_confidence)
        ),
        "url-rules",
    )
    supersets = _join_matching_rules(
        strong_rules.select(F.col("tokens").alias("has")), strong_rules
    ).filter(F.size("tokens") < F.size("has"))
    return strong_rules.join(
        supersets.select(F.col("has").alias("tokens")), "tokens", "anti"
    )


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    mined_rules: DataFrame,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, manual ``rule``, highest-confidence ``mined_rule``, ``confidence`` and ``verdict``.

    ``rules`` maps manual rules to ``allow`` or ``block`` and takes precedence. Otherwise a URL is blocked if it has all
    tokens of a mined rule. A URL that is null or has no ``://`` gets an empty host and path, and is allowed.
    """
    tokenized = pages.select(
        row_key(key, url).alias("key"), url_tokens(F.col(url)).alias("has")
    )
    best_rule = F.max(F.struct("confidence", "support", "tokens"))
    matches = (
        _join_matching_rules(tokenized, mined_rules)
        .groupBy("key")
        .agg(
            F.array_join(best_rule["tokens"], " ").alias("mined_rule"),
            best_rule["confidence"].alias("confidence"),
        )
    )
    mined_verdict = F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    return (
        join_and_replace_columns(pages, row_key(key, url), matches, "left")
        .withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
        .withColumn("rule", match_manual_rule(F.col("host"), F.col("path"), rules))
        .withColumn(
            "verdict",
            F.coalesce(manual_rule_verdict(F.col("rule"), rules), mined_verdict),
        )
    )


def _url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group_index), F.lit("")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _find_frequent_itemsets(
    examples: DataFrame, min_support: float, min_count: int
) -> DataFrame:
    """Return the frequent itemsets among blocked URLs as sorted ``tokens`` arrays."""
    step = _BASKET_TOKENS // 2
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("has") - step, F.lit(1)), F.lit(step)
    )
    token_windows = F.transform(
        starts, lambda start: F.slice("has", start, _BASKET_TOKENS)
    )
    baskets = examples.filter("blocked").select(F.explode(token_windows).alias("items"))
    support = min(max(min_support, (min_count - 0.5) / max(baskets.count(), 1)), 1.0)
    return (
        FPGrowth(minSupport=support)
        .fit(baskets)
        .freqItemsets.select(F.sort_array("items").alias("tokens"))
    )


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join rows to the rules whose ``tokens`` are a subset of ``has``. Each rule is indexed by its rarest token."""
    postings = rules.withColumn("token", F.explode("tokens"))
    postings_with_counts = postings.join(postings.groupBy("token").count(), "token")
    rarest_token = F.min(F.struct("count", "token"))["token"].alias("token")
    index = materialize(
        postings_with_counts.groupBy(*rules.columns).agg(rarest_token), "url-index"
    )
    candidates = broadcast_join(
        df.withColumn("token", F.explode("has")), index, "token"
    )
    return candidates.filter(F.size(F.array_except("tokens", "has")) == 0).drop("token")
