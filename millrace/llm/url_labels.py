"""Derive URL labels from seed words, manual rules and document reviews."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.url_filter import (
    BLOCK,
    url_host,
    url_path,
    url_tokens,
    match_manual_rule,
    manual_rule_verdict,
)

# Hostname keywords for common public blocklist categories: adult, gambling, drugs, ads and fraud.
SEED_WORDS = (
    *("adult", "escort", "porn", "xxx"),
    *("bet", "bets", "betting", "casino", "lottery", "poker", "slots"),
    *("pills", "steroids", "viagra"),
    *("ads", "adserver", "tracker"),
    *("malware", "phishing", "spam", "warez"),
)


def label_urls(
    pages: DataFrame,
    reviews: DataFrame,
    rules: Mapping[str, str],
    seed_words: Sequence[str] = SEED_WORDS,
) -> DataFrame:
    """Return ``url, blocked`` for each page. The first applicable check sets the label, which is otherwise null:

    1. A host with a token in ``seed_words`` is blocked.
    2. A matching manual rule allows or blocks the URL.
    3. If the last number in the path matches a ``doc_id`` in ``reviews``, the page is blocked if that document is
       labelled ``toxic`` or ``quality`` 0, and allowed if it is labelled as neither.
    """
    url = F.col("url")
    doc_id = F.regexp_extract(
        url_path(url), r"(?<![0-9])([0-9]++)[^0-9]*+\z", 1
    ).try_cast("long")
    review_labels = reviews.select(
        "doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("unwanted")
    )
    is_blocked = F.coalesce(
        F.when(
            F.exists(
                url_tokens(url),
                lambda token: token.isin([f"host:{word}" for word in seed_words]),
            ),
            True,
        ),
        manual_rule_verdict(
            match_manual_rule(url_host(url), url_path(url), rules), rules
        )
        == BLOCK,
        F.col("unwanted"),
    )
    pages_with_reviews = pages.select(url, doc_id.alias("doc_id")).join(
        review_labels, "doc_id", "left"
    )
    return pages_with_reviews.select(url, is_blocked.alias("blocked"))
