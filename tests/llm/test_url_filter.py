"""Tests that manual URL rules are applied as specified and that mined rules match a brute-force search."""

import random
import re
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from millrace.llm.queries import URL_RULES, url_verdicts
from millrace.llm.url_filter import filter_urls, mine_block_rules
from millrace.llm.url_labels import label_urls
from tests.llm.support import collect_records, read_table_rows
from tests.support import to_multiset, make_df, get_executed_plan

PAGE_SCHEMA = "page_id long, url string"
LABELLED_URL_SCHEMA = "url string, blocked boolean"
MINED_RULE_SCHEMA = "tokens array<string>, support long, confidence double"


def test_longest_matching_manual_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/123",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/23", "example.org", "/en/23", "org/", "allow"),
        (
            "http://counterexample.org/es/",
            "counterexample.org",
            "/es/",
            "org/",
            "allow",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("x://com/de/\n://b", "com", "/de/\n://b", "com/de/", "block"),
        ("http://Ä.example.com/de", "Ä.example.com", "/de", None, "allow"),
        ("http://example.org?next=/es/", "example.org", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    verdicts_df = filter_urls(
        make_df(spark, PAGE_SCHEMA, *[(1, case[0]) for case in cases]),
        URL_RULES,
        make_df(spark, MINED_RULE_SCHEMA),
    )
    assert to_multiset(
        verdicts_df.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset(cases)


def test_mined_rule_requires_all_tokens_and_is_overridden_by_manual_rule(spark):
    mined_rules_df = make_df(
        spark,
        MINED_RULE_SCHEMA,
        (["host:free", "path:prize"], 9, 1.0),
        (["host:free", "path:now"], 20, 0.95),
    )
    cases = [
        (1, "http://free-stuff.test/Prize/now", "block", "host:free path:prize"),
        (1, "http://free-stuff.test/Prize/now", "block", "host:free path:prize"),
        (1, "http://free-stuff.test/software", "allow", None),
        (None, "http://free.test/now", "block", "host:free path:now"),
        (2, "http://prize.test/free", "allow", None),
        (3, "http://free.example.org/prize", "allow", "host:free path:prize"),
    ]
    pages_df = make_df(spark, PAGE_SCHEMA, *[case[:2] for case in cases]).withColumns(
        {"key": F.lit(7), "verdict": F.lit(0)}
    )
    verdicts_df = filter_urls(pages_df, URL_RULES, mined_rules_df)
    assert to_multiset(
        verdicts_df.select("page_id", "url", "verdict", "mined_rule", "key")
    ) == to_multiset((*case, 7) for case in cases)


def test_mined_rules_match_brute_force_search(spark):
    rng = random.Random(1)
    words = "free win prize news blog shop cheap pills".split()
    rows = []
    blocked_counts = Counter()
    total_counts = Counter()
    for i in range(600):
        path_words = rng.sample(words, 3)
        is_blocked = (
            {"free", "prize"} <= set(path_words)
            or "pills" in path_words
            and rng.random() < 0.8
            or rng.random() < 0.1
        )
        rows.append((f"http://test/{'-'.join(path_words)}/{i}", is_blocked))
        tokens = sorted(["host:test", *(f"path:{word}" for word in path_words)])
        for itemset in (
            subset for size in (1, 2, 3) for subset in combinations(tokens, size)
        ):
            blocked_counts[itemset] += is_blocked
            total_counts[itemset] += 1
    candidate_rules = {
        rule
        for rule in total_counts
        if blocked_counts[rule] >= 5
        and blocked_counts[rule] / total_counts[rule] >= 0.9
    }
    minimal_rules = [
        rule
        for rule in candidate_rules
        if not any(set(other) < set(rule) for other in candidate_rules)
    ]
    mined_rules_df = mine_block_rules(
        make_df(
            spark,
            LABELLED_URL_SCHEMA,
            *rows,
            *rows[:50],
            (None, True),
            ("http://test/news", None),
        )
    )
    assert ("path:free", "path:prize") in minimal_rules
    assert to_multiset(mined_rules_df) == to_multiset(
        (rule, blocked_counts[rule], blocked_counts[rule] / total_counts[rule])
        for rule in minimal_rules
    )


def test_rule_mining_does_not_truncate_long_urls(spark):
    words = ["".join(letters) for letters in combinations("abcdefghijkl", 2)]
    paths = {True: "/".join(words), False: "/".join(words[:-1])}
    rows = [
        (f"http://test/{path}/{i}", is_blocked)
        for is_blocked, path in paths.items()
        for i in range(6)
    ]
    assert to_multiset(
        mine_block_rules(make_df(spark, LABELLED_URL_SCHEMA, *rows))
    ) == to_multiset([([f"path:{words[-1]}"], 6, 1.0)])


def test_empty_inputs_produce_no_rules_or_verdicts(spark):
    mined_rules_df = mine_block_rules(make_df(spark, LABELLED_URL_SCHEMA))
    assert (
        collect_records(mined_rules_df)
        == collect_records(filter_urls(make_df(spark, PAGE_SCHEMA), {}, mined_rules_df))
        == []
    )


def test_label_precedence_is_seed_words_then_rules_then_reviews(spark):
    cases = [
        ("http://big-casino.example.org/1", True),
        ("http://alphabet.example.org/2", False),
        ("http://a.test/9/1.html?page=2", False),
        ("http://a.test/2", True),
        ("http://a.test/3", True),
        ("http://a.test/4", None),
        ("http://a.test/" + "9" * 30, None),
        (None, None),
    ]
    reviews_df = make_df(
        spark,
        "doc_id long, quality int, toxic int",
        (1, 1, 0),
        (2, 1, 1),
        (3, 0, None),
        (4, None, 0),
    )
    assert to_multiset(
        label_urls(
            make_df(spark, PAGE_SCHEMA, *[(1, url) for url, _ in cases]),
            reviews_df,
            URL_RULES,
        )
    ) == to_multiset(cases)


def test_url_verdicts_cover_all_pages_without_python_udfs(spark, larger_data):
    verdicts_df = url_verdicts(spark, larger_data)
    assert not re.search("Python|Arrow|NestedLoop", get_executed_plan(verdicts_df))
    rows = collect_records(verdicts_df, "page_id")
    assert [row["page_id"] for row in rows] == [
        page["page_id"] for page in read_table_rows(larger_data, "pages")
    ]
    assert all(row["verdict"] == URL_RULES[row["rule"]] for row in rows if row["rule"])
    unmatched_counts = Counter(row["verdict"] for row in rows if not row["rule"])
    assert 0 < unmatched_counts["block"] < 0.15 * unmatched_counts["allow"]
