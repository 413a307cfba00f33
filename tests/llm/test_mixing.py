"""Tests that source targets match iterative redistribution, the mix meets them, and quotas split exactly across shards."""

import random
from collections import Counter, defaultdict
from math import comb

import pytest
from pyspark.sql import functions as F

from millrace.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    build_mix_report,
    mix_sources,
)
from millrace.llm.queries import source_mix
from millrace.llm.splitting import hypergeometric, split_quotas
from tests.llm.support import collect_records, read_table_rows, split_words
from tests.support import to_multiset, make_df, get_executed_plan

DOCS_SCHEMA = "doc_id long, source string, text string"
SMALL_BLOCK_RECIPE = MixConfig(block_words=50, min_shards=5)


def reference_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {source: i % 3 + 1 for i, source in enumerate(sources)}, {}
    while True:
        remaining_budget, uncapped = sum(source_sizes.values()) - sum(
            targets.values()
        ), [source for source in sources if source not in targets]
        allocations = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        capped_targets = {
            source: 3 * source_sizes[source]
            for source in uncapped
            if allocations[source] > 3 * source_sizes[source]
        }
        if not capped_targets:
            return targets | allocations
        targets |= capped_targets


def check_report(report, docs, tolerance):
    source_sizes, sampled_sizes = Counter(), Counter()
    for row, (_, source, text) in zip(report, docs, strict=True):
        assert row["size"] == len(split_words(text))
        assert row["taken"] in [copies * row["size"] for copies in range(4)]
        source_sizes[source] += row["size"]
        sampled_sizes[source] += row["taken"]
    targets = reference_targets(source_sizes)
    for row in report:
        assert (row["source_size"], row["target"]) == (
            source_sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
    assert sum(
        abs(sampled_sizes[source] - target) for source, target in targets.items()
    ) <= tolerance * sum(source_sizes.values())


@pytest.fixture(scope="module")
def uneven():
    """Skewed corpus with a dominant source, sources that hit the upsampling cap, a null source and one with no words."""
    rng = random.Random(1)
    doc_counts = {
        "big": 1500,
        "Zed": 300,
        "a": 5,
        "b": 100,
        "é": 250,
        "": 40,
        None: 200,
    }
    rows = [
        (source, "w " * rng.randint(0, 40))
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    rows += [("silent", None), ("silent", " \n"), ("b", "w " * 3000)]
    return [(doc_id, *row) for doc_id, row in enumerate(rows)]


@pytest.fixture(scope="module")
def report(spark, uneven):
    docs_df = make_df(spark, DOCS_SCHEMA, *uneven)
    return collect_records(
        build_mix_report(docs_df, assign_cyclic_weights(docs_df), SMALL_BLOCK_RECIPE),
        "doc_id",
    )


def test_sources_meet_target_sizes(report, uneven):
    check_report(report, uneven, tolerance=0.001)


def test_mix_matches_report_regardless_of_input_partitioning(spark, report, uneven):
    docs_df = (
        make_df(spark, DOCS_SCHEMA, *uneven)
        .repartition(3)
        .withColumns({"key": F.lit("mine"), "shard": F.lit("old")})
    )
    mixed_rows = collect_records(
        mix_sources(docs_df, assign_cyclic_weights(docs_df), SMALL_BLOCK_RECIPE)
    )
    expected_assignments = [
        (row["doc_id"], shard) for row in report for shard in row["shards"]
    ]
    assert to_multiset(
        (row["doc_id"], row["shard"]) for row in mixed_rows
    ) == to_multiset(expected_assignments)
    assert all(
        (row["doc_id"], row["source"], row["text"]) == uneven[row["doc_id"]]
        for row in mixed_rows
    )
    assert {row["key"] for row in mixed_rows} == {"mine"}
    for shard in range(5):
        shard_rows = [row for row in mixed_rows if row["shard"] == shard]
        assert shard_rows == sorted(shard_rows, key=lambda row: row["position"])
        assert len({row["source"] for row in shard_rows[:40]}) >= 3


def test_corpus_mix_meets_targets_without_python_udfs(spark, sample_data):
    docs = [
        (doc["doc_id"], doc["source"], doc["text"])
        for doc in read_table_rows(sample_data, "documents")
    ]
    report_df = source_mix(spark, sample_data)
    assert not [
        operator
        for operator in ("Python", "Arrow", "ExistingRDD", "NestedLoop")
        if operator in get_executed_plan(report_df)
    ]
    check_report(collect_records(report_df, "doc_id"), docs, tolerance=0.03)


def test_counts_duplicate_rows_and_excludes_unweighted_sources(spark):
    docs_df = make_df(
        spark,
        DOCS_SCHEMA,
        *[(1, "a", "x y")] * 2,
        (None, "a", "z z"),
        (2, "b", "p q r"),
        (3, "c", "p q r"),
    )
    weights_df = make_df(
        spark, "source string, weight double", ("a", 1.0), ("b", 0.0), ("unknown", 5.0)
    )
    report_df = build_mix_report(docs_df, weights_df, MixConfig(min_shards=1)).select(
        "doc_id", "source_size", "target", "taken"
    )
    assert to_multiset(report_df) == to_multiset(
        [
            (1, 6, 12.0, 4),
            (1, 6, 12.0, 4),
            (None, 6, 12.0, 4),
            (2, 3, 0.0, 0),
            (3, 3, 0.0, 0),
        ]
    )


def test_empty_input_returns_empty_mix(spark):
    docs_df = make_df(spark, DOCS_SCHEMA)
    assert collect_records(mix_sources(docs_df, assign_cyclic_weights(docs_df))) == []


def test_split_quotas_assigns_each_draw_once_and_balances_shards(spark):
    quotas = {"a": 7000, "b": 1, "c": 0, "d": 2999}
    num_shards = 100
    draws_by_source = defaultdict(list)
    blocks_per_shard = Counter()
    for row in collect_records(
        split_quotas(
            make_df(spark, "source string, blocks long", *quotas.items()),
            num_shards,
            seed=1,
        )
    ):
        draws_by_source[row["source"]] += range(
            row["first"], row["first"] + row["blocks"]
        )
        blocks_per_shard[row["shard"]] += row["blocks"]
    assert all(
        sorted(draws_by_source[source]) == list(range(quota))
        for source, quota in quotas.items()
    )
    assert blocks_per_shard == dict.fromkeys(range(num_shards), 100)


def test_samples_follow_hypergeometric_distribution(spark):
    def sample_successes(*sizes):
        return hypergeometric(
            *(F.lit(size).cast("long") for size in sizes), F.col("id")
        ).alias("marked")

    observed_counts = dict(
        spark.range(20_000).groupBy(sample_successes(20, 7, 10)).count().collect()
    )
    for successes in range(8):
        expected = comb(7, successes) * comb(13, 10 - successes) / comb(20, 10)
        assert observed_counts.get(successes, 0) / 20_000 == pytest.approx(
            expected, abs=0.01
        )
    large_population_stats = (
        spark.range(200)
        .select(sample_successes(4 * 10**6, 10**6, 2 * 10**6))
        .agg(F.avg("marked"), F.std("marked"))
        .first()
    )
    assert list(large_population_stats) == [
        pytest.approx(500_000, abs=120),
        pytest.approx(433, rel=0.2),
    ]
