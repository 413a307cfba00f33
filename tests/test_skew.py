"""Tests that joins and aggregations produce correct results and balanced partitions on skewed data."""

from bisect import bisect_right
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from millrace.operators import skew
from millrace.operators.asof import as_of_join
from millrace.operators.joins import broadcast_join, join_in_slices, salted_join
from millrace.operators.linking import find_linked_groups
from millrace.queries.monitoring import shuffle_skew_forecast
from millrace.session import session_settings
from millrace.sources.dataset import Dataset
from tests.support import (
    LARGE_DATA_CONF,
    to_multiset,
    make_df,
    get_max_partition_fraction,
    get_executed_plan,
)


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    """Lower the hot key threshold and apply large-data settings so that a few thousand rows trigger salting."""
    monkeypatch.setattr(skew, "_MIN_HEAVY_ROWS", 100)
    with session_settings(spark, LARGE_DATA_CONF):
        yield


def generate_skewed_keys(rng, count):
    """Generate keys where about half are one hot key, a sixth are null, and the rest are uniformly distributed."""
    return [
        rng.choice(["hot", "hot", "hot", None, *rng.sample(range(300), 2)])
        for _ in range(count)
    ]


def text(key):
    return key if key is None else str(key)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_balances_partitions(spark, how):
    rows = [
        (text(key), i) for i, key in enumerate(generate_skewed_keys(Random(0), 6_000))
    ]
    large_df = make_df(spark, "key string, number int", *rows, *rows[:500])
    lookup_df = make_df(
        spark,
        "key string, tag int",
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        *[(str(n), n) for n in range(200)],
    )
    unsalted_df = large_df.join(lookup_df, "key", how)
    salted_df = salted_join(large_df, lookup_df, "key", how)
    assert to_multiset(salted_df) == to_multiset(unsalted_df)
    assert get_max_partition_fraction(unsalted_df) > 0.6
    assert get_max_partition_fraction(salted_df) < 0.3


def test_salted_join_matches_keys_of_different_types(spark):
    large_df = spark.range(6_000).select((F.col("id") % 2).alias("key"))
    assert to_multiset(
        salted_join(large_df, make_df(spark, "key int, tag int", (1, 7)), "key")
    ) == to_multiset([(1, 7)] * 3_000)


def test_salted_join_distributes_identical_rows_across_partitions(spark):
    duplicates_df = spark.range(6_000, numPartitions=32).select(
        F.when(F.col("id") >= 0, "hot").alias("key")
    )
    joined_df = salted_join(
        duplicates_df, make_df(spark, "key string, tag int", ("hot", 1)), "key"
    )
    assert to_multiset(joined_df) == to_multiset([("hot", 1)] * 6_000)
    assert get_max_partition_fraction(joined_df) < 0.4


def test_partition_assignment_is_deterministic_on_task_retry(spark):
    large_df = spark.range(6_000).withColumn("key", F.when(F.col("id") >= 0, "hot"))
    lookup_df = make_df(spark, "key string", ("hot",))
    salt_buckets_df = skew.compute_salt_buckets(large_df, "key")

    def get_partition_assignments(df):
        return to_multiset(
            join_in_slices(df, lookup_df, "key", salt_buckets_df).select(
                "id", F.spark_partition_id()
            )
        )

    assert get_partition_assignments(
        large_df.sortWithinPartitions(F.desc("id"))
    ) == get_partition_assignments(large_df)


def test_salt_buckets_are_deterministic(spark):
    keys_df = spark.range(10_000).select((F.col("id") % 5).alias("key"))
    assert to_multiset(skew.compute_salt_buckets(keys_df, "key")) == to_multiset(
        skew.compute_salt_buckets(keys_df, "key")
    )


def test_table_without_skew_is_not_salted(spark):
    assert skew.compute_salt_buckets(spark.range(10_000), "id") is None


@pytest.mark.parametrize(("max_bytes", "broadcast"), [(1_000, True), (10, False)])
def test_table_is_broadcast_only_within_size_limit(spark, max_bytes, broadcast):
    large_df = make_df(spark, "key string", ("a",), ("a",), ("b",), (None,))
    joined_df = broadcast_join(
        large_df,
        make_df(spark, "key string, tag int", ("a", 1), (None, 2)),
        "key",
        max_bytes=max_bytes,
    )
    assert to_multiset(joined_df) == to_multiset([("a", 1)] * 2)
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == broadcast


def compute_expected_as_of_join(facts, versions):
    versions_by_key = defaultdict(list)
    for key, valid_from, seq in sorted(
        version for version in versions if None not in version
    ):
        versions_by_key[key].append((valid_from, seq))
    for key, time, row_id in facts:
        position = (
            0
            if time is None
            else bisect_right(
                versions_by_key[key], time, key=lambda version: version[0]
            )
        )
        yield key, time, row_id, *(
            versions_by_key[key][position - 1] if position else (None, None)
        )


@pytest.mark.parametrize(
    ("moments", "version_count", "keys_per_partition"),
    [(1_000, 3_000, 4), (1_000, 12, 4), (2, 3_000, 4), (1_000, 3_000, 1_000)],
    ids=["many versions", "few versions", "nearly all at once", "thousands of slices"],
)
def test_as_of_join_matches_reference_implementation(
    spark, monkeypatch, moments, version_count, keys_per_partition
):
    if keys_per_partition > 4:
        monkeypatch.setattr(skew, "_HEAVY_KEYS_PER_PARTITION", keys_per_partition)
        monkeypatch.setattr(skew, "_MIN_HEAVY_ROWS", 1)
        monkeypatch.setattr(skew, "_SAMPLED_PER_HEAVY_KEY", 1)
        monkeypatch.setattr(skew, "_SAMPLED_PER_SLICE", 1)
    rng, times = Random(0), [None, *range(moments)]
    facts, versions = (
        [
            (text(key), rng.choice(times), i)
            for i, key in enumerate(generate_skewed_keys(rng, count))
        ]
        for count in (6_000, version_count)
    )
    facts += facts[:100]
    facts_df = make_df(spark, "key string, time int, number int", *facts)
    versions_df = make_df(spark, "key string, since int, seq int", *versions)
    joined_df = as_of_join(
        facts_df, versions_df, "key", "time", "since", tie_break=["seq"]
    )
    assert to_multiset(joined_df) == to_multiset(
        compute_expected_as_of_join(facts, versions)
    )
    assert get_max_partition_fraction(joined_df) < 0.3


def compute_expected_aggregates(edges):
    components = {key: {key} for key, _ in edges if key is not None}
    first_key_by_link = {}
    for key, link in edges:
        if (
            key is not None
            and link is not None
            and components[key]
            is not components[first_key_by_link.setdefault(link, key)]
        ):
            merged = components[key] | components[first_key_by_link[link]]
            components |= dict.fromkeys(merged, merged)
    return [
        (key, min(component), len(component)) for key, component in components.items()
    ]


def test_find_linked_groups_handles_long_chains_and_high_degree_nodes(spark):
    rng = Random(0)
    node_ids = rng.sample(range(150), 150)
    chain_edges = [
        (f"chain{node}", f"step{i + offset}")
        for i, node in enumerate(node_ids)
        for offset in (0, 1)
    ]
    star_edges = [(f"star{node}", "placeholder") for node in range(600)]
    random_edges = [
        (f"id{rng.randrange(200)}", f"shared{rng.randrange(200)}") for _ in range(220)
    ]
    special_cases = [
        ("alone", None),
        ("apart", None),
        (None, "step0"),
        (None, "placeholder"),
        ("star9", "shared1"),
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *special_cases, *star_edges[:50]]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    ):
        actual = to_multiset(
            find_linked_groups(
                make_df(spark, "id string, link string", *edges), "id", "link"
            )
        )
    assert actual == to_multiset(compute_expected_aggregates(edges))


def test_skew_forecast_matches_actual_shuffle(spark, awkward):
    shuffled_df = Dataset(spark, awkward)["raw_events"].repartition(7, "customer_id")
    counts_by_partition = defaultdict(Counter)
    for partition_id, key in shuffled_df.select(
        F.spark_partition_id(), "customer_id"
    ).collect():
        counts_by_partition[partition_id][key] += 1
    mean_partition_rows = (
        sum(key_counts.total() for key_counts in counts_by_partition.values()) / 7
    )
    forecast = shuffle_skew_forecast(spark, awkward, partitions=7).collect()
    assert sorted(row.task for row in forecast) == sorted(counts_by_partition)
    for row in forecast:
        key_counts = counts_by_partition[row.task]
        assert (row.key_count, row.row_count) == (len(key_counts), key_counts.total())
        assert row.top_key_rows == key_counts[row.top_key] == max(key_counts.values())
        assert row.load_ratio == pytest.approx(key_counts.total() / mean_partition_rows)
