"""Tests that Parquet writers round-trip data and produce the expected partition and file layout."""

from collections import Counter, defaultdict
from itertools import pairwise

from pyspark.sql import functions as F

from millrace.queries.layouts import customers_clustered, events_spread_by_customer
from millrace.session import session_settings
from millrace.sources.dataset import Dataset
from millrace.sources.parquet import (
    write_date_partitioned,
    write_hash_partitioned,
    write_text_partitioned,
)
from millrace.sources.versioned import read_table
from tests.awkward_data import COUNTRIES
from tests.support import (
    LARGE_DATA_CONF,
    utc_timestamp,
    to_multiset,
    get_parquet_mtimes,
    day,
    make_df,
)


def test_arbitrary_strings_can_be_partition_values(spark, tmp_path):
    values = [
        *COUNTRIES,
        "__UNNAMED__",
        "_hidden",
        "a\nb",
        "a\x00b",
        "x._COPYING_",
        "x" * 248,
        "/" * 83,
        "é" * 124,
    ]
    df = make_df(spark, "id int, country string", *enumerate(values))
    stored_df = write_text_partitioned(df, str(tmp_path), "country")
    assert (
        to_multiset(stored_df)
        == to_multiset(read_table(spark, str(tmp_path)))
        == to_multiset(enumerate(value or None for value in values))
    )


def test_partition_values_within_directory_name_limit_are_readable_by_plain_spark(
    spark, tmp_path
):
    rows = list(enumerate(["ÅX", "x" * 247, "/" * 82, "N/A", "__OTHER__", None]))
    write_text_partitioned(
        make_df(spark, "id int, country string", *rows), str(tmp_path), "country"
    )
    assert to_multiset(spark.read.parquet(str(tmp_path))) == to_multiset(rows)
    assert (tmp_path / "_SUCCESS").exists()


def test_date_filter_prunes_other_partitions(spark, tmp_path):
    df = make_df(
        spark,
        "id int, time timestamp",
        (1, utc_timestamp(1, 23, 59, 59, 1)),
        (2, utc_timestamp(2)),
        (3, None),
    )
    stored_df = write_date_partitioned(df, str(tmp_path), "time", "day")
    for file in (tmp_path / "day=2026-09-02").glob("*.parquet"):
        file.write_text("Corrupted on purpose: opening this file would fail the read.")
    assert to_multiset(stored_df.filter(F.col("day") == day(1))) == to_multiset(
        [(1, utc_timestamp(1, 23, 59, 59, 1), day(1))]
    )


def test_clustered_files_are_sorted_and_do_not_overlap(spark, awkward):
    with session_settings(spark, LARGE_DATA_CONF):
        stored_df = customers_clustered(spark, awkward)
    source_df = Dataset(spark, awkward)["curated_customers"].drop("email")
    assert to_multiset(stored_df.select(*source_df.columns)) == to_multiset(source_df)

    files_by_date = defaultdict(lambda: defaultdict(dict))
    for row in stored_df.drop("updated_at").collect():
        files_by_date[row.updated_date][row.file_number][
            row.row_position
        ] = row.customer_id
    assert any(len(files) > 1 for files in files_by_date.values())
    for files in files_by_date.values():
        ids_per_file = sorted(
            [file[position] for position in range(len(file))] for file in files.values()
        )
        assert all(ids == sorted(ids) for ids in ids_per_file)
        assert all(
            prev_ids[-1] < next_ids[0] for prev_ids, next_ids in pairwise(ids_per_file)
        )


def test_hash_partition_depends_only_on_customer_id(spark, awkward, tmp_path):
    events_df = Dataset(spark, awkward)["raw_events"]
    distribution_df = events_spread_by_customer(spark, awkward, slices=16)
    assert to_multiset(distribution_df.drop("slice_number")) == to_multiset(
        events_df.groupBy("customer_id").count()
    )
    assert (
        max(Counter(row.slice_number for row in distribution_df.collect()).values())
        < 10
    )

    rewritten_df = write_hash_partitioned(
        events_df.repartition(3), str(tmp_path), "customer_id", slices=16
    )
    assert to_multiset(rewritten_df.drop("slice_number")) == to_multiset(events_df)
    assert to_multiset(
        rewritten_df.select("customer_id", "slice_number").distinct()
    ) == to_multiset(distribution_df.drop("event_rows"))


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    skewed_df = spark.range(200_000, numPartitions=8).select(
        F.lit("heavy").alias("key"), F.xxhash64("id").alias("payload")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    ):
        stored_df = write_hash_partitioned(skewed_df, str(tmp_path), "key", slices=4)
    assert stored_df.count() == 200_000
    assert len(get_parquet_mtimes(tmp_path)) >= 4
