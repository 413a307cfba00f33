"""Tests for customer loads: partitioned staging, quality gate, recovery and backfills. All customers are synthetic."""

from pathlib import Path

import pytest

from millrace.feeds import CUSTOMERS
from millrace.plans.contacts import ContactLoad
from millrace.plans.customers import (
    EMPTY_OUTPUT,
    CustomerLoad,
    backfill_customers,
    catch_up_customers,
    publish_staged_customers,
    restage_customers,
    upsert_newer_customers,
)
from millrace.plans.publish import get_published_days
from millrace.plans.runs import LoadPaths
from millrace.sources.versioned import VersionedTable
from tests.support import (
    CUSTOMER_SCHEMA,
    NOW,
    RAW_CUSTOMER_SCHEMA,
    STAGED_CUSTOMER_SCHEMA,
    utc_timestamp,
    to_multiset,
    customer,
    get_parquet_mtimes,
    day,
    make_df,
    stop_before_publishing,
    write_json_lines,
)

EXISTING_CUSTOMER = ("C1", "Known", "known@example.test", "SE", utc_timestamp(10))


def deliver(paths, batch_date, *records):
    write_json_lines(Path(paths.landing, str(batch_date), "customers.json"), *records)


def make_raw_customers(spark, *records):
    """Build a raw customer DataFrame from (id, name, update day, batch day) tuples, numbered in input order."""
    rows = [
        (seq, customer_id, name, None, "us", utc_timestamp(updated_day), day(batch_day))
        for seq, (customer_id, name, updated_day, batch_day) in enumerate(records)
    ]
    return make_df(spark, RAW_CUSTOMER_SCHEMA, *rows)


def make_staged_customers(spark, *records):
    rows = [
        (
            customer_id,
            name,
            None,
            "US",
            updated_day and utc_timestamp(updated_day),
            day(batch_day),
            NOW,
        )
        for customer_id, name, updated_day, batch_day in records
    ]
    return make_df(spark, STAGED_CUSTOMER_SCHEMA, *rows)


def names(table):
    return dict(table.read().select("customer_id", "name").collect())


@pytest.fixture
def paths(tmp_path):
    return LoadPaths.under(str(tmp_path))


@pytest.fixture
def curated(spark, paths):
    table = VersionedTable(spark, paths.curated)
    table.overwrite(make_df(spark, CUSTOMER_SCHEMA, EXISTING_CUSTOMER))
    return table


def test_contact_load_upserts_only_name_and_email(spark, paths, curated):
    deliver(paths, day(21), {"customerId": "C1", "name": "Misnamed key"})
    deliver(paths, day(22), customer("C1", name=" New ", email=None), customer(" C1"))
    report = ContactLoad(spark, paths, NOW).run_days([day(21), day(22), day(23)])
    assert (report.published, list(report.held_back)) == ([day(22)], [day(21), day(23)])
    assert to_multiset(curated.read().select(*CUSTOMERS.fields)) == to_multiset(
        [
            ("C1", " New ", None, "SE", utc_timestamp(10)),
            (" C1", "Ann", "ann@example.test", None, None),
        ]
    )


def test_customer_load_rerun_overwrites_only_its_staging_partition(
    spark, paths, curated
):
    load = CustomerLoad(spark, paths, NOW)
    other_partition = Path(paths.staging, "ingestion_date=2026-09-21")
    deliver(paths, day(21), customer("C2"))
    load.run(day(21))
    mtimes_before = get_parquet_mtimes(other_partition)

    deliver(paths, day(22), customer("withdrawn"))
    with stop_before_publishing():
        load.run(day(22))
    deliver(paths, day(22), customer(" C1 ", "2026-09-01", email=" OLDER@example.test"))
    load.run(day(22))

    assert get_parquet_mtimes(other_partition) == mtimes_before
    staged_df = spark.read.parquet(paths.staging).select(
        "customer_id", "ingestion_date"
    )
    assert to_multiset(staged_df) == to_multiset([("C2", day(21)), ("C1", day(22))])
    assert to_multiset(curated.read().select(*CUSTOMERS.fields)) == to_multiset(
        [
            ("C1", "Ann", "older@example.test", "SE", utc_timestamp(1)),
            ("C2", "Ann", "ann@example.test", None, utc_timestamp(22, 10)),
        ]
    )


def test_backfill_matches_sequential_daily_loads(spark, paths, curated, tmp_path):
    records = [
        ("C1", "Newest", 20, 1),
        (" C1", "Stale but later", 2, 3),
        ("C2", "B", 5, 1),
        (" ", "No id", 5, 2),
    ]
    for batch_day in (1, 2, 3):
        batch_records = [
            (customer_id, name, utc_timestamp(updated_day).isoformat())
            for customer_id, name, updated_day, delivery_day in records
            if delivery_day == batch_day
        ]
        deliver(
            paths,
            day(batch_day),
            *[
                customer(customer_id, updated_at, name=name, email=None)
                for customer_id, name, updated_at in batch_records
            ]
        )
    daily_report = CustomerLoad(spark, paths, NOW).run_days([day(1), day(2), day(3)])

    backfill_paths = LoadPaths.under(str(tmp_path / "backfill"))
    backfill_table = VersionedTable(spark, backfill_paths.curated)
    backfill_table.overwrite(make_df(spark, CUSTOMER_SCHEMA, EXISTING_CUSTOMER))
    for _ in range(2):
        backfill_report = backfill_customers(
            make_raw_customers(spark, *records),
            backfill_paths.staging,
            backfill_table,
            now=NOW,
        )
        assert to_multiset(backfill_table.read()) == to_multiset(curated.read())
    assert backfill_report.published == daily_report.published == [day(1), day(3)]
    assert (backfill_report.held_back, daily_report.held_back) == (
        {day(2): ["row_count"]},
        {day(2): [EMPTY_OUTPUT]},
    )
    assert names(backfill_table) == {"C1": "Stale but later", "C2": "B"}


def test_restage_preserves_partitions_out_of_range_or_without_valid_rows(spark, paths):
    restage_customers(
        make_raw_customers(
            spark, *[("C1", "Before", 1, batch_day) for batch_day in (1, 2, 3)]
        ),
        paths.staging,
        now=NOW,
    )
    mtimes_before = get_parquet_mtimes(Path(paths.staging))
    rerun_df = make_raw_customers(
        spark, ("C2", "After", 1, 1), (None, "After", 1, 2), ("C2", "After", 1, 3)
    )
    staged_df = restage_customers(rerun_df, paths.staging, day(1), day(2), NOW)
    assert to_multiset(staged_df.select("name", "ingestion_date")) == to_multiset(
        [("After", day(1)), ("Before", day(2)), ("Before", day(3))]
    )
    assert (
        len(mtimes_before.items() & get_parquet_mtimes(Path(paths.staging)).items())
        == 2
    )


def test_backfill_does_not_publish_stale_staging_data(spark, paths, curated):
    restage_customers(
        make_raw_customers(spark, ("C1", "Leftover", 1, 1)), paths.staging, now=NOW
    )
    report = backfill_customers(
        make_raw_customers(spark, (None, "No id", 1, 1)),
        paths.staging,
        curated,
        now=NOW,
    )
    assert report.held_back == {day(1): ["row_count"]}
    assert names(curated) == {"C1": "Known"}


def test_failed_batches_are_reported_without_blocking_others(spark, curated):
    records = [
        ("C1", "First", 1, 1),
        ("C1", "Held", 1, 2),
        (None, "Held", 1, 2),
        *[("C2", "Held", 1, 3)] * 2,
    ]
    report = publish_staged_customers(
        make_staged_customers(spark, *records, ("C3", "Last", 1, 4)), curated
    )
    assert report.held_back == {
        day(2): ["null_customer_id"],
        day(3): ["duplicate_customer_id"],
    }
    assert names(curated) == {"C1": "First", "C3": "Last"}


def test_upsert_applies_only_strictly_newer_records(spark, curated):
    upsert_newer_customers(
        make_staged_customers(
            spark, ("C1", "Tie", 10, 20), ("C1", "Undated", None, 21)
        ),
        curated,
    )
    assert names(curated) == {"C1": "Known"}
    upsert_newer_customers(
        make_staged_customers(
            spark, ("C1", "Newer", 11, 12), ("C1", "Replayed", 9, 21)
        ),
        curated,
    )
    assert names(curated) == {"C1": "Newer"}


def test_catch_up_resumes_from_published_days_recorded_in_table(spark, paths, curated):
    raw_df = make_raw_customers(spark, ("C1", "One", 1, 1), ("C1", "Three", 1, 3))
    catch_up_customers(raw_df, curated, last=day(1))
    with stop_before_publishing():
        catch_up_customers(raw_df, curated)
    assert names(curated) == {"C1": "One"}

    reopened_table = VersionedTable(spark, paths.curated)
    version = catch_up_customers(raw_df, reopened_table)
    assert (names(reopened_table), get_published_days(version, CustomerLoad.kind)) == (
        {"C1": "Three"},
        {day(1), day(3)},
    )
    assert catch_up_customers(raw_df, reopened_table) == version

    catch_up_customers(
        make_raw_customers(spark, ("C1", "Two", 9, 2), ("C2", "Two", 9, 2)),
        reopened_table,
    )
    assert names(reopened_table) == {"C1": "Three", "C2": "Two"}


def test_catch_up_does_not_skip_days_published_by_contact_load(spark, paths, curated):
    deliver(paths, day(22), customer("C1", email=" Ann@Example.test"))
    ContactLoad(spark, paths, NOW).run(day(22))
    raw_df = make_df(
        spark,
        RAW_CUSTOMER_SCHEMA,
        (1, "C1", "Ann", " Ann@Example.test", "US", utc_timestamp(22), day(22)),
    )
    catch_up_customers(raw_df, curated)
    assert to_multiset(curated.read().select(*CUSTOMERS.fields)) == to_multiset(
        [("C1", "Ann", "ann@example.test", "SE", utc_timestamp(22))]
    )
