"""Tests for cleaning and deduplication operators and the jobs that write refined Parquet. Customer data is synthetic."""

import logging
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from millrace.errors import EmptyDatasetError, MissingColumnsError
from millrace.operators.cleaning import (
    drop_null_rows,
    parse_timestamp,
    require_columns,
    require_rows,
)
from millrace.operators.dedupe import (
    find_duplicate_keys,
    latest_per_key,
    find_tied_versions,
)
from millrace.plans.contacts import snapshot_customer_files
from millrace.plans.customers import (
    EMPTY_INPUT,
    EMPTY_OUTPUT,
    clean_customers,
    refine_customer_files,
)
from millrace.plans.events import refine_event_files
from tests.support import (
    CUSTOMER_SCHEMA,
    NOW,
    utc_timestamp,
    to_multiset,
    customer,
    get_parquet_mtimes,
    day,
    event,
    make_df,
    nulls_first_key,
    write_json_lines,
)


def folders(path):
    return sorted(entry.name for entry in path.iterdir() if entry.is_dir())


def test_clean_customers_trims_only_spaces_and_normalizes_unicode_case(spark):
    raw_df = make_df(
        spark,
        CUSTOMER_SCHEMA,
        (" k7 ", " Åsa  Berg ", "ÅSA@Example.TEST ", " se", None),
        ("\t", "\tBo", None, "ß", utc_timestamp(1)),
        *[(blank_id, "Nobody", None, None, None) for blank_id in (None, "", "  ")],
    )
    expected = [
        ("k7", "Åsa  Berg", "åsa@example.test", "SE", None),
        ("\t", "\tBo", None, "SS", utc_timestamp(1)),
    ]
    assert to_multiset(clean_customers(raw_df)) == to_multiset(expected)


def test_require_columns_reports_missing_columns_in_sorted_order(spark):
    with pytest.raises(MissingColumnsError, match="id, type$"):
        require_columns(
            make_df(spark, "ID string, time string"), ["type", "time", "id"]
        )


def test_require_rows_stops_at_first_non_empty_partition(spark):
    fail_after_first_partition = F.when(F.col("id") < 10, True).otherwise(
        F.raise_error("read too far")
    )
    df = spark.range(1_000, numPartitions=100).filter(fail_after_first_partition)
    assert require_rows(df, "no rows") is df


def test_drop_null_rows_keeps_nan(spark):
    assert (
        drop_null_rows(
            make_df(spark, "amount double", (float("nan"),), (None,)), ["amount"]
        ).count()
        == 1
    )


def test_strict_parsing_allows_nulls_and_raises_on_invalid_timestamps(spark):
    assert to_multiset(
        parse_timestamp(make_df(spark, "time string", (None,)), "time", strict=True)
    ) == to_multiset([(None,)])
    with pytest.raises(SparkRuntimeException, match="unreadable time"):
        parse_timestamp(
            make_df(spark, "time string", ("soon",)), "time", strict=True
        ).collect()


@pytest.mark.parametrize("partitions", [1, 7])
def test_latest_per_key_is_independent_of_row_order_and_partitioning(spark, partitions):
    choice = Random(partitions).choice
    rows = [
        (
            choice([None, *"abcdefgh"]),
            choice([None, "", "～", "\U0001f600"]),
            choice([None, 1, 2]),
        )
        for _ in range(60)
    ]
    expected = {
        row[0]: row
        for row in sorted(rows, key=lambda row: nulls_first_key(row[2], row[1]))
    }
    versions_df = make_df(spark, "id string, text string, time int", *rows).repartition(
        partitions
    )
    assert to_multiset(latest_per_key(versions_df, ["id"], ["time"])) == to_multiset(
        expected.values()
    )


def test_duplicate_keys_are_reported_and_deduplicated_to_one_source_row(spark):
    duplicate_rows = [("a", 1, 9), ("a", 2, 0), (None, 3, 3), (None, 3, 3)]
    df = make_df(spark, "id string, x int, y int", *duplicate_rows, ("b", 4, 4))
    assert to_multiset(latest_per_key(df, ["id"])) == to_multiset(
        [("a", 2, 0), (None, 3, 3), ("b", 4, 4)]
    )
    assert to_multiset(find_duplicate_keys(df, "id", ["x"], "y")) == to_multiset(
        [("a", 2, 2, 2, 0, 9), (None, 2, 1, 1, 3, 3)]
    )


def test_find_tied_versions_reports_only_conflicts_at_latest_timestamp(spark):
    rows = [
        ("tied", 2, "x"),
        ("tied", 2, None),
        ("tied", 2, "x"),
        ("resent", 1, "x"),
        ("resent", 1, "x"),
    ]
    rows += [("settled", 1, "x"), ("settled", 1, "y"), ("settled", 2, "z")]
    rows += [("undated", None, "x"), ("undated", None, "")]
    ties_df = find_tied_versions(
        make_df(spark, "id string, time int, name string", *rows),
        "id",
        "time",
        ["name"],
    )
    assert to_multiset(ties_df) == to_multiset([("tied", 2, 3), ("undated", None, 2)])


def test_refined_events_are_partitioned_by_date_and_keep_extra_fields(spark, tmp_path):
    source = write_json_lines(
        tmp_path / "in.json",
        *[event("e1", amount=2.5, context={"channel": "web"})] * 2,
        event("e2", "2026-09-22T01:00:00+05:30", event_type=None),
        event("e3", "soon"),
        event("e4", None),
        event("e5", customer_id=None),
    )
    refined_df = refine_event_files(spark, source, str(tmp_path / "out"), day(22), NOW)
    assert to_multiset(
        refined_df.select(
            "event_id", "event_type", "event_date", "amount", "context.channel"
        )
    ) == to_multiset(
        [
            ("e1", "click", day(22), 2.5, "web"),
            ("e2", None, day(21), None, None),
            ("e3", "click", None, None, None),
        ]
    )
    partition_values = ["2026-09-21", "2026-09-22", "__HIVE_DEFAULT_PARTITION__"]
    assert folders(tmp_path / "out") == [
        f"event_date={value}" for value in partition_values
    ]
    assert (tmp_path / "out" / "_SUCCESS").exists()

    refine_event_files(
        spark,
        write_json_lines(tmp_path / "again.json", event("e9")),
        str(tmp_path / "out"),
        day(22),
        NOW,
    )
    assert folders(tmp_path / "out") == ["event_date=2026-09-22"]


def test_customer_snapshot_preserves_raw_values(spark, tmp_path):
    source = write_json_lines(
        tmp_path / "in.json",
        customer("C1", "2026-09-22"),
        customer("C1", "pending", name=" Later ", country="01", newsletter=True),
        customer(" C1", country=""),
    )
    snapshot_df = snapshot_customer_files(spark, source, str(tmp_path / "out"), NOW)
    assert to_multiset(
        snapshot_df.select(
            "customer_id", "name", "country", "newsletter", "processed_at"
        )
    ) == to_multiset(
        [("C1", " Later ", "01", True, NOW), (" C1", "Ann", None, None, NOW)]
    )
    assert folders(tmp_path / "out") == [
        "country=01",
        "country=__HIVE_DEFAULT_PARTITION__",
    ]


def test_refine_customer_files_logs_counts_without_pii(spark, tmp_path, caplog):
    records = [
        customer(" C1 ", "2026-09-23", country="de"),
        customer("C1"),
        customer(""),
        "{oops",
        "",
    ]
    with caplog.at_level(logging.INFO, "millrace"):
        source = write_json_lines(tmp_path / "in.json", *records)
        refined_df = refine_customer_files(
            spark, source, str(tmp_path / "out"), day(27), NOW
        )
    assert to_multiset(refined_df) == to_multiset(
        [("C1", "Ann", "ann@example.test", "DE", utc_timestamp(23), day(27), NOW)]
    )
    assert caplog.messages == [
        "Refined the customers of 2026-09-27: 4 records in, 1 out"
    ]


def refine_events(spark, source, output):
    return refine_event_files(spark, source, output, day(22), NOW)


def refine_customers(spark, source, output):
    return refine_customer_files(spark, source, output, day(22), NOW)


@pytest.mark.parametrize(
    ("job", "good", "bad", "error", "message"),
    [
        (
            refine_events,
            event("e1"),
            {"event_id": "e1", "customer_id": 1},
            MissingColumnsError,
            "stamp, event_type",
        ),
        (
            snapshot_customer_files,
            customer("C1"),
            {"customerId": "C1"},
            MissingColumnsError,
            "customer_id",
        ),
        (refine_customers, customer("C1"), " ", EmptyDatasetError, EMPTY_INPUT),
        (
            refine_customers,
            customer("C1", None),
            {"name": None},
            MissingColumnsError,
            "email, updated_at",
        ),
        (
            refine_customers,
            customer("C1"),
            customer(" "),
            EmptyDatasetError,
            EMPTY_OUTPUT,
        ),
    ],
)
def test_invalid_input_leaves_previous_output_unchanged(
    spark, tmp_path, job, good, bad, error, message
):
    job(spark, write_json_lines(tmp_path / "good.json", good), str(tmp_path / "out"))
    mtimes_before = get_parquet_mtimes(tmp_path / "out")
    with pytest.raises(error, match=message):
        job(spark, write_json_lines(tmp_path / "bad.json", bad), str(tmp_path / "out"))
    assert get_parquet_mtimes(tmp_path / "out") == mtimes_before


@pytest.mark.parametrize(
    "job", [refine_events, snapshot_customer_files, refine_customers]
)
def test_job_rejects_output_directory_containing_its_input(spark, tmp_path, job):
    source = write_json_lines(
        tmp_path / "landed" / "a.json", event("e1") | customer("C1")
    )
    with pytest.raises(ValueError, match="would replace the input"):
        job(spark, source, f"{tmp_path}/other/..")
    assert (tmp_path / "landed" / "a.json").exists()


@pytest.mark.parametrize("job", [refine_events, snapshot_customer_files])
def test_job_accepts_extra_fields_with_unusual_names_and_types(spark, tmp_path, job):
    field_names = [
        "",
        " ",
        "*",
        "a, b=(c)",
        "é`",
        "_winner",
        "_record",
        "_metadata",
        "_corrupt_record",
        "raw_line",
        "count",
    ]
    field_names += ["country_verbatim", "Country", "Event_Date", "processed_at"]
    edge_case_values = {
        "hollow": {},
        "voids": [None],
        "nested": [[{"": 1}], []],
        "huge": 10**37,
        "vast": 1e308,
    }
    record = (
        event("e1")
        | customer("C1")
        | dict.fromkeys(field_names, "extra")
        | edge_case_values
    )
    refined_df = job(
        spark, write_json_lines(tmp_path / "in.json", record), str(tmp_path / "out")
    )
    assert to_multiset(
        refined_df.select("event_id", "customer_id", "name", "huge")
    ) == to_multiset([("e1", "C1", "Ann", 10**37)])
    assert len(to_multiset(refined_df)) == 1
