"""Physical plan checks for scalability: predicate pushdown, column pruning, and scan and shuffle counts."""

import re

import pytest

from millrace.queries import customers, estimates, landed, layouts, monitoring, quality
from millrace.session import session_settings
from tests.support import LARGE_DATA_CONF, get_executed_plan


@pytest.fixture
def plan(spark, sample_data):
    with session_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield lambda query: get_executed_plan(query(spark, sample_data))


def get_scanned_columns(plan_text):
    return [
        set(re.findall(r"(\w+):", columns))
        for columns in re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    ]


def test_interval_filter_is_pushed_down(plan):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]", plan(layouts.events_data_interval)
    )[1]
    assert "GreaterThanOrEqual(event_timestamp" in pushed_filters
    assert "LessThan(event_timestamp" in pushed_filters


def test_reports_prune_unused_columns(plan):
    assert get_scanned_columns(plan(monitoring.late_arrivals)) == [
        {"event_timestamp", "batch_date"}
    ]
    assert all(
        len(columns) == 1
        for columns in get_scanned_columns(plan(quality.freshness_check))
    )
    assert not any(
        "raw_line" in columns
        for columns in get_scanned_columns(plan(landed.batch_readiness))
    )
    assert not any(
        "detail" in columns
        for columns in get_scanned_columns(plan(monitoring.duplicate_event_keys))
    )


def test_key_account_join_does_not_shuffle_events(plan):
    assert "hashpartitioning" not in plan(customers.key_account_events)


def test_customers_as_of_partially_aggregates_before_single_shuffle(plan):
    plan_text = plan(customers.customers_as_of)
    assert plan_text.count("Exchange") == 1
    assert plan_text.index("Exchange") < plan_text.index("partial_max")


def test_country_counts_and_total_share_one_scan(plan):
    assert plan(customers.country_counts).count("FileScan") == 1


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        (estimates.approx_published_screen, 2, 1),
        (monitoring.duplicate_event_keys, 1, 2),
    ],
)
def test_scan_and_shuffle_counts(plan, query, scans, shuffles):
    plan_text = plan(query)
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (
        scans,
        shuffles,
    )


def test_quality_rule_suite_scans_each_table_once(plan):
    plan_text = plan(quality.quality_rule_suite)
    assert (
        plan_text.count("staging_events.parquet")
        == plan_text.count("staging_customers.parquet")
        == 1
    )


def test_small_files_check_reads_only_file_metadata(plan):
    assert all(
        columns == {"path", "length"}
        for columns in get_scanned_columns(plan(layouts.small_files_check))
    )
