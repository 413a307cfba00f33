"""Tests for the passing, failing and boundary cases of each data quality check."""

from datetime import timedelta

import pytest

from millrace.errors import QualityGateError
from millrace.operators.gate import (
    check_unique,
    failed_checks_by_day,
    quality_gate,
    run_checks,
    sql_gate,
)
from millrace.operators.integrity import (
    check_distribution,
    check_freshness,
    check_primary_key,
    find_unknown_values,
)
from millrace.operators.rules import evaluate_rules
from millrace.plans.events import event_checks
from millrace.sources.dataset import TABLE_SCHEMAS, Dataset
from tests.support import (
    EVENT_SCHEMA,
    NOW,
    STAGED_EVENT_SCHEMA,
    utc_timestamp,
    to_multiset,
    day,
    make_df,
    get_executed_plan,
)

ONE_MICROSECOND = timedelta(microseconds=1)


def failures(report_df):
    return {
        row.check_name: row.observed for row in report_df.collect() if not row.passed
    }


def test_quality_gate_accepts_empty_strings_and_null_or_current_timestamps(spark):
    batch_df = make_df(
        spark, EVENT_SCHEMA, ("", "", "", None), (None, "C1", "click", NOW)
    )
    assert quality_gate(batch_df, event_checks(NOW)) is batch_df


def test_empty_batch_fails_only_row_count_check(spark):
    assert failures(run_checks(make_df(spark, EVENT_SCHEMA), event_checks(NOW))) == {
        "row_count": 0
    }


def test_quality_gate_reports_all_failed_checks(spark):
    batch_df = make_df(
        spark,
        EVENT_SCHEMA,
        *[("e1", None, "click", NOW)] * 3,
        *[(None, "C1", None, NOW + ONE_MICROSECOND)] * 2,
    )
    expected_failures = {
        "null_customer_id": 3,
        "duplicate_event_id": 2,
        "future_timestamp": 2,
        "null_event_type": 2,
    }
    assert failures(run_checks(batch_df, event_checks(NOW))) == expected_failures
    with pytest.raises(QualityGateError) as exc_info:
        quality_gate(batch_df, event_checks(NOW))
    assert exc_info.value.failures.keys() == expected_failures.keys()


def test_run_checks_supports_multiple_uniqueness_checks(spark):
    df = make_df(spark, "a int, b int", (1, 1), (1, 2))
    assert failures(run_checks(df, [check_unique("a"), check_unique("a", "b")])) == {
        "duplicate_a": 1
    }


def test_each_batch_date_is_checked_independently(spark):
    rows = [
        ("e1", "C1", "click", utc_timestamp(1), batch_date)
        for batch_date in (day(1), day(2), day(3), day(3))
    ]
    failures_by_day = failed_checks_by_day(
        make_df(spark, STAGED_EVENT_SCHEMA, *rows),
        event_checks(NOW),
        "batch_date",
        [day(2), day(4)],
    )
    assert failures_by_day == {
        day(1): [],
        day(2): [],
        day(3): ["duplicate_event_id"],
        day(4): ["row_count"],
    }


def test_event_checks_run_in_single_scan(spark, sample_data):
    report_df = run_checks(
        Dataset(spark, sample_data)["staging_events"], event_checks(NOW)
    )
    assert get_executed_plan(report_df).count("FileScan") == 1


def test_sql_gate_requires_row_of_truthy_values(spark):
    passing_queries = ["SELECT count(*) > 2, count(*) FROM range(3)"]
    failing_queries = [
        "SELECT true, false",
        "SELECT 0",
        "SELECT NULL",
        "SELECT true FROM range(0)",
    ]
    sql_gate(spark, passing_queries)
    with pytest.raises(QualityGateError) as exc_info:
        sql_gate(spark, passing_queries + failing_queries)
    assert list(exc_info.value.failures) == failing_queries


def test_primary_key_check_counts_nulls_separately_from_duplicates(spark):
    df = make_df(
        spark,
        "id string, batch int",
        ("a", 1),
        ("a", 1),
        ("a", 2),
        (None, 1),
        (None, 1),
        ("", 1),
    )
    assert to_multiset(check_primary_key(df, "id")) == to_multiset(
        [(6, 2, 1, 2, False)]
    )
    assert to_multiset(check_primary_key(df, "id", within=["batch"])) == to_multiset(
        [(6, 2, 1, 1, False)]
    )
    assert to_multiset(check_primary_key(df.limit(0), "id")) == to_multiset(
        [(0, 0, 0, 0, True)]
    )


def test_allowed_values_require_exact_match(spark):
    df = make_df(spark, "type string", ("view",), ("View",), ("",), ("",), (None,))
    allowed_df = make_df(spark, "value string", ("view",), (None,))
    assert to_multiset(find_unknown_values(df, "type", allowed_df)) == to_multiset(
        [("View", 1), ("", 2)]
    )


@pytest.mark.parametrize(
    ("age", "seconds", "passed"),
    [
        (timedelta(days=1, seconds=1) - ONE_MICROSECOND, 86_400, True),
        (timedelta(days=1, seconds=1), 86_401, False),
    ],
)
def test_freshness_check_excludes_future_timestamps_from_age(
    spark, age, seconds, passed
):
    df = make_df(
        spark, "time timestamp", (NOW - age,), (NOW + ONE_MICROSECOND,), (None,)
    )
    assert to_multiset(
        check_freshness(df, "time", timedelta(days=1), NOW)
    ) == to_multiset([(NOW - age, seconds, 1, passed)])


def test_distribution_tolerance_is_inclusive(spark):
    df = make_df(
        spark,
        "day date, type string",
        *[(day(1), category) for category in ["a"] * 7 + ["new"] * 13 + [None]],
    )
    baseline_df = make_df(
        spark, "value string, share double", ("a", 0.3), ("gone", 0.7)
    )
    assert to_multiset(
        check_distribution(df, "type", baseline_df, 0.05, "day").drop("day")
    ) == to_multiset(
        [
            ("a", 7, 0.35, 0.3, True),
            ("new", 13, 0.65, 0.0, False),
            ("gone", 0, 0.0, 0.7, False),
        ]
    )


def test_configured_rules_are_evaluated_independently(spark):
    df = make_df(
        spark,
        "code string, size int",
        ("\U0001f600", 1),
        ("ab", 1),
        ("ab", 2),
        (None, None),
    )
    expected_by_rule = {
        (1, "things", "code", "not_null", None, 25): (4, 1, "passed"),
        (2, "things", "code", "not_null", None, None): (4, 1, "failed"),
        (3, "things", "size", "unique", None, 49): (4, 2, "failed"),
        (4, "things", "code", "allowed", None, 25): (4, 1, "passed"),
        (5, "things", "code", "max_length", 1, 50): (4, 2, "passed"),
        (6, "things", "size", "max_length", 1, 50): (None, None, "invalid"),
        (7, "others", "code", "not_null", None, 0): (None, None, "invalid"),
    }
    rules_df = make_df(spark, TABLE_SCHEMAS["quality_rules"], *expected_by_rule)
    allowed_df = make_df(spark, TABLE_SCHEMAS["allowed_values"], ("code", "ab", None))
    report_df = evaluate_rules(rules_df, {"things": df}, allowed_df)
    assert to_multiset(report_df) == to_multiset(
        (rule[0], *expected) for rule, expected in expected_by_rule.items()
    )
    assert to_multiset(
        evaluate_rules(rules_df, {}, allowed_df).select("status")
    ) == to_multiset([("invalid",)] * len(expected_by_rule))


def test_thousands_of_rules_run_in_single_scan(spark, awkward):
    dataset = Dataset(spark, awkward)
    max_lengths = range(3_000)
    rules_df = make_df(
        spark,
        TABLE_SCHEMAS["quality_rules"],
        *[(n, "people", "name", "max_length", n, 0) for n in max_lengths],
    )
    report_df = evaluate_rules(
        rules_df, {"people": dataset["raw_customers"]}, dataset["allowed_values"]
    )
    lengths = [
        len(name)
        for (name,) in dataset["raw_customers"].select("name").dropna().collect()
    ]
    assert to_multiset(report_df.select("rule_id", "failed_rows")) == to_multiset(
        (n, sum(length > n for length in lengths)) for n in max_lengths
    )
    assert get_executed_plan(report_df).count("FileScan") == 1
