"""Tests that every record is kept, superseded or quarantined with a reason. All malformed lines are synthetic."""

import json

import pytest

from millrace.errors import MissingColumnsError
from millrace.plans.platform import load_platform
from millrace.plans.quarantine import quarantine_customer_lines, quarantine_event_lines
from millrace.sources.dataset import Dataset
from millrace.sources.versioned import read_table
from tests.support import (
    NOW,
    RAW_CUSTOMER_SCHEMA,
    RAW_EVENT_SCHEMA,
    utc_timestamp,
    to_multiset,
    day,
    event,
    make_df,
)


@pytest.mark.parametrize(
    ("table", "route"),
    [
        ("event_lines", quarantine_event_lines),
        ("customer_lines", quarantine_customer_lines),
    ],
)
def test_each_line_is_routed_to_one_output_and_rerun_overwrites_both(
    spark, awkward, tmp_path, table, route
):
    lines_df = Dataset(spark, awkward)[table]
    valid_df, quarantined_df = route(lines_df, str(tmp_path))
    assert to_multiset(valid_df.select("line_id")) + to_multiset(
        quarantined_df.select("line_id")
    ) == to_multiset(lines_df.select("line_id"))
    assert to_multiset(quarantined_df.drop("reason")) < to_multiset(lines_df)

    valid_df, quarantined_df = route(lines_df.filter("raw_line = '{'"), str(tmp_path))
    assert valid_df.isEmpty()
    assert set(to_multiset(quarantined_df.select("raw_line", "reason"))) == {
        ("{", "malformed")
    }


def test_quarantine_reason_is_first_failed_check(spark, tmp_path):
    events_by_reason = {
        "null_event_id": event(None, None, customer_id=None),
        "null_customer_id": event("", None, customer_id=None),
        "null_event_timestamp": event("", None, event_type=None),
        "bad_timestamp": event("", "", event_type=None),
        "future_timestamp": event("", "2026-09-28T02:00:00.000001Z", event_type=None),
        "null_event_type": event("", event_type=None),
        None: event("", "2026-09-28 02:00:00", customer_id=91),
    }
    lines_df = make_df(
        spark,
        "expected string, raw_line string",
        *zip(events_by_reason, map(json.dumps, events_by_reason.values()))
    )
    valid_df, quarantined_df = quarantine_event_lines(lines_df, str(tmp_path), NOW)
    assert to_multiset(quarantined_df.select("expected", "reason")) == to_multiset(
        (reason, reason) for reason in events_by_reason if reason
    )
    assert to_multiset(valid_df) == to_multiset([(None, "", "91", "click", NOW)])


def test_platform_load_quarantines_invalid_rows_unchanged(spark, tmp_path):
    invalid_event = ("e1", "C1", "click", "soon", day(3))
    invalid_customer = (3, " ", " No id ", None, "se", None, day(1))
    valid_events = [
        ("e1", "C1", "view", "2026-09-02", day(1)),
        ("e1", "C1", "click", "2026-09-01", day(2)),
    ]
    events_df = make_df(
        spark,
        RAW_EVENT_SCHEMA,
        *valid_events,
        ("e2", " C1", "click", "2026-09-02", day(2)),
        invalid_event,
        invalid_event
    )
    customer_versions = [
        (1, "C1", "Ann", None, "us", utc_timestamp(1), day(2)),
        (2, " C1 ", "Ann", None, " de", utc_timestamp(1), day(1)),
    ]
    customers_df = make_df(
        spark, RAW_CUSTOMER_SCHEMA, *customer_versions, invalid_customer
    )
    for _ in range(2):
        tables = load_platform(events_df, customers_df, str(tmp_path), NOW)

    assert to_multiset(tables.quarantined_events) == to_multiset(
        [(*invalid_event, "bad_timestamp")] * 2
    )
    assert to_multiset(tables.quarantined_customers) == to_multiset(
        [(*invalid_customer, "blank_key")]
    )
    assert to_multiset(read_table(spark, str(tmp_path / "customers"))) == to_multiset(
        [("C1", "Ann", None, "DE", utc_timestamp(1))]
    )
    assert to_multiset(read_table(spark, str(tmp_path / "events"))) == to_multiset(
        [
            ("e1", "C1", "click", utc_timestamp(1), True, "DE", day(1)),
            ("e2", " C1", "click", utc_timestamp(2), False, None, day(2)),
        ]
    )


def test_platform_load_writes_nothing_if_required_column_is_missing(spark, tmp_path):
    with pytest.raises(MissingColumnsError, match="email"):
        load_platform(
            make_df(spark, RAW_EVENT_SCHEMA),
            make_df(spark, RAW_CUSTOMER_SCHEMA).drop("email"),
            str(tmp_path),
            NOW,
        )
    assert not list(tmp_path.iterdir())
