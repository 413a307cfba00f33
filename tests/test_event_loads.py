"""Tests for event loads: quality gate, reruns, interrupted runs and backfill parity with daily loads."""

from dataclasses import replace
from pathlib import Path

import pytest

from millrace.errors import (
    EmptyDatasetError,
    InputNotReadyError,
    MissingColumnsError,
    QualityGateError,
)
from millrace.feeds import EVENTS
from millrace.plans.events import EventLoad, backfill_events, event_table, upsert_events
from millrace.plans.publish import get_published_days
from millrace.plans.run_log import event_run_summary, read_run_log
from millrace.plans.runs import LoadPaths
from tests.support import (
    EVENT_SCHEMA,
    NOW,
    RAW_EVENT_SCHEMA,
    STAGED_EVENT_SCHEMA,
    utc_timestamp,
    to_multiset,
    get_parquet_mtimes,
    day,
    event,
    make_df,
    stop_before_publishing,
    write_json_lines,
)

HISTORY = [
    ("old", "C1", "view", utc_timestamp(1)),
    ("corrected", "C1", "view", utc_timestamp(2)),
]

EVENT_BATCHES = {
    day(21): [
        event("e1"),
        event("e1", "2026-09-22T09:00:00Z", event_type=None),
        event("e2"),
        event(None),
    ],
    day(22): [event("e3"), event("e4", "2026-09-28T02:00:01Z")],
    day(23): [event("e1", "2026-09-20", customer_id="C2"), event("corrected", "soon")],
    day(24): [event("e5", customer_id=None)],
    day(25): [event("unmarked")],
}
COMPLETED_BATCH_DATES = [day(21), day(22), day(23), day(24)]


def deliver(paths, batch_date, *records, marked=True):
    write_json_lines(Path(paths.landing, str(batch_date), "events-0000.json"), *records)
    if marked:
        write_json_lines(Path(paths.landing, str(batch_date), "_SUCCESS"))


@pytest.fixture
def paths(tmp_path):
    return LoadPaths.under(str(tmp_path))


@pytest.fixture
def curated(spark, paths):
    table = event_table(spark, paths.curated)
    table.overwrite(make_df(spark, EVENT_SCHEMA, *HISTORY))
    return table


def test_interrupted_run_leaves_table_unchanged_and_retry_is_idempotent(
    spark, paths, curated
):
    deliver(paths, day(22), event("e1"), event("corrected", event_type="purchase"))
    load = EventLoad(spark, paths, NOW)
    with stop_before_publishing():
        load.run(day(22))
    assert to_multiset(curated.read().select(*EVENTS.fields)) == to_multiset(HISTORY)

    expected = [
        HISTORY[0],
        ("e1", "C1", "click", utc_timestamp(22, 10)),
        ("corrected", "C1", "purchase", utc_timestamp(22, 10)),
    ]
    for _ in range(2):
        version = load.run(day(22))
        assert to_multiset(curated.read().select(*EVENTS.fields)) == to_multiset(
            expected
        )
    assert version.changed_since(curated.version(1)) == ["2026-09-02", "2026-09-22"]
    assert (
        spark.read.parquet(paths.staging).count()
        == spark.read.parquet(f"{paths.refined}/2026-09-22").count()
        == 2
    )


@pytest.mark.parametrize(
    ("record", "marked", "error", "message"),
    [
        (event("e1"), False, InputNotReadyError, "_SUCCESS"),
        (
            {"event_id": "e1", "customer_id": "C1", "event_timestamp": ""},
            True,
            MissingColumnsError,
            "event_type",
        ),
        (event("e1", event_type=None), True, QualityGateError, "null_event_type"),
    ],
)
def test_rejected_batch_is_not_published(
    spark, paths, curated, record, marked, error, message
):
    deliver(paths, day(22), record, marked=marked)
    with pytest.raises(error, match=message):
        EventLoad(spark, paths, NOW).run(day(22))
    assert curated.version().number == 1


def test_resent_events_and_reruns_do_not_rewrite_unchanged_partitions(
    spark, paths, curated
):
    deliver(paths, day(22), event("e1"), event("old", "2026-09-01", event_type="view"))
    load = EventLoad(spark, paths, NOW)
    first_run_version = load.run(day(22))
    assert first_run_version.changed_since(curated.version(1)) == ["2026-09-22"]
    mtimes_before = get_parquet_mtimes(Path(paths.curated))
    assert load.run(day(22)).changed_since(first_run_version) == []
    assert get_parquet_mtimes(Path(paths.curated)) == mtimes_before


def test_run_log_has_one_entry_per_batch(spark, paths, curated, tmp_path):
    resent_event = event("old", "2026-09-01", event_type="view")
    deliver(
        paths,
        day(21),
        event("e1"),
        event("e1"),
        event("corrected"),
        resent_event,
        event(None),
        "",
        "{oops",
    )
    deliver(paths, day(22), event("e2", event_type=None), event("e3", "2026-10-01"))
    deliver(
        paths,
        day(23),
        {"event_id": "e4", "customer_id": "C1", "event_timestamp": ""},
        "[]",
    )
    deliver(paths, day(24), event(None))
    deliver(paths, day(25), event("e5"), marked=False)
    log_path = str(tmp_path / "log")
    load = EventLoad(spark, replace(paths, log=log_path), NOW)
    load.run_days(map(day, range(21, 26)))
    load.run_days([day(22)])
    assert to_multiset(event_run_summary(read_run_log(spark, log_path))) == to_multiset(
        [
            (day(21), "published", 7, 3, 3, 0, 0, 1, 1, 3),
            (day(22), "refused", 2, 0, 2, 1, 1, 0, 0, 3),
            (day(23), "refused", 2, 1, 1, 1, 0, 0, 0, 3),
            (day(24), "refused", 1, 1, 0, 0, 0, 0, 0, 3),
            (day(25), "no_marker", *[None] * 8),
        ]
    )
    checks = (
        read_run_log(spark, log_path).filter("batch_date = '2026-09-22'").first().checks
    )
    assert {name for name, result in checks.items() if not result.passed} == {
        "null_event_type",
        "future_timestamp",
    }


def test_cluster_failure_aborts_multi_day_run(spark, paths, curated):
    deliver(paths, day(22), event("e1"))
    original_conf = spark.conf.getAll
    with stop_before_publishing():
        EventLoad(spark, paths, NOW).run_days([day(22), day(23)])
    assert spark.conf.getAll == original_conf


def test_backfill_matches_sequential_daily_loads(spark, paths, curated, tmp_path):
    for batch_date, records in EVENT_BATCHES.items():
        deliver(paths, batch_date, *records, marked=batch_date in COMPLETED_BATCH_DATES)
    daily_report = EventLoad(spark, paths, NOW).run_days(reversed(EVENT_BATCHES))

    raw_df = make_df(
        spark,
        RAW_EVENT_SCHEMA,
        *[
            (*record.values(), batch_date)
            for batch_date in EVENT_BATCHES
            for record in EVENT_BATCHES[batch_date]
        ],
    )
    backfill_table = event_table(spark, str(tmp_path / "backfilled"))
    backfill_table.overwrite(make_df(spark, EVENT_SCHEMA, *HISTORY))
    backfill_report = backfill_events(
        raw_df, COMPLETED_BATCH_DATES, backfill_table, now=NOW
    )

    assert backfill_report.published == daily_report.published == [day(21), day(23)]
    assert backfill_report.held_back == {
        day(22): ["future_timestamp"],
        day(24): ["row_count"],
        day(25): ["no_marker"],
    }
    assert backfill_report.held_back.keys() == daily_report.held_back.keys()
    for table in (backfill_table, curated):
        assert get_published_days(table.version(), EventLoad.kind) == {day(21), day(23)}
    assert to_multiset(backfill_table.read()) == to_multiset(curated.read())
    assert to_multiset(
        backfill_table.read().select("event_id", "event_timestamp", "source_date")
    ) == to_multiset(
        [
            ("old", utc_timestamp(1), None),
            ("corrected", None, day(23)),
            ("e1", utc_timestamp(20), day(23)),
            ("e2", utc_timestamp(22, 10), day(21)),
        ]
    )


def test_backfill_processes_only_requested_date_range(spark, curated):
    raw_df = make_df(
        spark,
        RAW_EVENT_SCHEMA,
        *[
            (f"e{batch_day}", "C1", "click", "2026-09-03", day(batch_day))
            for batch_day in (3, 4, 6)
        ],
    )
    report = backfill_events(
        raw_df,
        [day(3), day(4), day(5), day(6)],
        curated,
        first=day(4),
        last=day(5),
        now=NOW,
    )
    assert (report.published, report.held_back) == ([day(4)], {day(5): ["row_count"]})
    assert to_multiset(curated.read().select("event_id")) == to_multiset(
        [("old",), ("corrected",), ("e4",)]
    )


def test_upsert_raises_if_table_is_empty_after_merge(spark, paths):
    with pytest.raises(EmptyDatasetError, match="empty after the merge"):
        upsert_events(
            make_df(spark, STAGED_EVENT_SCHEMA), event_table(spark, paths.curated)
        )
