"""Tests for line count reconciliation in quarantining loads and for idempotent replay. Customer data is synthetic."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from millrace.plans.events import event_table
from millrace.plans.quarantine import read_quarantined
from millrace.plans.recovery import (
    QuarantiningEventLoad,
    load_customer_lines,
    replay_customers,
    replay_events,
)
from millrace.plans.run_log import read_run_log
from millrace.plans.runs import LoadPaths
from millrace.sources.dataset import TABLE_SCHEMAS
from millrace.sources.versioned import VersionedTable
from tests.support import (
    NOW,
    to_multiset,
    customer,
    get_parquet_mtimes,
    day,
    event,
    make_df,
    write_json_lines,
)


def deliver(paths, batch_date, *records):
    write_json_lines(Path(paths.landing, str(batch_date), "events-0000.json"), *records)
    write_json_lines(Path(paths.landing, str(batch_date), "_SUCCESS"))


@pytest.fixture
def load(spark, tmp_path):
    paths = replace(LoadPaths.under(str(tmp_path)), log=f"{tmp_path}/log")
    return QuarantiningEventLoad(
        spark, paths, f"{tmp_path}/quarantine", max_bad_percent=25, now=NOW
    )


def test_event_load_reconciles_line_counts_and_is_idempotent(spark, load):
    null_type_event = event("e1", "2026-09-23", event_type=None)
    deliver(
        load.paths,
        day(22),
        event("e1"),
        event("e1", "2026-09-21"),
        event("e2"),
        null_type_event,
    )
    deliver(load.paths, day(23), event("e3"), event("e4"), "")
    mtimes = []
    for _ in range(2):
        report = load.run_days([day(22), day(23)])
        mtimes.append(get_parquet_mtimes(Path(load.paths.curated)))
    assert (report.published, list(report.held_back), mtimes[0]) == (
        [day(22)],
        [day(23)],
        mtimes[1],
    )
    assert to_multiset(
        event_table(spark, load.paths.curated).read().select("event_id", "event_type")
    ) == to_multiset([("e1", "click"), ("e2", "click")])
    for batch_date, line, reason in (
        (day(22), json.dumps(null_type_event), "null_event_type"),
        (day(23), "", "malformed"),
    ):
        quarantined_df = read_quarantined(spark, f"{load.quarantine}/{batch_date}")
        assert to_multiset(quarantined_df) == to_multiset(
            [(batch_date, "events-0000.json", line, reason)]
        )
    count_columns = [
        f"counts.{name}_lines" for name in ("input", "kept", "superseded", "rejected")
    ]
    assert to_multiset(
        read_run_log(spark, load.paths.log).select(*count_columns)
    ) == to_multiset([(4, 2, 1, 1), (3, 2, 0, 1)])


def test_event_replay_does_not_overwrite_event_resent_in_later_batch(
    spark, load, tmp_path
):
    deliver(load.paths, day(21), event("resent"))
    deliver(
        load.paths,
        day(22),
        *[event(key, event_type=None, eventType="view") for key in ("resent", "lost")],
    )
    deliver(load.paths, day(23), event("resent"))
    load.run_days([day(21), day(22), day(23)])
    curated = event_table(spark, load.paths.curated)
    quarantined_df = read_quarantined(spark, f"{load.quarantine}/{day(22)}")
    first_version, second_version = (
        replay_events(
            quarantined_df,
            curated,
            f"{tmp_path}/replayed",
            {"eventType": "event_type"},
            NOW,
        )
        for _ in range(2)
    )
    assert to_multiset(curated.read().select("event_id", "event_type")) == to_multiset(
        [("resent", "click"), ("lost", "view")]
    )
    assert second_version.changed_since(first_version) == []


def test_interrupted_or_repeated_customer_replay_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    records = [
        (day(21), customer("C1", name="Early")),
        *[
            (day(22), customer(None, name="Recovered", customerId=key))
            for key in ("C1", "C2", "C3")
        ],
        (day(22), customer(None, "soon", customerId="C4")),
        (day(23), customer("C2", "2026-01-01", name="Later")),
    ]
    rows = [
        (line_id, batch_date, "customers.json", json.dumps(record))
        for line_id, (batch_date, record) in enumerate(records)
    ]
    curated, quarantine = (
        VersionedTable(spark, f"{tmp_path}/{name}")
        for name in ("curated", "quarantine")
    )
    for input_rows in (rows[:3], rows):
        load_customer_lines(
            make_df(spark, TABLE_SCHEMAS["customer_lines"], *input_rows),
            curated,
            quarantine,
        )

    def fail_publish(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(quarantine, "publish", fail_publish)
        replay_customers(quarantine, curated, {"customerId": "customer_id"})
    assert to_multiset(quarantine.read()) == to_multiset(
        (*row, "null_key") for row in rows[1:5]
    )
    for _ in range(2):
        replay_customers(quarantine, curated, {"customerId": "customer_id"})
    assert to_multiset(quarantine.read()) == to_multiset([(*rows[4], "bad_timestamp")])
    assert to_multiset(
        curated.read().select("customer_id", "name", "origin")
    ) == to_multiset(
        [
            ("C1", "Recovered", "replay"),
            ("C2", "Later", "load"),
            ("C3", "Recovered", "replay"),
        ]
    )
