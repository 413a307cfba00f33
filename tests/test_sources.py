"""Tests for landing zones, datasets, working directories and temporary session config overrides."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from millrace.errors import InputNotReadyError
from millrace.feeds import CUSTOMERS, EVENTS
from millrace.operators.deliveries import delivery_status
from millrace.plans.events import event_table
from millrace.queries.inputs import curated_events
from millrace.session import session_settings
from millrace.sources.dataset import Dataset
from millrace.sources.landing import LandingZone
from millrace.sources.storage import Location
from millrace.sources.workspace import new_workspace, scratch, shared_folder
from tests.support import (
    EVENT_SCHEMA,
    utc_timestamp,
    to_multiset,
    day,
    make_df,
    get_executed_plan,
    write_json_lines,
)


@pytest.fixture
def landing(tmp_path):
    root = tmp_path / "odd name+"
    write_json_lines(root / "2026-09-01" / "a b+c%20.json", "one", "")
    write_json_lines(root / "2026-09-01" / "_SUCCESS")
    write_json_lines(root / "2026-09-02" / "customers.json", "two")
    write_json_lines(root / "2026-09-03" / "customers.json.tmp", "three")
    write_json_lines(root / "2026-02-30" / "_SUCCESS")
    write_json_lines(root / "notes" / "customers.json", "not a day")
    return root


def test_batch_is_complete_when_expected_file_exists(spark, landing):
    event_zone, customer_zone = (
        LandingZone(spark, str(landing), feed) for feed in (EVENTS, CUSTOMERS)
    )
    assert event_zone.days() == [day(1), day(2), day(3)]
    assert (event_zone.complete_days(), customer_zone.complete_days()) == (
        [day(1)],
        [day(2)],
    )
    assert event_zone.delivery(day(1)) == str(landing / "2026-09-01")
    assert customer_zone.delivery(day(2)) == str(
        landing / "2026-09-02" / "customers.json"
    )
    for incomplete_date in (day(3), day(4)):
        with pytest.raises(InputNotReadyError, match="customers.json"):
            customer_zone.delivery(incomplete_date)


def test_lines_derives_metadata_from_path_and_reads_only_requested_dates(
    spark, landing
):
    zone = LandingZone(spark, str(landing), EVENTS)
    lines_df = zone.lines(zone.complete_days())
    assert to_multiset(lines_df) == to_multiset(
        [(day(1), "a b+c%20.json", "one"), (day(1), "a b+c%20.json", "")]
    )
    assert len(lines_df.inputFiles()) == 1


def test_delivery_status_reports_late_incomplete_and_missing_batches(spark, landing):
    zone = LandingZone(spark, str(landing), EVENTS)
    late_mtime = utc_timestamp(2, 4, 0, 1).timestamp()
    os.utime(landing / "2026-09-01" / "_SUCCESS", (late_mtime, late_mtime))
    status_df = delivery_status(
        zone.lines(), zone.listing(), EVENTS, [day(1), day(2), day(4)]
    )
    assert to_multiset(status_df) == to_multiset(
        [
            (day(1), 1, 2, "late"),
            (day(2), 1, 1, "incomplete"),
            (day(4), 0, 0, "missing"),
        ]
    )


def test_restore_round_trips_archived_lines(spark, awkward, tmp_path):
    archived_df = Dataset(spark, awkward)["event_lines"].drop("line_id")
    zone = LandingZone(spark, str(tmp_path / "restored"), EVENTS).restore(
        archived_df, marked_days=[day(2), day(30)]
    )
    assert to_multiset(zone.lines()) == to_multiset(archived_df)
    assert zone.complete_days() == [day(2)]
    listing_df = zone.listing().select("batch_date", "file_name")
    assert to_multiset(listing_df) == to_multiset(
        archived_df.select(*listing_df.columns).distinct()
    ) + to_multiset([(day(2), "_SUCCESS")])


def test_dataset_reads_tables_written_by_load_jobs(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path))
    row = ("e1", "C1", "click", utc_timestamp(1))
    event_table(spark, dataset.path("curated_events")).overwrite(
        make_df(spark, f"{EVENT_SCHEMA}, extra int", (*row, 1))
    )
    assert to_multiset(dataset["curated_events"]) == to_multiset([row])
    assert to_multiset(
        curated_events(dataset, str(tmp_path / "rehearsal")).read()
    ) == to_multiset([(*row, day(1))])


def test_reading_lines_does_not_shuffle(spark, sample_data):
    assert "Exchange" not in get_executed_plan(
        Dataset(spark, sample_data)["event_lines"]
    )


def test_create_fails_if_file_exists(spark, tmp_path):
    file = Location(spark, str(tmp_path)) / "note"
    file.create("först")
    with pytest.raises(FileExistsError):
        file.create("second")
    assert file.read_text() == "först"
    assert Location(spark, str(tmp_path)).names() == ["note"]


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    unrelated_file = Path(
        write_json_lines(Path(new_workspace(spark, "job")) / "kept.json")
    )
    with scratch(spark, "job") as scratch_dir:
        assert scratch_dir.store(spark.range(3)).count() == 3
        assert Path(scratch_dir.path).is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not Path(scratch_dir.path).exists()
    assert unrelated_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_session_settings_are_restored_after_exception(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "made.up": "yes"}
    ):
        assert spark.conf.get("made.up") == "yes"
        raise KeyError
    assert spark.conf.getAll == original_conf
