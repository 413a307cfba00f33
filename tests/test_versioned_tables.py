"""Tests that versioned tables publish atomically and that published data is immutable."""

from datetime import UTC, datetime

import pytest

from millrace.errors import PublishConflictError
from millrace.plans.retention import apply_retention
from millrace.sources.versioned import PartitionLayout, VersionedTable, read_table
from tests.support import utc_timestamp, to_multiset, get_parquet_mtimes, day, make_df

ROW_SCHEMA = "id string, time timestamp"
DAILY_LAYOUT = PartitionLayout("day", source="time")


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture
def table(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path / "table"), DAILY_LAYOUT)
    versioned_table.overwrite(
        make_df(
            spark,
            ROW_SCHEMA,
            ("a", utc_timestamp(1)),
            ("b", utc_timestamp(2)),
            ("c", None),
        )
    )
    return versioned_table


def test_read_raises_for_unpublished_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()


def test_reads_ignore_drafts_and_are_snapshot_isolated(spark, table):
    draft = table.write(make_df(spark, ROW_SCHEMA, ("z", utc_timestamp(1))))
    snapshot_df = read_table(spark, table.root.path)
    table.publish(draft)
    assert ids(snapshot_df) == ["a", "b", "c"]
    assert ids(table.read()) == ["z"]


def test_publish_raises_conflict_after_concurrent_write(spark, table):
    stale_draft = table.write(make_df(spark, ROW_SCHEMA, ("slow", utc_timestamp(1))))
    VersionedTable(spark, table.root.path).overwrite(
        make_df(spark, ROW_SCHEMA, ("fast", utc_timestamp(1)))
    )
    with pytest.raises(PublishConflictError):
        table.publish(stale_draft)
    assert ids(table.read()) == ["fast"]


def test_write_rejects_rows_outside_replaced_partitions(spark, table):
    with pytest.raises(ValueError, match="not being replaced"):
        table.write(
            make_df(spark, ROW_SCHEMA, ("z", utc_timestamp(2))),
            replacing=["2026-09-01"],
        )


def test_adopted_files_are_not_modified(spark, tmp_path):
    make_df(spark, ROW_SCHEMA, ("a", utc_timestamp(1))).write.parquet(
        str(tmp_path / "old")
    )
    mtimes_before = get_parquet_mtimes(tmp_path / "old")
    table = VersionedTable(spark, str(tmp_path / "new"), DAILY_LAYOUT)
    table.adopt(str(tmp_path / "old"))
    assert to_multiset(table.read()) == to_multiset([("a", utc_timestamp(1), day(1))])
    table.overwrite(table.read())
    assert table.version().partitioned
    assert get_parquet_mtimes(tmp_path / "old") == mtimes_before


def test_unused_folders_lists_paths_not_referenced_by_retained_versions(spark, table):
    superseded_version = table.overwrite(
        make_df(spark, ROW_SCHEMA, ("z", utc_timestamp(9)))
    )
    table.overwrite(make_df(spark, ROW_SCHEMA, ("y", utc_timestamp(9))))
    assert table.unused_folders(keep_versions=3) == []
    assert set(table.unused_folders(keep_versions=1)) == {
        *table.paths(table.version(1)),
        *table.paths(superseded_version),
    }


def test_retention_drops_expired_partitions_without_modifying_data_files(
    spark, table, tmp_path
):
    distant_past = datetime(999, 1, 1, tzinfo=UTC)
    timestamps = [
        distant_past,
        utc_timestamp(1, 23, 59, 59),
        utc_timestamp(2),
        utc_timestamp(30),
        None,
    ]
    table.overwrite(make_df(spark, ROW_SCHEMA, *zip("abcde", timestamps)))
    mtimes_before = get_parquet_mtimes(tmp_path)
    version = apply_retention(table, keep_days=7, today=day(9))
    assert ids(table.read()) == ["c", "d", "e"]
    assert get_parquet_mtimes(tmp_path) == mtimes_before
    assert apply_retention(table, keep_days=7, today=day(9)) == version


def test_retention_requires_daily_partitioning(spark, tmp_path):
    unpartitioned_table = VersionedTable(spark, str(tmp_path))
    unpartitioned_table.overwrite(make_df(spark, ROW_SCHEMA, ("a", utc_timestamp(1))))
    with pytest.raises(ValueError, match="not stored by day"):
        apply_retention(unpartitioned_table, keep_days=7, today=day(9))
