"""Tests that fragmented tables are detected from file listings alone and that compaction preserves the data."""

import os
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from millrace.plans.compaction import (
    check_file_sizes,
    compact_files,
    compact_partitions,
    list_table_files,
)
from millrace.queries.layouts import small_files_check
from millrace.session import session_settings
from millrace.sources.dataset import TABLE_SCHEMAS, Dataset
from millrace.sources.versioned import PartitionLayout, VersionedTable
from tests.support import (
    LARGE_DATA_CONF,
    make_arrow_table,
    utc_timestamp,
    to_multiset,
    get_parquet_mtimes,
    day,
    make_df,
    get_executed_plan,
    stop_before_publishing,
)

ROW_SCHEMA = "id int, time timestamp"
DAILY_LAYOUT = PartitionLayout("day", source="time")


def write_parquet_files(directory, timestamp, *row_counts):
    directory.mkdir(parents=True)
    for file_index, row_count in enumerate(row_counts):
        pq.write_table(
            make_arrow_table(
                ROW_SCHEMA, [(row_id, timestamp) for row_id in range(row_count)]
            ),
            directory / f"{file_index}.parquet",
        )


def run_file_size_check(spark, path):
    return (
        check_file_sizes(list_table_files(spark, str(path)), target_bytes=2**20)
        .select("file_count", "passed")
        .first()
    )


def compact_and_capture_partitions(table, rows_per_file):
    """Compact the table and return the DataFrame passed to ``write``, so its partitioning can be inspected."""
    with patch.object(table, "write", wraps=table.write) as write_spy:
        compact_partitions(table, rows_per_file)
    return write_spy.call_args.args[0]


def test_file_size_check_counts_empty_files(spark, tmp_path):
    write_parquet_files(tmp_path / "table", utc_timestamp(1), 10, *[0] * 200)
    assert run_file_size_check(spark, tmp_path / "table") == (201, False)


def test_file_size_check_passes_with_one_file_per_partition(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/table", DAILY_LAYOUT)
    rows = [(i, utc_timestamp(i)) for i in range(1, 10)]
    for _ in range(2):
        table.overwrite(make_df(spark, ROW_SCHEMA, *rows))
    assert run_file_size_check(spark, tmp_path / "table") == (9, True)
    assert to_multiset(
        compact_files(spark, f"{tmp_path}/table", f"{tmp_path}/copy")
    ) == to_multiset(table.read())


def test_small_files_check_reports_on_disk_sizes(spark, awkward):
    file_sizes = {
        name: os.path.getsize(f"{awkward}/{name}.parquet") for name in TABLE_SCHEMAS
    }
    assert to_multiset(small_files_check(spark, awkward)) == to_multiset(
        (name, 1, 1, size, 1, 0, True) for name, size in file_sizes.items()
    )


@pytest.mark.parametrize(("max_files", "expected_files"), [(3, 3), (None, 1)])
def test_compaction_reduces_file_count_and_preserves_data(
    spark, awkward, tmp_path, max_files, expected_files
):
    events_df = Dataset(spark, awkward)["raw_events"].limit(40)
    source_dir = tmp_path / "small"
    events_df.write.option("maxRecordsPerFile", 2).parquet(str(source_dir))
    original_mtimes = get_parquet_mtimes(source_dir)
    assert run_file_size_check(spark, source_dir) == (20, False)

    compacted_df = compact_files(
        spark, str(source_dir), str(tmp_path / "large"), max_files
    )
    assert to_multiset(compacted_df) == to_multiset(events_df)
    assert len(get_parquet_mtimes(tmp_path / "large")) == expected_files
    with pytest.raises(AnalysisException, match="already exists"):
        compact_files(spark, str(source_dir), str(source_dir), max_files)
    assert get_parquet_mtimes(source_dir) == original_mtimes


def test_compaction_preserves_partition_directory_names(spark, tmp_path):
    partitions = [
        "day=2026-09-01/zone=01",
        "day=2026-09-01/zone=02",
        "day=2026-09-02/zone=01",
    ]
    for partition in partitions:
        write_parquet_files(tmp_path / "small" / partition, None, 1, 2, 3)
    assert compact_files(spark, f"{tmp_path}/small", f"{tmp_path}/large").count() == 18
    assert (
        sorted(
            file.rpartition("/")[0] for file in get_parquet_mtimes(tmp_path / "large")
        )
        == partitions
    )


def test_compaction_is_atomic_and_rewrites_only_fragmented_partitions(spark, tmp_path):
    write_parquet_files(
        tmp_path / "appended/day=2026-09-01", utc_timestamp(1), 9, 1, 8, 4
    )
    write_parquet_files(tmp_path / "appended/day=2026-09-02", utc_timestamp(2), 6, 5)
    write_parquet_files(
        tmp_path / "appended/day=__HIVE_DEFAULT_PARTITION__", None, 10, 0
    )
    table = VersionedTable(spark, f"{tmp_path}/table", DAILY_LAYOUT)
    original_mtimes = get_parquet_mtimes(tmp_path / "appended")
    original_version = table.adopt(f"{tmp_path}/appended")
    original_rows = to_multiset(table.read())
    with stop_before_publishing():
        compact_partitions(table, rows_per_file=10)
    assert table.version() == original_version

    assert compact_partitions(table, rows_per_file=10) == [
        "2026-09-01",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    row_counts_df = (
        table.read_located(table.version())
        .groupBy("day", "_file")
        .count()
        .drop("_file")
    )
    assert to_multiset(row_counts_df) == to_multiset(
        [(day(1), 10), (day(1), 10), (day(1), 2), (day(2), 6), (day(2), 5), (None, 10)]
    )
    assert (to_multiset(table.read()), get_parquet_mtimes(tmp_path / "appended")) == (
        original_rows,
        original_mtimes,
    )
    assert compact_partitions(table, rows_per_file=10) == []


def test_write_tasks_do_not_exceed_rows_per_file(spark, tmp_path):
    write_parquet_files(
        tmp_path / "appended/day=2026-09-01", utc_timestamp(1), 100, *[1] * 13
    )
    write_parquet_files(tmp_path / "appended/day=2026-09-02", utc_timestamp(2), 25)
    write_parquet_files(tmp_path / "appended/day=2026-09-03", utc_timestamp(3), 0, 0)
    write_parquet_files(tmp_path / "appended/day=2026-09-04", utc_timestamp(4), 7, 7, 6)
    write_parquet_files(
        tmp_path / "appended/day=__HIVE_DEFAULT_PARTITION__", None, 5, 5, 5
    )
    table = VersionedTable(spark, f"{tmp_path}/table", DAILY_LAYOUT)
    original_rows = to_multiset(table.read(table.adopt(f"{tmp_path}/appended")))
    rows_per_task = to_multiset(
        compact_and_capture_partitions(table, rows_per_file=10).select(
            F.spark_partition_id()
        )
    )
    assert sorted(rows_per_task.values()) == [3, 5, *[10] * 14]
    assert (to_multiset(table.read()), len(get_parquet_mtimes(tmp_path / "table"))) == (
        original_rows,
        16,
    )


def test_compaction_does_not_shuffle_by_source_file(spark, tmp_path):
    write_parquet_files(
        tmp_path / "appended/day=2026-09-01", utc_timestamp(1), 25, 1, 1, 1
    )
    table = VersionedTable(spark, f"{tmp_path}/table", DAILY_LAYOUT)
    table.adopt(f"{tmp_path}/appended")
    with session_settings(spark, LARGE_DATA_CONF):
        assert "hashpartitioning(_file" not in get_executed_plan(
            compact_and_capture_partitions(table, rows_per_file=10)
        )


def test_compaction_drops_partition_with_only_empty_files(spark, tmp_path):
    write_parquet_files(tmp_path / "appended/day=2026-09-01", utc_timestamp(1), 0, 0)
    write_parquet_files(tmp_path / "appended/day=2026-09-02", utc_timestamp(2), 3)
    table = VersionedTable(spark, f"{tmp_path}/table", DAILY_LAYOUT)
    original_rows = to_multiset(table.read(table.adopt(f"{tmp_path}/appended")))
    assert compact_partitions(table, rows_per_file=10) == ["2026-09-01"]
    assert (to_multiset(table.read()), list(table.version().folders)) == (
        original_rows,
        ["2026-09-02"],
    )
