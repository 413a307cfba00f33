"""Detect and compact tables with too many small files. Each partition is evaluated independently."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.columns import total
from millrace.session import session_settings
from millrace.sources.parquet import read_parquet, write_parquet
from millrace.sources.storage import Location, file_metadata
from millrace.sources.versioned import PartitionLayout, Version, VersionedTable

# Keep partition values as strings, so that a directory named 01 is not rewritten as 1.
_DISABLE_PARTITION_TYPE_INFERENCE = {
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
}


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return ``path, folder, length`` for every data file at or below ``paths``, without opening any files."""
    return file_metadata(spark, paths).select(
        "path", F.regexp_replace("path", "/[^/]*$", "").alias("folder"), "length"
    )


def list_table_files(spark: SparkSession, path: str) -> DataFrame:
    """Run ``list_files`` on a plain Parquet dataset or the latest version of a versioned table."""
    table = VersionedTable(spark, path)
    return list_files(spark, table.paths(table.version()) if table.exists() else [path])


def check_file_sizes(
    files_df: DataFrame, target_bytes: int, by: Sequence[str] = ()
) -> DataFrame:
    """Summarize ``list_files`` output per ``by`` group. A partition is fragmented above twice its target file count."""
    partitions_df = files_df.groupBy(*by, "folder").agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )
    target_file_count = F.ceil(F.col("bytes") / target_bytes)
    summary_df = partitions_df.groupBy(*by).agg(
        F.count("*").alias("partitions"),
        total("files").alias("file_count"),
        total("bytes").alias("total_bytes"),
        total(target_file_count).alias("files_needed"),
        F.count_if(F.col("files") > 2 * target_file_count).alias(
            "fragmented_partitions"
        ),
    )
    return summary_df.withColumn("passed", F.col("fragmented_partitions") == 0)


def compact_files(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    max_files: int | None = None,
) -> DataFrame:
    """Copy a table into fewer, larger files, preserving its partitioning. ``target_path`` must not exist.

    With ``max_files``, input splits are coalesced without a shuffle, and no partition gets more files than that.
    Otherwise ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` determines the file count; use this for large tables.
    """
    table = VersionedTable(spark, source_path)
    if table.exists():
        layout = table.version().layout
        df = table.read()
        partition_cols = [layout.column] if layout else []
    else:
        with session_settings(spark, _DISABLE_PARTITION_TYPE_INFERENCE):
            df, partition_cols = read_parquet(
                spark, source_path, mergeSchema=True
            ), _partition_columns(Location(spark, source_path))
    compacted_df = (
        df.hint("rebalance", *partition_cols)
        if max_files is None
        else df.coalesce(max_files)
    )
    write_parquet(compacted_df, target_path, partition_cols, maxRecordsPerFile=0)
    return read_parquet(spark, target_path, df.schema)


def compact_partitions(table: VersionedTable, rows_per_file: int) -> list[str]:
    """Compact fragmented date partitions into the fewest files ``rows_per_file`` allows, and return their labels.

    Other partitions are untouched. The commit is atomic: readers see the old files until all new ones are written, so
    an interrupted compaction leaves the table unchanged. If no partition is fragmented, no version is published.
    """
    base_version = table.version()
    if not base_version.partitioned:
        raise ValueError(f"{table.root.path} is not stored by day")
    fragmented = _find_fragmented_partitions(table, base_version, rows_per_file)
    if fragmented:
        df = table.read_located(
            base_version.successor(
                without=base_version.folders.keys() - set(fragmented)
            )
        )
        repartitioned_df = _repartition_by_output_file(
            df, base_version.layout, fragmented, rows_per_file
        ).select(*base_version.schema.names)
        table.publish(
            table.write(
                repartitioned_df,
                base_version,
                replacing=fragmented,
                rows_per_file=rows_per_file,
            )
        )
    return sorted(fragmented)


def _partition_columns(folder: Location) -> list[str]:
    partition_dir = (
        next(iter(folder.names("*=*")), None) if folder.file_size() is None else None
    )
    return (
        [partition_dir.partition("=")[0], *_partition_columns(folder / partition_dir)]
        if partition_dir
        else []
    )


def _partition_label(folder: Column) -> Column:
    return F.substring_index(folder, "=", -1).alias("label")


def _find_fragmented_partitions(
    table: VersionedTable, version: Version, rows_per_file: int
) -> dict[str, int]:
    """Map the label of each partition with too many files to its target file count.

    File counts come from the listing, so empty files are included. Row counts come from the Parquet footers.
    """
    file_counts = (
        list_files(table.spark, table.paths(version))
        .groupBy(_partition_label(F.col("folder")))
        .count()
        .collect()
    )
    row_counts = dict(
        table.read(version).groupBy(version.layout.label()).count().collect()
    )
    labels = sorted(
        label
        for label, count in file_counts
        if (count - 1) * rows_per_file >= row_counts.get(label, 0)
    )
    return {label: -(-row_counts.get(label, 0) // rows_per_file) for label in labels}


def _repartition_by_output_file(
    df: DataFrame,
    layout: PartitionLayout,
    target_file_counts: Mapping[str, int],
    rows_per_file: int,
) -> DataFrame:
    """Repartition to one task per output file, numbering rows from per-file offsets to avoid sorting each partition.

    No task gets more than ``rows_per_file`` rows, regardless of table, partition or input file size.
    """
    *task_offsets, num_tasks = accumulate(target_file_counts.values(), initial=0)
    task_offset = F.map_from_arrays(
        F.lit(list(target_file_counts)), F.lit(task_offsets)
    )[layout.label()]
    row_offset = F.sum("count").over(
        Window.partitionBy(layout.column).orderBy("_file")
    ) - F.col("count")
    row_counts_df = df.groupBy(layout.column, "_file").count()
    offsets_df = row_counts_df.select(
        "_file", row_offset.alias("_start"), task_offset.alias("_first_task")
    )
    task_id = F.col("_first_task") + F.floor(
        (F.col("_start") + F.col("_row")) / rows_per_file
    )
    # Broadcast explicitly: Spark cannot tell there is only one offset per file, and would shuffle all rows by file.
    return df.join(F.broadcast(offsets_df), "_file").repartitionById(
        num_tasks or 1, task_id.cast("int")
    )
