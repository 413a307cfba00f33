"""Parquet readers and writers. Functions that write a whole table return it read back from the output directory.

Reads pass an explicit schema: an empty result leaves no file to infer it from, and a partition value such as ``01``
would otherwise be inferred as a number.
"""

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from millrace.feeds import MARKER_FILE
from millrace.functions.columns import quoted
from millrace.functions.hashing import hash_bucket
from millrace.operators.cleaning import derive_date
from millrace.session import file_settings
from millrace.sources.storage import Location

# "static" overwrites everything under the path; "dynamic" overwrites only the partitions present in the data.
OverwriteMode = Literal["static", "dynamic"]

# Spark's partition value for nulls and empty strings.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The partition for values that are invalid in a directory name, and the data column that preserves those values.
_FALLBACK_PARTITION = "__UNNAMED__"
_FALLBACK_VALUE_COLUMN = "__partition_value__"

# The name length limit of common file systems, and the characters Spark percent-encodes (3 bytes each) in paths.
_MAX_NAME_BYTES = 255
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]"""

_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def read_parquet(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | None = None,
    **options: str | bool,
) -> DataFrame:
    """Read Parquet files or directories, inferring the schema if none is given."""
    reader = spark.read.options(**options)
    with file_settings(spark):
        df = (reader if schema is None else reader.schema(schema)).load(
            paths, format="parquet"
        )
    # Spark moves partition columns to the end, so restore the schema's column order.
    return (
        df
        if schema is None or df.columns == schema.names
        else df.select(*map(quoted, schema.names))
    )


def write_parquet(
    df: DataFrame,
    path: str,
    by: Sequence[str] = (),
    overwrite: OverwriteMode | None = None,
    **options: str | int,
) -> None:
    """Write ``df`` without repartitioning it. Unless ``overwrite`` is set, the path must not exist."""
    writer = df.write.options(**options).partitionBy(*by)
    if overwrite:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", overwrite)
    with file_settings(df.sparkSession):
        writer.parquet(path)


def write_partitions(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    overwrite: OverwriteMode | None = None,
    **options: str | int,
) -> None:
    """Write ``df`` partitioned by the ``by`` columns, with reasonably sized files.

    Rows are shuffled by partition first, to avoid one small file per task and partition. A rebalance is used rather
    than a repartition because it also splits a skewed partition across multiple tasks.
    """
    write_parquet(df.hint("rebalance", *by), path, by, overwrite, **options)


def bloom_filter_options(column: str) -> dict[str, str | int]:
    """Return Bloom filter write options that let a lookup of a few hundred values skip most non-matching row groups."""
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.fpp#{column}": "0.0001",
        # Parquet picks the smallest sufficient filter per row group, from the maximum size and its successive halves.
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": 2**20,
        f"parquet.bloom.filter.candidates.number#{column}": 6,
        "parquet.block.row.count.limit": 2**18,
    }


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Create or fully overwrite the table at ``path``."""
    write_parquet(df, path, overwrite="static")
    return read_parquet(df.sparkSession, path, df.schema)


def write_partitioned(df: DataFrame, path: str, by: str) -> DataFrame:
    """Overwrite the table, partitioned by a date or numeric column. Spark writes ``_SUCCESS`` on completion."""
    write_partitions(df, path, [by], overwrite="static")
    return read_parquet(df.sparkSession, path, df.schema)


def overwrite_partitions(df: DataFrame, path: str, by: str) -> DataFrame:
    """Overwrite the partitions present in ``df``, leaving all others untouched."""
    write_partitions(df, path, [by], overwrite="dynamic")
    return read_parquet(df.sparkSession, path, df.schema)


def overwrite_day_partition(
    df: DataFrame, path: str, by: str, partition_date: date
) -> DataFrame:
    """Overwrite one date partition with ``df``, without a shuffle and without listing or reading other partitions."""
    written_df = overwrite_table(df.drop(by), f"{path}/{by}={partition_date}")
    return written_df.withColumn(by, F.lit(partition_date)).select(
        *map(quoted, df.columns)
    )


def write_text_partitioned(df: DataFrame, path: str, by: str) -> DataFrame:
    """Like ``write_partitioned``, but for an unvalidated string column. Empty strings are read back as null.

    Each value gets its own partition unless it is invalid in a directory name, which would fail the whole job. Those
    values go to a fallback partition and are stored in an extra column, for ``read_text_partitioned`` to restore.
    """
    spark, value = df.sparkSession, F.col(by)
    is_invalid = _is_invalid_partition_value(spark, value, by)
    sanitized_df = df.withColumn(
        by, F.when(is_invalid, _FALLBACK_PARTITION).otherwise(value)
    )
    write_partitions(
        sanitized_df, path, [by], overwrite="static", **_NO_SUCCESS_MARKER_OPTIONS
    )
    # Only the write reveals whether invalid values exist. Rewrite just their partition, with the extra column.
    if (fallback_dir := Location(spark, path) / f"{by}={_FALLBACK_PARTITION}").exists():
        invalid_df = (
            df.filter(is_invalid).withColumn(_FALLBACK_VALUE_COLUMN, value).drop(by)
        )
        write_parquet(
            invalid_df.hint("rebalance"),
            fallback_dir.path,
            overwrite="static",
            **_NO_SUCCESS_MARKER_OPTIONS,
        )
    (Location(spark, path) / MARKER_FILE).create()
    return read_text_partitioned(spark, path, df.schema)


def read_text_partitioned(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet, restoring any values that ``write_text_partitioned`` routed to the fallback partition."""
    suffix = f"={_FALLBACK_PARTITION}"
    by = next(
        (
            name.removesuffix(suffix)
            for name in Location(spark, path).names(f"*{suffix}")
        ),
        None,
    )
    if by is None or schema and by not in schema.names:
        return read_parquet(spark, path, schema)
    fields = [
        field
        for field in schema or read_parquet(spark, path).schema
        if field.name != _FALLBACK_VALUE_COLUMN
    ]
    stored_df = read_parquet(
        spark,
        path,
        StructType([*fields, StructField(_FALLBACK_VALUE_COLUMN, StringType())]),
    )
    restored_value = F.when(
        F.col(by) == _FALLBACK_PARTITION, F.col(_FALLBACK_VALUE_COLUMN)
    ).otherwise(F.col(by))
    return stored_df.withColumn(by, restored_value).drop(_FALLBACK_VALUE_COLUMN)


def _is_invalid_partition_value(spark: SparkSession, value: Column, by: str) -> Column:
    """Flag values that are too long for a directory name, contain unsupported characters, or are reserved."""
    name_bytes = (
        len(f"{by}=".encode())
        + F.octet_length(value)
        + 2 * F.regexp_count(value, F.lit(_ESCAPED_CHARS_PATTERN))
    )
    supports_utf8_paths = spark._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"
    has_unsupported_chars = value.rlike(
        r"\x00" if supports_utf8_paths else r"[^\x01-\x7F]"
    )
    is_reserved = value.isin(NULL_PARTITION, _FALLBACK_PARTITION) | value.endswith(
        "._COPYING_"
    )
    return (name_bytes > _MAX_NAME_BYTES) | has_unsupported_chars | is_reserved


def write_date_partitioned(
    df: DataFrame, path: str, time_col: str, date_col: str
) -> DataFrame:
    """Overwrite the table, partitioned by ``date_col``, the UTC date of ``time_col``. Nulls get their own partition."""
    return write_partitioned(derive_date(df, time_col, date_col), path, date_col)


def write_clustered(
    df: DataFrame, path: str, time_col: str, date_col: str, cluster_by: Sequence[str]
) -> DataFrame:
    """Like ``write_date_partitioned``, but each date's files are sorted by ``cluster_by`` and cover disjoint ranges.

    Lookups can then use Parquet min/max statistics to skip the other files in the partition.
    """
    sort_cols = [date_col, *cluster_by]
    clustered_df = (
        derive_date(df, time_col, date_col)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    write_parquet(
        clustered_df, path, [date_col], overwrite="static", maxRecordsPerFile=0
    )
    return read_parquet(df.sparkSession, path, clustered_df.schema)


def write_hash_partitioned(
    df: DataFrame, path: str, key: str, slices: int
) -> DataFrame:
    """Overwrite the table, partitioned by ``slice_number``, a hash bucket that depends only on the key.

    All rows for a key land in the same partition, but a skewed partition is split across multiple tasks and files.
    """
    return write_partitioned(
        df.withColumn("slice_number", hash_bucket(F.col(key), slices)),
        path,
        "slice_number",
    )


def file_number() -> Column:
    """Return the part number from the name of each row's source file."""
    return F.split_part(F.col("_metadata.file_name"), F.lit("-"), F.lit(2)).cast("int")
