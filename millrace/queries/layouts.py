"""Queries that reduce the data scanned: partitioning, clustering, retention and data interval filtering."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.feeds import EVENTS
from millrace.operators.frames import union_with_label
from millrace.operators.periods import data_interval, filter_interval
from millrace.plans.compaction import check_file_sizes, list_table_files
from millrace.plans.customers import PUBLISHED_COLUMNS
from millrace.plans.events import event_table
from millrace.plans.retention import apply_retention
from millrace.queries import sql_parts as sql
from millrace.queries.defaults import DEFAULT_NOW
from millrace.sources.dataset import TABLE_SCHEMAS, Dataset
from millrace.sources.parquet import (
    file_number,
    write_clustered,
    write_date_partitioned,
    write_hash_partitioned,
)
from millrace.sources.workspace import new_workspace


def customers_day_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write curated customers partitioned by last update date, so that date filters can prune partitions."""
    customers_df = Dataset(spark, data_dir)["curated_customers"].select(
        *PUBLISHED_COLUMNS
    )
    return write_date_partitioned(
        customers_df,
        new_workspace(spark, "customers-by-day"),
        "updated_at",
        "updated_date",
    )


CUSTOMERS_DAY_PARTITIONED_SQL = f"""
SELECT customer_id, name, email, updated_at, updated_at::DATE AS updated_date FROM {sql.CURATED_CUSTOMERS}
"""


def customers_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write curated customers partitioned by update date and clustered by ID and country.

    Returns each row with its file number and position in that file.
    """
    customers_df = Dataset(spark, data_dir)["curated_customers"].drop("email")
    path = new_workspace(spark, "customers-clustered")
    clustered_df = write_clustered(
        customers_df, path, "updated_at", "updated_date", ["customer_id", "country"]
    )
    return clustered_df.withColumns(
        {"file_number": file_number(), "row_position": F.col("_metadata.row_index")}
    )


def events_spread_by_customer(
    spark: SparkSession, data_dir: str, slices: int = 200
) -> DataFrame:
    """Write raw events hash-partitioned by customer and return each customer's partition number and row count."""
    events_df = Dataset(spark, data_dir)["raw_events"]
    partitioned_df = write_hash_partitioned(
        events_df, new_workspace(spark, "events-sliced"), "customer_id", slices
    )
    return partitioned_df.groupBy("customer_id", "slice_number").agg(
        F.count("*").alias("event_rows")
    )


def small_files_check(
    spark: SparkSession, data_dir: str, target_bytes: int = 128 * 2**20
) -> DataFrame:
    """Check each table in ``data_dir`` for partitions with too many small files, without reading any rows."""
    dataset = Dataset(spark, data_dir)
    files_df = union_with_label(
        {name: list_table_files(spark, dataset.path(name)) for name in TABLE_SCHEMAS},
        "table_name",
    )
    return check_file_sizes(files_df, target_bytes, by=["table_name"])


def events_retention(
    spark: SparkSession,
    data_dir: str,
    keep_days: int = 60,
    today: date = DEFAULT_NOW.date(),
) -> DataFrame:
    """Write curated events partitioned by date, drop partitions past the retention period and return the rest."""
    table = event_table(spark, new_workspace(spark, "events-retention"))
    table.overwrite(Dataset(spark, data_dir)["curated_events"])
    return table.read(apply_retention(table, keep_days, today))


EVENTS_RETENTION_SQL = f"""
SELECT {sql.EVENT_COLUMNS}, event_timestamp::DATE AS event_date FROM {sql.CURATED_EVENTS}
WHERE event_timestamp IS NULL OR event_timestamp >= TIMESTAMP '2026-07-30'
"""


def events_data_interval(
    spark: SparkSession, data_dir: str, run_date: date = date(2026, 9, 25)
) -> DataFrame:
    """Return staged events whose event time falls in the run's data interval, regardless of batch date."""
    staged_df = Dataset(spark, data_dir)["staging_events"].select(
        *EVENTS.fields, "batch_date"
    )
    return filter_interval(staged_df, "event_timestamp", *data_interval(run_date))


EVENTS_DATA_INTERVAL_SQL = f"""
SELECT {sql.EVENT_COLUMNS}, batch_date FROM {sql.STAGING_EVENTS} WHERE event_timestamp::DATE = DATE '2026-09-25'
"""
