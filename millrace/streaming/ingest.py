"""Streaming ingestion jobs. Results are independent of arrival order, micro-batch boundaries and restarts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.feeds import CUSTOMERS, EVENTS
from millrace.functions.columns import columns_to_struct
from millrace.operators.cleaning import derive_date
from millrace.operators.dedupe import latest_per_key
from millrace.plans.customers import VERSION_ORDER, clean_customers
from millrace.plans.events import (
    EVENT_DEDUP_ORDER,
    MERGE_LATEST_DELIVERY,
    get_latest_events,
    parse_valid_events,
)
from millrace.plans.quarantine import quarantine_event_lines
from millrace.sources.parquet import read_parquet, write_partitions
from millrace.sources.storage import Location
from millrace.sources.versioned import Version, VersionedTable
from millrace.streaming.increments import Increment, StreamRun
from millrace.streaming.ledger import IncrementalAggregateTable

_APPENDED_EVENTS_SCHEMA = "event_id string, customer_id string, event_type string, event_timestamp timestamp, event_date date"


def ingest_event_lines(
    lines_df: DataFrame,
    curated_table: VersionedTable,
    routed_path: str,
    run: StreamRun,
    now: datetime | None = None,
) -> StreamingQuery:
    """Validate incoming lines and upsert the valid events into the curated table.

    Each micro-batch writes its valid and quarantined lines to its own directory under ``routed_path``, overwritten on
    replay. The table tracks each row's source batch, so an out-of-order file cannot overwrite a later batch. Only date
    partitions with changed rows are rewritten.
    """

    def prepare(batch: Increment) -> Version:
        valid_df = quarantine_event_lines(
            batch.rows, f"{routed_path}/increment={batch.number}", now
        ).valid
        return MERGE_LATEST_DELIVERY.prepare(curated_table, get_latest_events(valid_df))

    return run.start(lines_df, lambda batch: batch.apply_once(curated_table, prepare))


def latest_customers_table(spark: SparkSession, path: str) -> IncrementalAggregateTable:
    """Return the table maintained by ``track_latest_customers``. Its ``read`` returns one row per customer."""
    return IncrementalAggregateTable(
        VersionedTable(spark, path),
        lambda df: latest_per_key(df, [CUSTOMERS.key], VERSION_ORDER),
    )


def track_latest_customers(
    versions_df: DataFrame, target: IncrementalAggregateTable, run: StreamRun
) -> StreamingQuery:
    """Maintain each customer's latest cleaned version in ``target``. A stale version never replaces a newer one."""

    def prepare(batch: Increment) -> Version:
        return target.prepare(
            clean_customers(batch.rows).select(*CUSTOMERS.fields, "seq")
        )

    return run.start(versions_df, lambda batch: batch.apply_once(target.table, prepare))


def append_new_events(
    raw_df: DataFrame, output_path: str, run: StreamRun
) -> StreamingQuery:
    """Deduplicate the stream, appending each event to ``output_path`` when first seen, partitioned by event date.

    Seen IDs are kept in aggregation state, so cost scales with the micro-batch rather than the history. Streaming
    ``dropDuplicates`` would send all duplicates of an ID to one task; an aggregation combines them before the shuffle.
    An ID is new if all its occurrences have the same micro-batch timestamp, which Spark preserves on replay.
    """
    events_df = parse_valid_events(raw_df).withColumn("seen_at", F.current_timestamp())
    deduped_df = events_df.groupBy(EVENTS.key).agg(
        F.max(columns_to_struct(EVENT_DEDUP_ORDER)).alias("event"),
        (F.min("seen_at") == F.max("seen_at")).alias("is_new"),
    )

    def process_batch(batch: Increment) -> None:
        new_df = (
            batch.rows.filter("is_new")
            .select(EVENTS.key, "event.*")
            .select(*EVENTS.fields)
        )
        output_df = derive_date(new_df, "event_timestamp", "event_date").withColumn(
            "increment", F.lit(batch.number)
        )
        write_partitions(
            output_df, output_path, ["event_date", "increment"], overwrite="dynamic"
        )

    return run.start(deduped_df, process_batch, mode="update")


def read_appended_events(spark: SparkSession, output_path: str) -> DataFrame:
    """Read all events written so far by ``append_new_events``."""
    paths = [output_path] if Location(spark, output_path).exists() else []
    return read_parquet(spark, paths, StructType.fromDDL(_APPENDED_EVENTS_SCHEMA))
