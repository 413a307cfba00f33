"""Streaming jobs that process all available input in the data directory and then stop."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.feeds import CUSTOMERS, EVENTS
from millrace.functions.times import day_start
from millrace.plans.events import event_table
from millrace.queries import sql_parts as sql
from millrace.queries.defaults import DEFAULT_NOW
from millrace.queries.inputs import curated_events, create_event_landing_zone
from millrace.sources.dataset import Dataset
from millrace.sources.versioned import VersionedTable
from millrace.sources.workspace import new_workspace, scratch
from millrace.streaming.increments import StreamRun, micro_batch_limit_options
from millrace.streaming.ingest import (
    append_new_events,
    ingest_event_lines,
    latest_customers_table,
    read_appended_events,
    track_latest_customers,
)
from millrace.streaming.monitors import (
    read_orphans,
    orphan_state_table,
    track_daily_counts,
    track_orphan_events,
    track_quality_metrics,
)


def stream_events_ingest(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Validate and upsert events as files arrive, without waiting for success markers; return the curated table."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_workspace(spark, "stream-ingest")
    curated_table = curated_events(dataset, f"{work_dir}/curated")
    with scratch(spark, "landing") as landing_dir:
        lines_df = create_event_landing_zone(dataset, landing_dir.path).stream_lines(
            **micro_batch_limit_options(spark)
        )
        ingest_event_lines(
            lines_df,
            curated_table,
            f"{work_dir}/routed",
            StreamRun(f"{work_dir}/progress"),
            now,
        ).awaitTermination()
    return curated_table.read().select(*EVENTS.fields)


STREAM_EVENTS_INGEST_SQL = f"""
SELECT * FROM {sql.merged_events_sql(sql.top_row_per_group(sql.valid(sql.EVENT_LINES), "event_id", sql.EVENT_RANK_COLUMNS))}
"""


def stream_customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest cleaned record from a stream of out-of-order changes."""
    work_dir = new_workspace(spark, "stream-customers")
    changes_df = Dataset(spark, data_dir).stream(
        "raw_customers", **micro_batch_limit_options(spark)
    )
    table = latest_customers_table(spark, f"{work_dir}/customers")
    track_latest_customers(
        changes_df, table, StreamRun(f"{work_dir}/progress")
    ).awaitTermination()
    return table.read().select(*CUSTOMERS.fields, "seq")


STREAM_CUSTOMERS_UPSERT_SQL = f"""
SELECT {sql.CUSTOMER_COLUMNS}, seq FROM {sql.top_row_per_group(sql.cleaned_customers_sql(sql.RAW_CUSTOMERS), "customer_id", "updated_at, seq")}
"""


def stream_events_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine streaming raw events into an append-only directory, dropping duplicates however late they arrive."""
    work_dir = new_workspace(spark, "stream-dedupe")
    raw_df = Dataset(spark, data_dir).stream(
        "raw_events", **micro_batch_limit_options(spark)
    )
    append_new_events(
        raw_df, f"{work_dir}/events", StreamRun(f"{work_dir}/progress")
    ).awaitTermination()
    return read_appended_events(spark, f"{work_dir}/events")


def stream_quality_metrics(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Maintain running data quality metrics per batch date from the raw event stream."""
    work_dir = new_workspace(spark, "stream-quality")
    raw_df = Dataset(spark, data_dir).stream(
        "raw_events", **micro_batch_limit_options(spark)
    )
    metrics_table = VersionedTable(spark, f"{work_dir}/metrics")
    track_quality_metrics(
        raw_df, metrics_table, StreamRun(f"{work_dir}/progress"), now
    ).awaitTermination()
    return metrics_table.read()


STREAM_QUALITY_METRICS_SQL = f"""
SELECT batch_date, count(*) AS row_count, count(*) - count(event_id) AS null_event_ids,
       count(*) - count(customer_id) AS null_customer_ids, count(*) - count(event_type) AS null_event_types,
       count(*) - count(event_timestamp) AS null_times, count(event_timestamp) - count(happened) AS unreadable_times,
       count(*) FILTER (happened > {sql.NOW}) AS future_times,
       max(happened) FILTER (happened <= {sql.NOW}) AS newest_event
FROM (SELECT *, {sql.parse_iso_timestamp("event_timestamp")} AS happened FROM raw_events) GROUP BY batch_date
"""


def stream_interval_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain streaming event counts per daily window and event type, accounting for late events and corrections."""
    work_dir = new_workspace(spark, "stream-counts")
    staging_df = Dataset(spark, data_dir).stream(
        "staging_events", **micro_batch_limit_options(spark)
    )
    state_table = event_table(spark, f"{work_dir}/events")
    counts_table = VersionedTable(spark, f"{work_dir}/counts")
    track_daily_counts(
        staging_df, state_table, counts_table, StreamRun(f"{work_dir}/progress")
    ).awaitTermination()
    return counts_table.read().select(
        day_start(F.col("event_date")).alias("interval_start"),
        day_start(F.date_add("event_date", 1)).alias("interval_end"),
        "event_type",
        "event_count",
    )


STREAM_INTERVAL_COUNTS_SQL = f"""
SELECT event_timestamp::DATE::TIMESTAMP AS interval_start, (event_timestamp::DATE + 1)::TIMESTAMP AS interval_end,
       event_type, count(*) AS event_count
FROM {sql.LATEST_STAGED_EVENTS} WHERE event_timestamp IS NOT NULL GROUP BY ALL
"""


def stream_orphan_events(
    spark: SparkSession, data_dir: str, grace_days: int = 1
) -> DataFrame:
    """Monitor the event and customer streams and report events with no matching customer within ``grace_days``."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_workspace(spark, "stream-orphans")
    events_df = dataset.stream("staging_events", **micro_batch_limit_options(spark))
    customers_df = dataset.stream(
        "staging_customers", **micro_batch_limit_options(spark)
    )
    state_table = orphan_state_table(spark, f"{work_dir}/ledger")
    run = StreamRun(f"{work_dir}/progress")
    track_orphan_events(
        events_df,
        customers_df,
        dataset["curated_customers"],
        state_table,
        run,
        grace_days,
    ).awaitTermination()
    return read_orphans(state_table, dataset["curated_customers"], grace_days)


STREAM_ORPHAN_EVENTS_SQL = """
SELECT customer_id, batch_date, count(*) AS orphan_rows FROM staging_events e
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM curated_customers)
  AND NOT EXISTS (SELECT 1 FROM staging_customers s
                  WHERE s.customer_id = e.customer_id AND ingestion_date <= batch_date + 1)
GROUP BY ALL
"""
