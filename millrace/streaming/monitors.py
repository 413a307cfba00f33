"""Streaming monitors for the feeds. Results are independent of arrival order, micro-batch boundaries and restarts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.feeds import CUSTOMERS, EVENTS
from millrace.functions.columns import columns_to_struct
from millrace.functions.times import timestamp_or_now, parse_iso_timestamp
from millrace.operators.cleaning import drop_null_rows
from millrace.operators.frames import union_all
from millrace.plans.events import (
    EVENT_DATE_LAYOUT,
    DELIVERY_DEDUP_ORDER,
    EVENT_DEDUP_ORDER,
)
from millrace.plans.publish import SOURCE_DATE, Merge
from millrace.session import cached
from millrace.sources.versioned import Version, VersionedTable
from millrace.streaming.increments import Increment, StreamRun
from millrace.streaming.ledger import IncrementalAggregateTable

_COUNTED_VERSION_KEY = "counted_version"

# State with one row per day needs few partitions, and each partition adds a commit to every micro-batch.
_DAILY_STATE_PARTITIONS = 4


def quality_metrics(raw_df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Compute row counts, failed check counts and the latest non-future event time per batch, streaming or static."""
    raw_time = F.col("event_timestamp")
    event_time = F.col("time")
    current_time = timestamp_or_now(now)
    failure_conditions = {
        "null_event_ids": F.col("event_id").isNull(),
        "null_customer_ids": F.col("customer_id").isNull(),
        "null_event_types": F.col("event_type").isNull(),
        "null_times": raw_time.isNull(),
        "unreadable_times": raw_time.isNotNull() & event_time.isNull(),
        "future_times": F.col("is_future"),
    }
    return (
        raw_df.withColumn("time", parse_iso_timestamp(raw_time))
        .withColumn("is_future", event_time > current_time)
        .groupBy("batch_date")
        .agg(
            F.count("*").alias("row_count"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ],
            F.max(F.when(~F.col("is_future"), event_time)).alias("newest_event"),
        )
    )


def track_quality_metrics(
    raw_df: DataFrame,
    metrics_table: VersionedTable,
    run: StreamRun,
    now: datetime | None = None,
) -> StreamingQuery:
    """Maintain ``quality_metrics`` in a table. It has one row per day, so each micro-batch overwrites it in full."""

    def publish(batch: Increment) -> None:
        metrics_table.overwrite(batch.rows)

    return run.start(
        quality_metrics(raw_df, now),
        publish,
        mode="complete",
        state_partitions=_DAILY_STATE_PARTITIONS,
    )


def track_daily_counts(
    staged_df: DataFrame,
    events_table: VersionedTable,
    counts_table: VersionedTable,
    run: StreamRun,
) -> StreamingQuery:
    """Maintain ``event_count`` per ``event_date`` and ``event_type``, accounting for redeliveries and corrections.

    The streaming state holds each event's latest record and every date it has arrived with, so a micro-batch reads
    only the affected partitions of the deduplicated ``events_table``. Counts are recomputed rather than adjusted, and
    only for partitions changed since they were last counted. A failure between the two table commits loses no data.
    """
    keyed_df = drop_null_rows(staged_df, [EVENTS.key]).withColumnRenamed(
        "batch_date", SOURCE_DATE
    )
    deliveries_df = EVENT_DATE_LAYOUT.add_to(keyed_df).withColumn(
        "seen_at", F.unix_micros(F.current_timestamp())
    )
    # Ties go to the record seen first, so it is new only if it arrived in the event's most recent micro-batch.
    latest = F.max(
        F.struct(
            columns_to_struct(DELIVERY_DEDUP_ORDER).alias("record"),
            (-F.col("seen_at")).alias("earliness"),
        )
    )
    latest_df = deliveries_df.groupBy(EVENTS.key).agg(
        latest["record"].alias("record"),
        (-latest["earliness"] == F.max("seen_at")).alias("is_new"),
        F.collect_set(EVENT_DATE_LAYOUT.label()).alias("days"),
    )

    def prepare_upsert(changed_df: DataFrame, partitions: list[str]) -> Version:
        updates_df = changed_df.select(EVENTS.key, "record.*").select(*EVENTS.fields)
        return Merge(EVENTS.key, compared=EVENT_DEDUP_ORDER).prepare(
            events_table, updates_df, within=partitions
        )

    def process_batch(batch: Increment) -> None:
        with cached(batch.rows.filter("is_new")) as changed_df:
            # Spark commits state only if the micro-batch is consumed, so collect even if it was already applied.
            partitions = [
                row[0]
                for row in changed_df.select(F.explode("days")).distinct().collect()
            ]
            version = batch.apply_once(
                events_table, lambda _: prepare_upsert(changed_df, partitions)
            )
        batch.apply_once(
            counts_table,
            lambda _: _refresh_daily_counts(events_table, version, counts_table),
        )

    return run.start(latest_df, process_batch, mode="update")


def _refresh_daily_counts(
    events_table: VersionedTable, version: Version, counts_table: VersionedTable
) -> Version:
    base = counts_table.version()
    counted_version = events_table.version(base.notes.get(_COUNTED_VERSION_KEY, 0))
    is_changed = version.layout.label().isin(version.changed_since(counted_version))
    events_df = drop_null_rows(
        events_table.read(version).filter(is_changed), ["event_date"]
    )
    recomputed_df = events_df.groupBy("event_date", "event_type").agg(
        F.count("*").alias("event_count")
    )
    counts_df = (
        recomputed_df.unionByName(counts_table.read(base).filter(~is_changed))
        if base.number
        else recomputed_df
    )
    return counts_table.write(counts_df, base).noting(
        **{_COUNTED_VERSION_KEY: version.number}
    )


def orphan_state_table(spark: SparkSession, path: str) -> IncrementalAggregateTable:
    """Return the state table for ``track_orphan_events``: per customer, event counts by batch and first staged date."""

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(CUSTOMERS.key, "batch_date").agg(
            F.sum("orphan_rows").alias("orphan_rows"),
            F.min("first_staged").alias("first_staged"),
        )

    return IncrementalAggregateTable(VersionedTable(spark, path), aggregate)


def track_orphan_events(
    events_df: DataFrame,
    customers_df: DataFrame,
    known_df: DataFrame,
    state: IncrementalAggregateTable,
    run: StreamRun,
    grace_days: int,
) -> StreamingQuery:
    """Track events whose customer is neither in ``known_df`` nor staged by ``grace_days`` after their batch date.

    Each micro-batch only adds its partial aggregates to ``state``; see ``read_orphans``. A customer's first staged date
    can only move earlier, so resolved events are dropped permanently at each full compaction. Unlike a stream-stream
    join, this needs no watermark and reports the most recent days without delay.
    """
    event_entries_df = events_df.select(
        CUSTOMERS.key, "batch_date", F.lit(1).cast("long").alias("orphan_rows")
    )
    customer_entries_df = customers_df.select(
        CUSTOMERS.key, F.col("ingestion_date").alias("first_staged")
    )

    def prepare(batch: Increment) -> Version:
        return state.prepare(
            batch.rows,
            prune=lambda df: _filter_unresolved_entries(df, known_df, grace_days),
        )

    entries_df = drop_null_rows(
        union_all([event_entries_df, customer_entries_df]), [CUSTOMERS.key]
    )
    return run.start(entries_df, lambda batch: batch.apply_once(state.table, prepare))


def read_orphans(
    state: IncrementalAggregateTable, known_df: DataFrame, grace_days: int
) -> DataFrame:
    """Return ``customer_id, batch_date, orphan_rows`` as of the latest micro-batch of ``track_orphan_events``."""
    entries_df = state.read(
        prune=lambda df: _filter_unresolved_entries(df, known_df, grace_days)
    )
    return drop_null_rows(entries_df, ["orphan_rows"]).drop("first_staged")


def _filter_unresolved_entries(
    entries_df: DataFrame, known_df: DataFrame, grace_days: int
) -> DataFrame:
    """Drop known customers and resolved batches. Each customer has one entry per batch, so the window is not skewed."""
    first_staged = F.min("first_staged").over(Window.partitionBy(CUSTOMERS.key))
    unmatched_df = entries_df.join(
        known_df.select(CUSTOMERS.key), CUSTOMERS.key, "left_anti"
    )
    flagged_df = unmatched_df.withColumn(
        "cleared", first_staged <= F.date_add("batch_date", grace_days)
    )
    return flagged_df.filter(~F.col("cleared").eqNullSafe(True)).drop("cleared")
