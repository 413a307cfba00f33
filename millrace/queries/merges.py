"""Queries that merge staging into the curated tables, preview merges and reload staging partitions."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.feeds import CUSTOMERS, EVENTS, Feed
from millrace.operators.merge import preview_merges
from millrace.plans.customers import (
    PUBLISHED_COLUMNS,
    publish_staged_customers,
    restage_customers,
    upsert_newer_customers,
)
from millrace.plans.events import event_table, refresh_event_partitions, upsert_events
from millrace.plans.publish import (
    SOURCE_DATE,
    partition_changes,
    read_with_merge_actions,
    read_with_source_date,
)
from millrace.queries import sql_parts as sql
from millrace.queries.defaults import DEFAULT_NOW, FIRST_DAY
from millrace.queries.inputs import curated_customers, curated_events
from millrace.sources.dataset import Dataset
from millrace.sources.parquet import write_partitions
from millrace.sources.workspace import new_workspace


def events_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all staged events by ID and return the curated table with each row's merge action."""
    dataset = Dataset(spark, data_dir)
    curated = curated_events(dataset, new_workspace(spark, "events-upsert"))
    version = upsert_events(dataset["staging_events"], curated, trace=True)
    return read_with_merge_actions(curated, version).select(*EVENTS.fields, "action")


_EVENT_ACTION = """CASE WHEN s.event_id IS NULL THEN 'untouched' WHEN t.event_id IS NULL THEN 'inserted'
    ELSE 'updated' END AS action"""

EVENTS_UPSERT_SQL = (
    f"SELECT * FROM {sql.merged_events_sql(sql.LATEST_STAGED_EVENTS, _EVENT_ACTION)}"
)


def events_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving and corrected events into a date-partitioned table.

    Returns each partition's change counts and whether it was rewritten.
    """
    dataset = Dataset(spark, data_dir)
    curated = event_table(spark, new_workspace(spark, "events-refresh"))
    curated.overwrite(dataset["curated_events"])
    return partition_changes(
        curated, refresh_event_partitions(dataset["staging_events"], curated)
    )


EVENTS_PARTITION_REFRESH_SQL = f"""
WITH earlier AS (SELECT *, event_timestamp::DATE AS day FROM {sql.CURATED_EVENTS}),
later AS (SELECT *, event_timestamp::DATE AS day FROM {sql.merged_events_sql(sql.LATEST_STAGED_EVENTS)})
SELECT coalesce(e.day, l.day) AS event_date, count(e.event_id) AS rows_before, count(l.event_id) AS rows_after,
       count(*) - rows_before AS added, count(*) - rows_after AS removed,
       count(*) FILTER (e.event_id = l.event_id AND e IS DISTINCT FROM l) AS altered,
       added + removed + altered > 0 AS rewritten
FROM earlier e FULL JOIN later l ON e.event_id = l.event_id AND e.day IS NOT DISTINCT FROM l.day
GROUP BY event_date
"""


def customers_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish staged customers, skipping daily batches that fail their quality checks, and return the curated table."""
    dataset = Dataset(spark, data_dir)
    curated = curated_customers(dataset, new_workspace(spark, "customers-gated"))
    publish_staged_customers(dataset["staging_customers"], curated)
    return read_with_source_date(curated).select(*CUSTOMERS.fields, SOURCE_DATE)


_LATEST_PASSING_CUSTOMERS = sql.top_row_per_group(
    f"""{sql.STAGING_CUSTOMERS} WHERE ingestion_date IN (
        SELECT ingestion_date FROM staging_customers GROUP BY ALL HAVING count(DISTINCT customer_id) = count(*))""",
    "customer_id",
    "ingestion_date",
)

CUSTOMERS_GATED_PUBLISH_SQL = f"""
SELECT {sql.CUSTOMER_COLUMNS}, source_date
FROM {sql.merged_customers_sql(_LATEST_PASSING_CUSTOMERS, "t.country", "s.ingestion_date AS source_date")}
"""


def customers_upsert_if_newer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged customers, ignoring stale versions, and return the curated table with each row's merge action."""
    dataset = Dataset(spark, data_dir)
    curated = curated_customers(dataset, new_workspace(spark, "customers-newer"))
    version = upsert_newer_customers(dataset["staging_customers"], curated, trace=True)
    return read_with_merge_actions(curated, version).select(*CUSTOMERS.fields, "action")


_NEWEST_STAGED_CUSTOMERS = sql.top_row_per_group(
    f"{sql.STAGING_CUSTOMERS} WHERE customer_id IS NOT NULL",
    "customer_id",
    "updated_at, ingestion_date, name, email",
)

CUSTOMERS_UPSERT_IF_NEWER_SQL = f"""
WITH pairs AS (
    SELECT customer_id, s, t,
           CASE WHEN s.customer_id IS NULL THEN 'untouched' WHEN t.customer_id IS NULL THEN 'inserted'
                WHEN s.updated_at IS NOT NULL AND (t.updated_at IS NULL OR t.updated_at < s.updated_at) THEN 'updated'
                ELSE 'stale' END AS action, action IN ('inserted', 'updated') AS applied
    FROM {sql.CURATED_CUSTOMERS} t FULL JOIN {_NEWEST_STAGED_CUSTOMERS} s USING (customer_id)
)
SELECT customer_id, if(applied, s.name, t.name) AS name, if(applied, s.email, t.email) AS email, t.country,
       if(applied, s.updated_at, t.updated_at) AS updated_at, action
FROM pairs
"""


def customers_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: count the rows each staged batch would insert, update, roll back or overwrite with null values."""
    dataset = Dataset(spark, data_dir)
    staged_df = dataset["staging_customers"].select(
        *PUBLISHED_COLUMNS, "ingestion_date"
    )
    return preview_merges(
        dataset["curated_customers"],
        staged_df,
        CUSTOMERS.key,
        "ingestion_date",
        "updated_at",
    )


def events_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run: count the new, already published and corrected events in each staged batch."""
    dataset = Dataset(spark, data_dir)
    staged_df = dataset["staging_events"].select(*EVENTS.fields, "batch_date")
    return preview_merges(
        dataset["curated_events"],
        staged_df,
        EVENTS.key,
        "batch_date",
        "event_timestamp",
    )


def _merge_preview_sql(feed: Feed, date_col: str, value_cols: Sequence[str]) -> str:
    unchanged_condition = " AND ".join(
        f"s.{name} IS NOT DISTINCT FROM t.{name}" for name in value_cols
    )
    null_overwrite_condition = " OR ".join(
        f"s.{name} IS NULL AND t.{name} IS NOT NULL" for name in value_cols
    )
    return f"""
WITH outcomes AS (
    SELECT {date_col}, {feed.key} AS id, s.{feed.time_field} < t.{feed.time_field} AS older, {null_overwrite_condition} AS erases,
           CASE WHEN id IS NULL THEN 'null' WHEN count(*) OVER (PARTITION BY {date_col}, {feed.key}) > 1 THEN 'ambiguous'
                WHEN t.{feed.key} IS NULL THEN 'insert' WHEN {unchanged_condition} THEN 'same' ELSE 'update' END AS outcome
    FROM staging_{feed.name} s LEFT JOIN curated_{feed.name} t USING ({feed.key})
)
SELECT {date_col}, count(*) FILTER (outcome = 'null') AS null_key_rows,
       count(DISTINCT id) FILTER (outcome = 'ambiguous') AS ambiguous_ids,
       count(*) FILTER (outcome = 'insert') AS inserts, count(*) FILTER (outcome = 'same') AS unchanged,
       count(*) FILTER (outcome = 'update') AS updates, count(*) FILTER (outcome = 'update' AND older) AS rollbacks,
       count(*) FILTER (outcome = 'update' AND erases) AS erasures
FROM outcomes GROUP BY {date_col}
"""


CUSTOMERS_MERGE_PREVIEW_SQL = _merge_preview_sql(
    CUSTOMERS, "ingestion_date", ["name", "email", "updated_at"]
)
EVENTS_MERGE_PREVIEW_SQL = _merge_preview_sql(
    EVENTS, "batch_date", ["customer_id", "event_type", "event_timestamp"]
)


def staging_date_reload(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_DAY,
    last: date = date(2026, 9, 3),
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Rebuild only the customer staging partitions in a date range from raw data and return the full staging table."""
    dataset = Dataset(spark, data_dir)
    staging_path = new_workspace(spark, "customers-staging")
    write_partitions(dataset["staging_customers"], staging_path, ["ingestion_date"])
    return restage_customers(dataset["raw_customers"], staging_path, first, last, now)


STAGING_DATE_RELOAD_SQL = f"""
WITH reloaded AS (
    SELECT {sql.CUSTOMER_COLUMNS}, batch_date AS ingestion_date, {sql.NOW} AS processed_at
    FROM {sql.top_row_per_group(sql.cleaned_customers_sql(sql.RAW_CUSTOMERS), "batch_date, customer_id", "updated_at, seq")}
    WHERE batch_date BETWEEN DATE '{FIRST_DAY}' AND DATE '2026-09-03'
)
SELECT * FROM reloaded
UNION ALL
SELECT * FROM {sql.STAGING_CUSTOMERS} WHERE ingestion_date NOT IN (SELECT ingestion_date FROM reloaded)
"""
