"""Batch jobs that transform landing zone JSON Lines files into refined Parquet."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.feeds import CUSTOMERS, EVENTS
from millrace.plans.contacts import snapshot_customer_files
from millrace.plans.customers import refine_customer_files
from millrace.plans.events import refine_event_files
from millrace.queries import sql_parts as sql
from millrace.queries.defaults import DEFAULT_NOW, LAST_DAY
from millrace.queries.inputs import (
    create_customer_landing_zone,
    create_event_landing_zone,
)
from millrace.sources.dataset import Dataset
from millrace.sources.workspace import new_workspace, scratch


def events_refine_job(
    spark: SparkSession,
    data_dir: str,
    run_date: date = LAST_DAY,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Write all landed events as deduplicated, typed Parquet partitioned by event date; return the standard columns."""
    with scratch(spark, "landing") as landing_dir:
        zone = create_event_landing_zone(Dataset(spark, data_dir), landing_dir.path)
        refined_df = refine_event_files(
            spark, zone.root.path, new_workspace(spark, "events-refined"), run_date, now
        )
    return refined_df.select(*EVENTS.fields, "event_date", "processed_at")


EVENTS_REFINE_JOB_SQL = f"""
SELECT {sql.EVENT_COLUMNS}, event_timestamp::DATE AS event_date, {sql.NOW} AS processed_at
FROM {sql.top_row_per_group(sql.valid_events_sql(sql.EVENT_LINES), "event_id", "event_timestamp, customer_id, event_type")}
"""


def customers_snapshot_job(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Write the latest landed record for each customer ID, without cleaning, as Parquet partitioned by country."""
    with scratch(spark, "landing") as landing_dir:
        zone = create_customer_landing_zone(Dataset(spark, data_dir), landing_dir.path)
        snapshot_df = snapshot_customer_files(
            spark, zone.root.path, new_workspace(spark, "customers-snapshot"), now
        )
    return snapshot_df.select(*CUSTOMERS.fields, "processed_at")


_KEYED_CUSTOMER_LINES = f"{sql.CUSTOMER_LINES} WHERE customer_id IS NOT NULL"

CUSTOMERS_SNAPSHOT_JOB_SQL = f"""
SELECT customer_id, name, email, nullif(country, '') AS country, updated_at, {sql.NOW} AS processed_at
FROM {sql.top_row_per_group(_KEYED_CUSTOMER_LINES, "customer_id", "updated_at, name, email, country")}
"""


def customers_refine_job(
    spark: SparkSession,
    data_dir: str,
    run_date: date = LAST_DAY,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Write each landed customer's latest cleaned record, with audit columns, as Parquet partitioned by country."""
    with scratch(spark, "landing") as landing_dir:
        zone = create_customer_landing_zone(Dataset(spark, data_dir), landing_dir.path)
        return refine_customer_files(
            spark,
            zone.root.path,
            new_workspace(spark, "customers-refined"),
            run_date,
            now,
        )


CUSTOMERS_REFINE_JOB_SQL = f"""
SELECT customer_id, name, email, nullif(country, '') AS country, updated_at,
       DATE '{LAST_DAY}' AS ingestion_date, {sql.NOW} AS processed_at
FROM {sql.top_row_per_group(sql.cleaned_customers_sql(sql.TYPED_CUSTOMER_LINES), "customer_id", "updated_at, name, email, country")}
"""
