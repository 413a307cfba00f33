"""End-to-end pipeline for both feeds: quarantine, deduplicate, join events to customers, validate and publish."""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.feeds import CUSTOMERS, EVENTS
from millrace.functions.columns import first_match
from millrace.operators.cleaning import require_columns
from millrace.operators.gate import check_not_null, check_unique, quality_gate
from millrace.operators.skew import compute_salt_buckets
from millrace.plans.customers import get_latest_customers
from millrace.plans.enrichment import with_customer_details
from millrace.plans.events import event_table, get_latest_events
from millrace.plans.publish import SOURCE_DATE
from millrace.plans.quarantine import (
    EVENT_TIME,
    REASON,
    customer_key_rules,
    validate_events,
)
from millrace.sources.parquet import overwrite_table
from millrace.sources.versioned import VersionedTable


class PlatformTables(NamedTuple):
    """The tables written to a run's output directory."""

    customers: DataFrame
    events: DataFrame
    quarantined_customers: DataFrame
    quarantined_events: DataFrame


def load_platform(
    raw_events: DataFrame,
    raw_customers: DataFrame,
    output: str,
    now: datetime | None = None,
) -> PlatformTables:
    """Rebuild ``customers``, ``events`` and ``quarantine/*`` under ``output`` from all raw batches.

    Every raw row is kept, superseded by a later row with the same key, or quarantined unchanged with a reason. Both
    tables are written and validated before either is published, and a rerun overwrites all outputs.
    """
    spark = raw_events.sparkSession
    now = now or datetime.now(UTC)
    require_columns(raw_events, [*EVENTS.fields, "batch_date"])
    require_columns(raw_customers, [*CUSTOMERS.fields, "seq"])

    classified_customers = raw_customers.withColumn(
        REASON, first_match(customer_key_rules())
    )
    classified_events = validate_events(raw_events, now)
    quarantined_customers = _write_quarantine(
        classified_customers, f"{output}/quarantine/customers"
    )
    quarantined_events = _write_quarantine(
        classified_events.drop(EVENT_TIME), f"{output}/quarantine/events"
    )

    customers_table = VersionedTable(spark, f"{output}/customers")
    customer_draft = customers_table.write(
        get_latest_customers(raw_customers).select(*CUSTOMERS.fields)
    )
    customers = _validate_primary_key(
        customers_table.read(customer_draft), CUSTOMERS.key
    )

    valid_events = classified_events.filter(F.col(REASON).isNull()).withColumn(
        "event_timestamp", F.col(EVENT_TIME)
    )
    latest_events = get_latest_events(valid_events).drop(SOURCE_DATE)
    # Detect skewed customer keys on the raw rows to avoid deduplicating the events a second time.
    joined = with_customer_details(
        latest_events,
        customers,
        ["country"],
        compute_salt_buckets(raw_events, CUSTOMERS.key),
    )
    events_table = event_table(spark, f"{output}/events")
    event_draft = events_table.write(joined)
    events = _validate_primary_key(events_table.read(event_draft), EVENTS.key)

    customers_table.publish(customer_draft)
    events_table.publish(event_draft)
    return PlatformTables(customers, events, quarantined_customers, quarantined_events)


def _write_quarantine(classified: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the invalid rows. They are sparse, so rebalance to avoid one small file per task."""
    return overwrite_table(
        classified.filter(F.col(REASON).isNotNull()).hint("rebalance"), path
    )


def _validate_primary_key(df: DataFrame, key: str) -> DataFrame:
    return quality_gate(df, [check_not_null(key), check_unique(key)])
