"""Joins between events and customers. A few customers produce most events, so every plan handles join key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.feeds import CUSTOMERS
from millrace.functions.columns import total
from millrace.operators.asof import as_of_join
from millrace.operators.cleaning import derive_date
from millrace.operators.joins import join_in_slices, preaggregate_join
from millrace.plans.customers import clean_customers


def with_customer_details(
    events: DataFrame,
    customers: DataFrame,
    detail_columns: Sequence[str],
    salt_buckets: DataFrame | None,
) -> DataFrame:
    """Enrich events with a ``known_customer`` flag and the customer's ``detail_columns``, keeping one row per event.

    ``salt_buckets`` lists the skewed customer keys to salt across multiple tasks; see ``compute_salt_buckets``.
    """
    customer_lookup = customers.select(
        CUSTOMERS.key, F.lit(True).alias("known_customer"), *detail_columns
    )
    joined = join_in_slices(
        events, customer_lookup, CUSTOMERS.key, salt_buckets, "left"
    )
    return joined.select(
        *events.columns,
        F.col("known_customer").isNotNull().alias("known_customer"),
        *detail_columns
    )


def with_customer_version(events: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Add the customer's sequence number, update time and country as of the event time, keeping one row per event."""
    versions = clean_customers(raw_customers).select(
        CUSTOMERS.key,
        F.col("seq").alias("version_seq"),
        F.col("updated_at").alias("version_updated_at"),
        "country",
    )
    return as_of_join(
        events,
        versions,
        CUSTOMERS.key,
        "event_timestamp",
        "version_updated_at",
        ["version_seq"],
    )


def activity_by_customer(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Return every customer with counts of events, event types and active days, plus first and last event times."""
    counts = {
        "event_count": F.count("*"),
        "event_types": F.count_distinct("event_type"),
        "active_days": F.count_distinct("event_date"),
    }
    time_bounds = {
        "first_event_at": F.min("event_timestamp"),
        "last_event_at": F.max("event_timestamp"),
    }
    aggregates = [expr.alias(name) for name, expr in (counts | time_bounds).items()]
    dated_events = derive_date(events, "event_timestamp", "event_date")
    activity = preaggregate_join(
        dated_events, customers, CUSTOMERS.key, aggregates, "right"
    )
    return activity.select(*customers.columns, *counts, *time_bounds).fillna(
        0, list(counts)
    )


def activity_by_day_and_country(events: DataFrame, customers: DataFrame) -> DataFrame:
    """Count events, active customers and unmatched events per UTC day and country.

    Events are pre-aggregated to one row per customer and day before the join, which also avoids a distinct count.
    """
    dated_events = derive_date(events, "event_timestamp", "event_date")
    countries = customers.select(CUSTOMERS.key, "country", F.lit(True).alias("known"))
    return (
        preaggregate_join(
            dated_events,
            countries,
            CUSTOMERS.key,
            [F.count("*").alias("events")],
            "left",
            by=["event_date"],
        )
        .groupBy("event_date", "country")
        .agg(
            total("events").alias("event_count"),
            F.count(CUSTOMERS.key).alias("active_customers"),
            total("events", F.col("known").isNull()).alias("unmatched_events"),
        )
    )
