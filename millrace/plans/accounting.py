"""Record count reconciliation: report what each daily run keeps, rejects and supersedes, without running it."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from millrace.feeds import CUSTOMERS, REQUIRED_EVENT_FIELDS, EVENTS
from millrace.functions.columns import all_of, first_match, columns_to_struct, total
from millrace.functions.times import timestamp_or_now
from millrace.operators.cleaning import parse_timestamp
from millrace.operators.dedupe import find_duplicate_keys
from millrace.operators.deliveries import filter_completion_markers
from millrace.operators.parsing import is_blank_line, parse_lines
from millrace.plans.customers import EMPTY_INPUT, EMPTY_OUTPUT, normalize_customers
from millrace.plans.events import EVENT_DEDUP_ORDER


def reconcile_event_counts(
    raw_df: DataFrame, listing_df: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Return each batch's input, rejected, duplicate and output row counts, output quality issues and ``status``."""
    valid_id = F.when(
        all_of(F.col(name).isNotNull() for name in REQUIRED_EVENT_FIELDS),
        F.col(EVENTS.key),
    )
    events_df = (
        parse_timestamp(raw_df.withColumn(EVENTS.key, valid_id), "event_timestamp")
        .groupBy(EVENTS.key, "batch_date")
        .agg(
            F.count("*").alias("rows"),
            F.max(columns_to_struct(EVENT_DEDUP_ORDER)).alias("winner"),
        )
    )
    is_valid = F.col(EVENTS.key).isNotNull()
    event_time = F.col("winner.event_timestamp")
    batches_df = events_df.groupBy("batch_date").agg(
        total("rows").alias("input_rows"),
        total("rows", ~is_valid).alias("rejected_rows"),
        total(F.col("rows") - 1, is_valid).alias("duplicate_rows"),
        F.count_if(is_valid).alias("output_rows"),
        F.count_if(is_valid & event_time.isNull()).alias("unreadable_times"),
        F.count_if(is_valid & (event_time > timestamp_or_now(now))).alias(
            "future_times"
        ),
        F.count_if(is_valid & F.col("winner.event_type").isNull()).alias("null_types"),
    )
    status = first_match(
        {
            "no_marker": F.col("file_name").isNull(),
            "empty": F.col("output_rows") == 0,
            "blocked": F.col("future_times") + F.col("null_types") > 0,
        },
        default="publishable",
    )
    markers_df = (
        filter_completion_markers(listing_df, EVENTS)
        .select("batch_date", "file_name")
        .distinct()
    )
    return batches_df.join(markers_df, "batch_date", "left").select(
        *batches_df.columns, status.alias("status")
    )


def reconcile_customer_counts(lines_df: DataFrame) -> DataFrame:
    """Return each batch's input, rejected, superseded and output counts, and any ``error`` that would abort its run."""
    parsed_df = parse_lines(lines_df, StructType([CUSTOMERS.schema[CUSTOMERS.key]]))
    key = F.col("key")
    batches_df = (
        parsed_df.groupBy(
            "batch_date", F.nullif(F.trim(CUSTOMERS.key), F.lit("")).alias("key")
        )
        .agg(F.count_if(~is_blank_line()).alias("records"))
        .groupBy("batch_date")
        .agg(
            total("records").alias("input_records"),
            total("records", key.isNull()).alias("rejected_records"),
            total(F.col("records") - 1, key.isNotNull()).alias("superseded_records"),
            F.count(key).alias("output_records"),
        )
    )
    error = first_match(
        {
            EMPTY_INPUT: F.col("input_records") == 0,
            EMPTY_OUTPUT: F.col("output_records") == 0,
        }
    )
    return batches_df.withColumn("error", error)


def count_cleaning_changes(raw_df: DataFrame) -> DataFrame:
    """Count non-null, changed and empty values after normalizing raw customers, per batch and string field."""
    string_cols = [
        field.name for field in CUSTOMERS.schema if field.dataType == StringType()
    ]
    counts = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.count(name).alias("value_count"),
            F.count_if(F.col(name) != F.col("as_sent")[name]).alias("changed_values"),
            F.count_if(F.col(name) == "").alias("empty_values"),
        )
        for name in string_cols
    ]
    cleaned_df = normalize_customers(
        raw_df.withColumn("as_sent", columns_to_struct(string_cols))
    )
    return (
        cleaned_df.groupBy("batch_date")
        .agg(F.array(*counts).alias("counts"))
        .select("batch_date", F.inline("counts"))
    )


def find_duplicate_events(raw_df: DataFrame) -> DataFrame:
    """Return duplicate event IDs. One ``variant`` means exact duplicates; more than one means conflicting records."""
    return find_duplicate_keys(raw_df, EVENTS.key, EVENT_DEDUP_ORDER, "batch_date")
