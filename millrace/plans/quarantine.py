"""Quarantine invalid lines with a reason, so a few bad records neither fail a load nor get dropped silently."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.feeds import CUSTOMERS, REQUIRED_EVENT_FIELDS, EVENTS
from millrace.functions.columns import first_match, total
from millrace.functions.times import timestamp_or_now, parse_iso_timestamp
from millrace.operators.frames import with_column_computed_once
from millrace.operators.parsing import (
    IS_OBJECT_COL,
    RAW_LINE_COL,
    UNREADABLE_COL,
    parse_lines,
)
from millrace.plans.customers import normalize_customers
from millrace.sources.parquet import read_parquet, write_parquet

REASON = "reason"
EVENT_TIME = "_event_time"


class RoutedOutputs(NamedTuple):
    """The written valid and quarantined rows. Each input line is in exactly one, with its source location columns."""

    valid: DataFrame
    quarantined: DataFrame


def required_event_field_rules() -> dict[str, Column]:
    """Return the null-field rejection rules shared by all event jobs, in order of precedence."""
    return {f"null_{name}": F.col(name).isNull() for name in REQUIRED_EVENT_FIELDS}


def validate_events(raw: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add the parsed timestamp as ``EVENT_TIME`` and a quarantine ``reason``, which is null for valid events."""
    event_time = F.col(EVENT_TIME)
    rejection_rules = {
        **required_event_field_rules(),
        "bad_timestamp": event_time.isNull(),
        "future_timestamp": event_time > timestamp_or_now(now),
        "null_event_type": F.col("event_type").isNull(),
    }
    parsed = with_column_computed_once(
        raw, EVENT_TIME, parse_iso_timestamp(F.col("event_timestamp"))
    )
    return parsed.withColumn(REASON, first_match(rejection_rules))


def customer_key_rules() -> dict[str, Column]:
    """Return the rejection rules for null or blank customer keys."""
    return {
        "null_key": F.col(CUSTOMERS.key).isNull(),
        "blank_key": F.trim(CUSTOMERS.key) == "",
    }


def validate_event_lines(
    lines: DataFrame,
    now: datetime | None = None,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse lines into typed event fields and add a quarantine ``reason``, which is null for valid lines."""
    classified = validate_events(parse_lines(lines, EVENTS.schema, aliases), now)
    reason = F.when(F.col(IS_OBJECT_COL), F.col(REASON)).otherwise("malformed")
    return classified.withColumns(
        {REASON: reason, "event_timestamp": F.col(EVENT_TIME)}
    ).drop(EVENT_TIME)


def validate_customer_lines(
    lines: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse lines into normalized customer fields and add a quarantine ``reason``, which is null for valid lines."""
    bad_timestamp = F.col(UNREADABLE_COL)["updated_at"]
    reason = first_match(
        {
            "malformed": ~F.col(IS_OBJECT_COL),
            **customer_key_rules(),
            "bad_timestamp": bad_timestamp,
        }
    )
    return normalize_customers(
        parse_lines(lines, CUSTOMERS.schema, aliases)
    ).withColumn(REASON, reason)


def quarantine_event_lines(
    lines: DataFrame,
    output: str,
    now: datetime | None = None,
    aliases: Mapping[str, str] | None = None,
) -> RoutedOutputs:
    """Overwrite ``output`` with valid parsed events in ``route=valid`` and invalid lines in ``route=quarantine``.

    To reprocess records with a misnamed field, pass the quarantined rows as ``lines`` along with ``aliases``.
    """
    return _write_routed(
        validate_event_lines(lines, now, aliases), lines.columns, EVENTS.fields, output
    )


def quarantine_customer_lines(
    lines: DataFrame, output: str, aliases: Mapping[str, str] | None = None
) -> RoutedOutputs:
    """Route customer lines as in ``quarantine_event_lines``. Valid records are also normalized."""
    return _write_routed(
        validate_customer_lines(lines, aliases), lines.columns, CUSTOMERS.fields, output
    )


def read_quarantined(spark: SparkSession, path: str) -> DataFrame:
    """Read quarantined lines, with their source locations and reasons, from routed event or customer output."""
    lines = read_parquet(spark, path).filter(F.col("route") == "quarantine")
    return lines.drop("route", *EVENTS.fields, *CUSTOMERS.fields)


def check_quarantine_threshold(classified: DataFrame, max_percent: float) -> DataFrame:
    """Report per batch whether at most ``max_percent`` of lines are invalid, with counts and the most common reason."""
    is_invalid = F.col(REASON).isNotNull()
    most_common = F.min(F.when(is_invalid, F.struct(-F.col("count"), REASON)))
    return (
        classified.groupBy("batch_date", REASON)
        .count()
        .groupBy("batch_date")
        .agg(
            total("count").alias("line_count"),
            total("count", is_invalid).alias("bad_lines"),
            most_common[REASON].alias("top_reason"),
        )
        .withColumn(
            "passed", 100 * F.col("bad_lines") <= max_percent * F.col("line_count")
        )
    )


def _write_routed(
    classified: DataFrame,
    line_columns: Sequence[str],
    fields: Sequence[str],
    output: str,
) -> RoutedOutputs:
    """Write both outputs as partitions in a single write, so lines are parsed once and both are replaced together."""
    location_columns = [
        name for name in line_columns if name not in (RAW_LINE_COL, REASON)
    ]
    is_valid = F.col(REASON).isNull()
    routed = classified.select(
        *location_columns,
        *[F.when(is_valid, F.col(name)).alias(name) for name in fields],
        F.when(~is_valid, F.col(RAW_LINE_COL)).alias(RAW_LINE_COL),
        REASON,
        F.when(is_valid, "valid").otherwise("quarantine").alias("route"),
    )
    write_parquet(routed, output, by=["route"], overwrite="static")
    written = read_parquet(classified.sparkSession, output, routed.schema)
    return RoutedOutputs(
        valid=written.filter(F.col("route") == "valid").select(
            *location_columns, *fields
        ),
        quarantined=written.filter(F.col("route") == "quarantine").select(
            *location_columns, RAW_LINE_COL, REASON
        ),
    )
