"""Row-level lineage: map each raw event line to its load outcome, and each published event to its source line."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.feeds import EVENTS
from millrace.functions.columns import any_of, first_match
from millrace.functions.times import timestamp_or_now
from millrace.operators.cleaning import parse_timestamp
from millrace.operators.dedupe import latest_per_key
from millrace.operators.joins import join_in_slices
from millrace.operators.parsing import IS_OBJECT_COL, parse_lines
from millrace.operators.periods import distinct_days
from millrace.operators.skew import compute_salt_buckets
from millrace.plans.events import EVENT_DEDUP_ORDER
from millrace.plans.quarantine import required_event_field_rules
from millrace.sources.parquet import overwrite_table
from millrace.sources.workspace import scratch

_SOURCE_LOCATION_COLUMNS = ("line_id", "batch_date", "file_name")


def write_lineage(
    lines: DataFrame,
    complete_days: Collection[date],
    output: str,
    now: datetime | None = None,
) -> DataFrame:
    """Overwrite ``output`` with each line's location, ``event_id``, ``fate`` and its event's ``current_line_id``.

    ``fate`` is the first matching outcome: ``no_marker``, ``malformed``, ``null_field``, ``duplicate`` (superseded
    within its batch), ``blocking`` (fails the quality gate), ``held_back`` (in a blocked batch), ``overwritten`` (by a
    later batch) or ``current``. Lines are parsed once, and skewed IDs are pre-aggregated or salted before each shuffle.
    """
    with scratch(lines.sparkSession, "lineage") as scratch_dir:
        classified = scratch_dir.store(_classify_lines(lines, complete_days))
        candidates = classified.filter(F.col("fate").isNull()).drop("file_name", "fate")
        staged = scratch_dir.store(
            latest_per_key(
                candidates, [EVENTS.key, "batch_date"], [*EVENT_DEDUP_ORDER, "line_id"]
            )
        )
        fails_checks = F.col("event_type").isNull() | (
            F.col("event_timestamp") > timestamp_or_now(now)
        )
        in_failed_batch = F.col("batch_date").isin(
            distinct_days(staged.filter(fails_checks), "batch_date")
        )
        # An event has at most one staged line per day, so the collected list is bounded by the number of days.
        events = staged.groupBy(EVENTS.key).agg(
            F.collect_list("line_id").alias("staged_lines"),
            F.max_by("line_id", F.when(~in_failed_batch, F.col("batch_date"))).alias(
                "current_line_id"
            ),
        )
        outcome_rules = {
            "duplicate": ~F.array_contains("staged_lines", F.col("line_id")),
            "blocking": fails_checks,
            "held_back": in_failed_batch,
            "overwritten": F.col("line_id") != F.col("current_line_id"),
        }
        lineage = join_in_slices(
            classified,
            events,
            EVENTS.key,
            compute_salt_buckets(classified, EVENTS.key),
            "left",
        )
        outcome = F.coalesce("fate", first_match(outcome_rules, default="current"))
        return overwrite_table(
            lineage.select(
                *_SOURCE_LOCATION_COLUMNS,
                EVENTS.key,
                outcome.alias("fate"),
                "current_line_id"
            ),
            output,
        )


def _classify_lines(lines: DataFrame, complete_days: Collection[date]) -> DataFrame:
    """Parse each line into typed fields and set ``fate`` where the outcome does not depend on other lines."""
    outcome_rules = {
        "no_marker": ~F.col("batch_date").isin(list(complete_days)),
        "malformed": ~F.col(IS_OBJECT_COL),
        "null_field": any_of(required_event_field_rules().values()),
    }
    parsed = parse_lines(lines, EVENTS.schema).select(
        *_SOURCE_LOCATION_COLUMNS,
        *EVENTS.fields,
        first_match(outcome_rules).alias("fate")
    )
    return parse_timestamp(parsed, "event_timestamp")
