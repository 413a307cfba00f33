"""Event pipeline: refine landed files to Parquet, stage, run quality checks and merge into the curated table."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.errors import MissingColumnsError
from millrace.feeds import REQUIRED_EVENT_FIELDS, EVENTS
from millrace.operators.cleaning import (
    add_processed_at,
    derive_date,
    drop_null_rows,
    parse_timestamp,
    require_columns,
    require_rows,
)
from millrace.operators.dedupe import latest_per_key
from millrace.operators.gate import (
    Check,
    check_not_empty,
    check_not_future,
    check_not_null,
    check_unique,
    failed_checks_by_day,
)
from millrace.operators.inference import infer_schema
from millrace.operators.parsing import parse_objects
from millrace.operators.periods import days_to_reprocess
from millrace.operators.profiling import RowCounter
from millrace.plans.publish import SOURCE_DATE, Merge, get_merge_stats
from millrace.plans.run_log import Run
from millrace.plans.runs import DailyLoad, LoadReport, build_load_report
from millrace.session import cached
from millrace.sources.jsonl import read_json_inferred, read_lines
from millrace.sources.parquet import overwrite_table, write_partitioned
from millrace.sources.storage import require_source_outside_output
from millrace.sources.versioned import PartitionLayout, Version, VersionedTable

logger = logging.getLogger(__name__)

# Sort orders for deduplicating events within a batch and across batches.
EVENT_DEDUP_ORDER = ("event_timestamp", "customer_id", "event_type")
DELIVERY_DEDUP_ORDER = (SOURCE_DATE, *EVENT_DEDUP_ORDER)

EVENT_DATE_LAYOUT = PartitionLayout(
    "event_date", source="event_timestamp", key=EVENTS.key
)

# An identical redelivery is a no-op: it neither rewrites its partition nor updates the event's ``source_date``.
_MERGE_CHANGES = Merge(EVENTS.key, compared=EVENT_DEDUP_ORDER)

# For out-of-order delivery: stale records are ignored, and a later batch always updates ``source_date``.
MERGE_LATEST_DELIVERY = Merge(
    EVENTS.key, newer_by=DELIVERY_DEDUP_ORDER, compared=DELIVERY_DEDUP_ORDER
)


def event_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return an events table partitioned by event date, so loads rewrite recent days rather than the full history."""
    return VersionedTable(spark, path, EVENT_DATE_LAYOUT)


def event_checks(now: datetime | None = None) -> list[Check]:
    """Return the quality checks that an event batch must pass before publishing."""
    return [
        check_not_empty(),
        check_not_null("customer_id"),
        check_unique("event_id"),
        check_not_future("event_timestamp", now),
        check_not_null("event_type"),
    ]


def parse_valid_events(raw: DataFrame) -> DataFrame:
    """The records that have an id, a customer and a time, with the time typed. An unreadable time becomes null."""
    return (
        raw.transform(require_columns, EVENTS.fields)
        .transform(drop_null_rows, REQUIRED_EVENT_FIELDS)
        .transform(parse_timestamp, "event_timestamp")
    )


def refine_events(raw: DataFrame, now: datetime | None = None) -> DataFrame:
    """Parse and deduplicate events, adding ``event_date`` and ``processed_at``. Extra columns are preserved."""
    return deduplicate_events(parse_valid_events(raw), now)


def deduplicate_events(parsed: DataFrame, now: datetime | None = None) -> DataFrame:
    """Deduplicate already filtered and parsed events, adding ``event_date`` and ``processed_at``."""
    return (
        latest_per_key(parsed, [EVENTS.key], EVENT_DEDUP_ORDER)
        .transform(derive_date, "event_timestamp", "event_date")
        .transform(add_processed_at, now)
    )


def get_latest_events(batches: DataFrame) -> DataFrame:
    """Return the latest record per non-null event ID across parsed batches, with its batch date as ``source_date``."""
    events = drop_null_rows(
        batches.select(*EVENTS.fields, F.col("batch_date").alias(SOURCE_DATE)),
        [EVENTS.key],
    )
    return latest_per_key(events, [EVENTS.key], DELIVERY_DEDUP_ORDER)


def refine_event_files(
    spark: SparkSession,
    source: str,
    output: str,
    run_date: date,
    now: datetime | None = None,
) -> DataFrame:
    """Refine JSON Lines files and overwrite ``output`` with Parquet partitioned by event date.

    Fails before writing if a required field is missing from every record. Writes a ``_SUCCESS`` marker on completion
    and returns the written rows. ``run_date`` is only used for logging; late-arriving events are kept.
    """
    logger.info("Refining the events of %s from %s into %s", run_date, source, output)
    require_source_outside_output(spark, source, output)
    raw = read_json_inferred(spark, source, text_fields=EVENTS.fields)
    return write_partitioned(refine_events(raw, now), output, "event_date")


class EventLoad(DailyLoad):
    """Daily event load. Reads a batch once its completion marker exists and publishes it only if all checks pass."""

    feed = EVENTS
    kind = "events"
    merge = _MERGE_CHANGES

    def refine(self, source: str, output: str, run: Run) -> DataFrame:
        """Refine events as in ``refine_event_files``, counting input and rejected lines during the write."""
        require_source_outside_output(self.spark, source, output)
        lines = read_lines(self.spark, source)
        input_counter = RowCounter()
        valid_counter = RowCounter()
        try:
            events = parse_valid_events(
                parse_objects(
                    input_counter.watch(lines), infer_schema(lines, EVENTS.fields)
                )
            )
        except MissingColumnsError:
            self._describe_refused(lines, run)
            raise
        refined = write_partitioned(
            deduplicate_events(valid_counter.watch(events), self.now),
            output,
            "event_date",
        )
        run.counts |= {
            "input_lines": input_counter.rows,
            "rejected_lines": input_counter.rows - valid_counter.rows,
        }
        return refined

    def publish(self, refined: DataFrame, run: Run) -> Version:
        """Overwrite staging with the batch, validate and merge it, then verify that the curated table is not empty."""
        staged = overwrite_table(
            refined.withColumn("batch_date", F.lit(run.day)), self.paths.staging
        )
        batch = run.gate(staged, event_checks(self.now)).select(
            *EVENTS.fields, F.lit(run.day).alias(SOURCE_DATE)
        )
        version = _merge_and_verify(
            self.merge, event_table(self.spark, self.paths.curated), batch, [run.day]
        )
        run.counts["inserted_rows"] = sum(
            stats.inserted for stats in get_merge_stats(version)
        )
        run.counts["changed_rows"] = sum(
            stats.altered + stats.moved_in for stats in get_merge_stats(version)
        )
        return version

    def _describe_refused(self, lines: DataFrame, run: Run) -> None:
        """Log line counts and check results for a batch rejected for a missing field, without staging any data."""
        if self.paths.log:
            events = parse_valid_events(parse_objects(lines, EVENTS.schema))
            line_count = lines.count()
            run.counts |= {
                "input_lines": line_count,
                "rejected_lines": line_count - events.count(),
            }
            run.check(deduplicate_events(events, self.now), event_checks(self.now))


def backfill_events(
    raw: DataFrame,
    complete_days: Collection[date],
    curated: VersionedTable,
    first: date | None = None,
    last: date | None = None,
    now: datetime | None = None,
) -> LoadReport:
    """Backfill raw batches from ``first`` to ``last`` (default: all), equivalent to running daily loads in order.

    Each day is validated independently and skipped entirely if it fails or is not in ``complete_days``. The rest
    are merged together, so the curated table is rewritten once regardless of the number of days.
    """
    days = days_to_reprocess(raw, "batch_date", first, last)
    ready_days = [day for day in days if day in complete_days]
    records = parse_valid_events(
        raw.filter(F.col("batch_date").isin(ready_days))
    ).select(*EVENTS.fields, "batch_date")
    with cached(
        latest_per_key(records, [EVENTS.key, "batch_date"], EVENT_DEDUP_ORDER)
    ) as staged:
        failures = failed_checks_by_day(
            staged, event_checks(now), "batch_date", ready_days
        )
        report = build_load_report(
            {day: failures.get(day, ["no_marker"]) for day in days}
        )
        if report.published:
            latest = get_latest_events(
                staged.filter(F.col("batch_date").isin(report.published))
            )
            _merge_and_verify(Merge(EVENTS.key), curated, latest, report.published)
    return report


def upsert_events(
    staged: DataFrame, curated: VersionedTable, trace: bool = False
) -> Version:
    """Idempotently upsert staged batches into the curated table, without running quality checks."""
    return _merge_and_verify(
        replace(_MERGE_CHANGES, trace=trace), curated, get_latest_events(staged)
    )


def refresh_event_partitions(staged: DataFrame, curated: VersionedTable) -> Version:
    """Merge staged batches, rewriting only the partitions where events are added, updated or moved out."""
    return _MERGE_CHANGES.apply(curated, get_latest_events(staged))


def _merge_and_verify(
    merge: Merge, curated: VersionedTable, events: DataFrame, days: Sequence[date] = ()
) -> Version:
    version = merge.apply(curated, events, EventLoad.kind, days)
    require_rows(
        curated.read(version), "The curated events table is empty after the merge"
    )
    return version
