"""Strict customer load: read with a schema, clean, stage by date, run quality checks and merge into the curated table.

The curated table is created unpartitioned. Daily changes are spread across all customers and would touch every
partition of any layout, so a single join and full rewrite is the cheapest merge.
"""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.feeds import CUSTOMERS
from millrace.operators.cleaning import (
    add_ingestion_date,
    add_processed_at,
    drop_blank_keys,
    drop_null_rows,
    normalize_lower,
    normalize_upper,
    require_columns,
    require_rows,
    trim_columns,
)
from millrace.operators.dedupe import latest_per_key
from millrace.operators.frames import has_rows
from millrace.operators.gate import (
    Check,
    check_not_empty,
    check_not_null,
    check_unique,
    failed_checks_by_day,
)
from millrace.operators.periods import days_to_reprocess, distinct_days, filter_days
from millrace.operators.profiling import RowCounter
from millrace.operators.schema_audit import require_fields
from millrace.plans.publish import (
    SOURCE_DATE,
    Merge,
    get_published_days,
    with_published_days,
)
from millrace.plans.run_log import Run
from millrace.plans.runs import DailyLoad, LoadReport, build_load_report
from millrace.sources.jsonl import read_json_typed, read_lines
from millrace.sources.parquet import (
    overwrite_day_partition,
    overwrite_partitions,
    write_text_partitioned,
)
from millrace.sources.storage import require_source_outside_output
from millrace.sources.versioned import Version, VersionedTable

logger = logging.getLogger(__name__)

# Columns written by a merge. A curated customer's country is left unchanged.
PUBLISHED_COLUMNS = ("customer_id", "name", "email", "updated_at")

# Sort order for selecting a customer's latest raw version: update time, then delivery sequence number.
VERSION_ORDER = ("updated_at", "seq")

# Error messages for aborted runs. Alerts match on these exact strings.
EMPTY_INPUT = "Input dataset is empty"
EMPTY_OUTPUT = "Transformation produced zero records"
NO_ROWS = "No customer records found"
NULL_KEY = "customer_id contains NULL values"
DUPLICATE_KEY = "Duplicate customer_id detected"


def customer_checks() -> list[Check]:
    """Return the quality checks that each ingestion date must pass before publishing."""
    return [
        check_not_empty(NO_ROWS),
        check_not_null(CUSTOMERS.key, NULL_KEY),
        check_unique(CUSTOMERS.key, message=DUPLICATE_KEY),
    ]


def normalize_customers(raw: DataFrame) -> DataFrame:
    """Trim string fields, lowercase emails and uppercase countries. IDs keep their case."""
    return (
        raw.transform(require_columns, CUSTOMERS.fields)
        .transform(trim_columns, ["customer_id", "name"])
        .transform(normalize_lower, ["email"])
        .transform(normalize_upper, ["country"])
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Normalize customer records and drop those with a null or blank ID."""
    return drop_blank_keys(normalize_customers(raw), CUSTOMERS.key)


def get_latest_customers(
    raw: DataFrame, detail_columns: Sequence[str] = ("name", "email", "country")
) -> DataFrame:
    """Return the ID, ``detail_columns``, update time and sequence number of each customer's latest cleaned version."""
    versions = clean_customers(raw).select(
        CUSTOMERS.key, *detail_columns, *VERSION_ORDER
    )
    return latest_per_key(versions, [CUSTOMERS.key], VERSION_ORDER)


def refine_customers(
    raw: DataFrame, run_date: date, now: datetime | None = None
) -> DataFrame:
    """Return the latest cleaned record for each customer, with audit columns.

    Ties are broken by name, email and country, in descending order.
    """
    return (
        clean_customers(raw)
        .transform(
            latest_per_key, [CUSTOMERS.key], ["updated_at", "name", "email", "country"]
        )
        .transform(add_ingestion_date, run_date)
        .transform(add_processed_at, now)
    )


def refine_customer_files(
    spark: SparkSession,
    source: str,
    output: str,
    run_date: date,
    now: datetime | None = None,
    required: Sequence[str] = tuple(CUSTOMERS.fields),
    counts: dict[str, int] | None = None,
) -> DataFrame:
    """Refine JSON Lines files, overwrite ``output`` with Parquet partitioned by country, and return the written rows.

    Fails before writing if the input is empty, a ``required`` field is missing from every record, or cleaning drops all
    records. The first complete record rules out all three, and row counts are collected during the write, so valid
    input is fully scanned only once. The row counts are logged and added to ``counts``, if provided.
    """
    require_source_outside_output(spark, source, output)
    raw = read_json_typed(spark, source, CUSTOMERS.schema)
    if not has_rows(drop_null_rows(clean_customers(raw), required)):
        require_rows(raw, EMPTY_INPUT)
        require_fields(read_lines(spark, source), required)
        require_rows(clean_customers(raw), EMPTY_OUTPUT)
    input_counter = RowCounter()
    output_counter = RowCounter()
    written = write_text_partitioned(
        output_counter.watch(refine_customers(input_counter.watch(raw), run_date, now)),
        output,
        "country",
    )
    logger.info(
        "Refined the customers of %s: %d records in, %d out",
        run_date,
        input_counter.rows,
        output_counter.rows,
    )
    if counts is not None:
        counts |= {
            "input_records": input_counter.rows,
            "kept_records": output_counter.rows,
        }
    return written


class CustomerLoad(DailyLoad):
    """Strict daily load. Overwrites only its own staging partition and rejects empty or invalid batches."""

    feed = CUSTOMERS
    kind = "customers"

    def refine(self, source: str, output: str, run: Run) -> DataFrame:
        # A field missing from every record is loaded as null rather than failing the batch.
        return refine_customer_files(
            self.spark,
            source,
            output,
            run.day,
            self.now,
            required=(),
            counts=run.counts,
        )

    def publish(self, refined: DataFrame, run: Run) -> Version:
        """Overwrite the day's staging partition, validate it and merge it into the curated table."""
        staged = overwrite_day_partition(
            refined, self.paths.staging, "ingestion_date", run.day
        )
        batch = _select_published_columns(run.gate(staged, customer_checks()))
        return Merge(CUSTOMERS.key).apply(
            VersionedTable(self.spark, self.paths.curated), batch, self.kind, [run.day]
        )


def restage_customers(
    raw: DataFrame,
    staging: str,
    first: date | None = None,
    last: date | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Rebuild staging partitions ``first`` to ``last`` from raw versions and return the full staging table.

    Partitions outside the range are left unchanged, as are those with no records left after cleaning.
    """
    versions = clean_customers(filter_days(raw, "batch_date", first, last))
    daily_latest = latest_per_key(
        versions, [CUSTOMERS.key, "batch_date"], VERSION_ORDER
    )
    staged = add_processed_at(
        daily_latest.select(
            *CUSTOMERS.fields, F.col("batch_date").alias("ingestion_date")
        ),
        now,
    )
    return overwrite_partitions(staged, staging, "ingestion_date")


def publish_staged_customers(
    staged: DataFrame, curated: VersionedTable, expected: Sequence[date] = ()
) -> LoadReport:
    """Validate each staged day and publish those that pass in one merge, equivalent to merging in date order.

    A failed day is skipped entirely and does not block the others. ``expected`` days fail if they have no rows.
    """
    report = build_load_report(
        failed_checks_by_day(staged, customer_checks(), "ingestion_date", expected)
    )
    if report.published:
        validated = _select_published_columns(
            staged.filter(F.col("ingestion_date").isin(report.published))
        )
        latest = latest_per_key(validated, [CUSTOMERS.key], [SOURCE_DATE])
        Merge(CUSTOMERS.key).apply(curated, latest, CustomerLoad.kind, report.published)
    return report


def backfill_customers(
    raw: DataFrame,
    staging: str,
    curated: VersionedTable,
    first: date | None = None,
    last: date | None = None,
    now: datetime | None = None,
) -> LoadReport:
    """Backfill raw batches from ``first`` to ``last`` (default: all), equivalent to running daily loads in order.

    Only rows staged by this run are published: a day that yields no records fails even if staging has old rows for it.
    """
    restaged_days = distinct_days(
        clean_customers(filter_days(raw, "batch_date", first, last)), "batch_date"
    )
    restaged = restage_customers(raw, staging, first, last, now).filter(
        F.col("ingestion_date").isin(restaged_days)
    )
    return publish_staged_customers(
        restaged, curated, expected=days_to_reprocess(raw, "batch_date", first, last)
    )


def upsert_newer_customers(
    staged: DataFrame, curated: VersionedTable, trace: bool = False
) -> Version:
    """Upsert staged versions so that ``updated_at`` never decreases, even if they arrive out of order."""
    versions = _select_published_columns(drop_null_rows(staged, [CUSTOMERS.key]))
    latest = latest_per_key(
        versions, [CUSTOMERS.key], ["updated_at", SOURCE_DATE, "name", "email"]
    )
    return Merge(CUSTOMERS.key, newer_by=["updated_at"], trace=trace).apply(
        curated, latest
    )


def prepare_catch_up(
    raw: DataFrame, curated: VersionedTable, last: date | None = None
) -> Version | None:
    """Write an unpublished draft version that includes all pending raw batches up to ``last``.

    Pending batches are determined from the table's metadata; returns None if there are none. A late batch does not
    overwrite values written by a newer batch.
    """
    published_days = get_published_days(curated.version(), CustomerLoad.kind)
    pending_days = [
        day
        for day in distinct_days(
            filter_days(raw, "batch_date", last=last), "batch_date"
        )
        if day not in published_days
    ]
    if not pending_days:
        return None
    versions = clean_customers(raw.filter(F.col("batch_date").isin(pending_days))).drop(
        "country"
    )
    latest = latest_per_key(versions, [CUSTOMERS.key], ["batch_date", *VERSION_ORDER])
    # A load that writes other columns may already have set the same batch date, so update on equal dates too.
    merge = Merge(CUSTOMERS.key, newer_by=[SOURCE_DATE], wins_ties=True)
    draft = merge.prepare(curated, _select_published_columns(latest, "batch_date"))
    return with_published_days(draft, CustomerLoad.kind, pending_days)


def catch_up_customers(
    raw: DataFrame, curated: VersionedTable, last: date | None = None
) -> Version:
    """Publish the raw batches missing from the table. Safe to rerun after an interruption at any point."""
    draft = prepare_catch_up(raw, curated, last)
    return curated.publish(draft) if draft else curated.version()


def _select_published_columns(
    customers: DataFrame, date_column: str = "ingestion_date"
) -> DataFrame:
    return customers.select(*PUBLISHED_COLUMNS, F.col(date_column).alias(SOURCE_DATE))
