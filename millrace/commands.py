"""CLI commands. ``cli`` builds a subcommand from each function's name, docstring and keyword arguments."""

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.feeds import CUSTOMERS, EVENTS
from millrace.operators.deliveries import complete_days
from millrace.operators.gate import sql_gate
from millrace.operators.periods import days_between
from millrace.plans import (
    compaction,
    contacts,
    customers,
    events,
    lineage,
    platform,
    quarantine,
    recovery,
    unify,
)
from millrace.plans.retention import apply_retention
from millrace.plans.run_log import read_run_log
from millrace.plans.runs import DailyLoad, LoadPaths, LoadReport
from millrace.sources import parquet
from millrace.sources.dataset import Dataset
from millrace.sources.landing import LandingZone, list_date_folders
from millrace.sources.parquet import read_parquet
from millrace.sources.storage import require_source_outside_output
from millrace.sources.versioned import VersionedTable, read_table
from millrace.streaming import ingest, monitors
from millrace.streaming.increments import StreamRun, micro_batch_limit_options

COMMANDS: list[Callable] = []

OPTION_HELP = {
    "input": "the file, folder or table to read",
    "output": "the folder to write",
    "run_date": "the day that the run is for, as YYYY-MM-DD",
    "execution_date": "the day that the run is for, as YYYY-MM-DD",
    "first": "the first day to cover",
    "last": "the last day to cover",
    "now": "the clock for audit columns and checks, in ISO 8601; fix it to reproduce a run",
    "landing": "the feed's landing zone, with one folder per day",
    "refined": "the folder that gets one folder of refined Parquet per day",
    "staging": "the folder of the staging table",
    "curated": "the folder of the curated table",
    "log": "the folder of the log in which each run records its counts and checks",
    "quarantine": "the folder in which bad lines are kept",
    "max_bad_percent": "the percentage of a day's lines that may be bad before the day is refused",
    "lines": "Parquet of landed lines; see archive-lines",
    "columns": 'the wanted columns and their types, such as "amount double, consent boolean"',
    "table": "the folder of a curated table",
    "raw": "Parquet of uncleaned records with their batch_date",
    "listing": "Parquet that lists the landing zones; see list-landing",
    "data_dir": "a folder with the layers of both feeds, each as <name>.parquet",
    "aliases": "field names that the sender used by mistake, each with the field it meant",
    "tables": "Parquet folders or curated tables, each under the name that the SQL uses",
    "checkpoint": "the folder in which the stream keeps its progress",
    "every": 'keep running with this pause, such as "5 minutes", instead of ending once caught up',
}


def command(job: Callable) -> Callable:
    """Register a function as a CLI command."""
    COMMANDS.append(job)
    return job


# Refining and loading


@command
def refine_events(
    spark: SparkSession,
    *,
    input: str,
    output: str,
    execution_date: date,
    now: datetime | None = None,
) -> None:
    """Refine JSON event files into deduplicated Parquet partitioned by event date."""
    events.refine_event_files(spark, input, output, execution_date, now)


@command
def snapshot_customers(
    spark: SparkSession, *, input: str, output: str, now: datetime | None = None
) -> None:
    """Write the latest raw record per ID from JSON customer files to Parquet partitioned by country."""
    contacts.snapshot_customer_files(spark, input, output, now)


@command
def refine_customers(
    spark: SparkSession,
    *,
    input: str,
    output: str,
    run_date: date,
    now: datetime | None = None,
) -> None:
    """Clean customer JSON and write each customer's latest record with audit columns to country-partitioned Parquet."""
    customers.refine_customer_files(spark, input, output, run_date, now)


@command
def load_events(
    spark: SparkSession,
    *,
    paths: LoadPaths,
    run_date: date,
    last: date | None = None,
    now: datetime | None = None,
) -> LoadReport:
    """Stage a daily event batch, run five quality checks and load it into the curated table."""
    return _run_load(events.EventLoad(spark, paths, now), run_date, last)


@command
def load_events_with_quarantine(
    spark: SparkSession,
    *,
    paths: LoadPaths,
    quarantine: str,
    run_date: date,
    last: date | None = None,
    max_bad_percent: float = 10,
    now: datetime | None = None,
) -> LoadReport:
    """Load a daily event batch and quarantine invalid lines. Reject the batch if they exceed the threshold."""
    return _run_load(
        recovery.QuarantiningEventLoad(spark, paths, quarantine, max_bad_percent, now),
        run_date,
        last,
    )


@command
def load_contacts(
    spark: SparkSession,
    *,
    paths: LoadPaths,
    run_date: date,
    last: date | None = None,
    now: datetime | None = None,
) -> LoadReport:
    """Merge a daily batch of customer names and emails into the curated table without quality checks."""
    return _run_load(contacts.ContactLoad(spark, paths, now), run_date, last)


@command
def load_customers(
    spark: SparkSession,
    *,
    paths: LoadPaths,
    run_date: date,
    last: date | None = None,
    now: datetime | None = None,
) -> LoadReport:
    """Clean and stage a daily customer batch, run three quality checks and load it into the curated table."""
    return _run_load(customers.CustomerLoad(spark, paths, now), run_date, last)


def _run_load(load: DailyLoad, run_date: date, last: date | None) -> LoadReport:
    if last:
        return load.run_days(days_between(run_date, last))
    load.run(run_date)
    return LoadReport(published=[run_date], held_back={})


@command
def run_log(spark: SparkSession, *, log: str) -> DataFrame:
    """Show the counts and check results logged by the daily loads, latest batch date first."""
    return read_run_log(spark, log).orderBy(F.desc("batch_date"), "load")


@command
def trace_events(
    spark: SparkSession,
    *,
    lines: str,
    listing: str,
    output: str,
    now: datetime | None = None,
) -> None:
    """Write event lineage: the load outcome of each raw line and the source line of each published event."""
    require_source_outside_output(spark, lines, output)
    lineage.write_lineage(
        read_parquet(spark, lines),
        complete_days(read_parquet(spark, listing), EVENTS),
        output,
        now,
    )


@command
def load_platform(
    spark: SparkSession,
    *,
    raw_events: str,
    raw_customers: str,
    output: str,
    now: datetime | None = None,
) -> None:
    """Rebuild the customer table, the joined events and their quarantine tables from both raw tables."""
    platform.load_platform(
        read_parquet(spark, raw_events), read_parquet(spark, raw_customers), output, now
    )


@command
def quarantine_events(
    spark: SparkSession,
    *,
    landing: str,
    output: str,
    run_date: date | None = None,
    aliases: Mapping[str, str] | None = None,
    now: datetime | None = None,
) -> None:
    """Split raw event lines into valid and quarantined records, for one batch date or all of them."""
    require_source_outside_output(spark, landing, output)
    lines = LandingZone(spark, landing, EVENTS).lines(run_date and [run_date])
    quarantine.quarantine_event_lines(lines, output, now, aliases)


@command
def quarantine_customers(
    spark: SparkSession,
    *,
    landing: str,
    output: str,
    run_date: date | None = None,
    aliases: Mapping[str, str] | None = None,
) -> None:
    """Split raw customer lines into cleaned and quarantined records, for one batch date or all of them."""
    require_source_outside_output(spark, landing, output)
    lines = LandingZone(spark, landing, CUSTOMERS).lines(run_date and [run_date])
    quarantine.quarantine_customer_lines(lines, output, aliases)


@command
def replay_events(
    spark: SparkSession,
    *,
    input: str,
    curated: str,
    output: str,
    aliases: Mapping[str, str] | None = None,
    now: datetime | None = None,
) -> None:
    """Merge recoverable events from one day's quarantine without overwriting data from later batches."""
    require_source_outside_output(spark, input, output)
    quarantined_df = quarantine.read_quarantined(spark, input)
    recovery.replay_events(
        quarantined_df, events.event_table(spark, curated), output, aliases, now
    )


@command
def load_customer_lines(
    spark: SparkSession, *, lines: str, curated: str, quarantine: str
) -> None:
    """Merge valid lines from the delivered customer files and write the rest to a quarantine table."""
    lines_df = read_parquet(spark, lines).filter(
        F.col("file_name") == CUSTOMERS.awaited_file
    )
    recovery.load_customer_lines(
        lines_df, VersionedTable(spark, curated), VersionedTable(spark, quarantine)
    )


@command
def replay_customers(
    spark: SparkSession, *, quarantine: str, curated: str, aliases: Mapping[str, str]
) -> None:
    """Merge recoverable customers from the quarantine table without overwriting data from later batches."""
    recovery.replay_customers(
        VersionedTable(spark, quarantine), VersionedTable(spark, curated), aliases
    )


@command
def list_landing(
    spark: SparkSession, *, event_landing: str, customer_landing: str, output: str
) -> None:
    """Write the file listing of both landing zones for use by backfills and delivery audits."""
    listing = LandingZone(spark, event_landing, EVENTS).listing()
    parquet.overwrite_table(
        listing.unionByName(LandingZone(spark, customer_landing, CUSTOMERS).listing()),
        output,
    )


@command
def archive_lines(
    spark: SparkSession, *, event_landing: str, customer_landing: str, data_dir: str
) -> None:
    """Archive both landing zones to tables in the data directory for auditing, one row per raw line."""
    dataset = Dataset(spark, data_dir)
    for name, root, feed in (
        ("event_lines", event_landing, EVENTS),
        ("customer_lines", customer_landing, CUSTOMERS),
    ):
        lines = (
            LandingZone(spark, root, feed)
            .lines()
            .select(F.monotonically_increasing_id().alias("line_id"), "*")
        )
        parquet.overwrite_table(lines, dataset.path(name))


# Reprocessing and merging


@command
def backfill_events(
    spark: SparkSession,
    *,
    raw: str,
    listing: str,
    curated: str,
    first: date | None = None,
    last: date | None = None,
    now: datetime | None = None,
) -> LoadReport:
    """Backfill a date range of raw events in a single merge, gated by quality checks."""
    ready_days = complete_days(read_parquet(spark, listing), EVENTS)
    table = events.event_table(spark, curated)
    return events.backfill_events(
        read_parquet(spark, raw), ready_days, table, first, last, now
    )


@command
def backfill_customers(
    spark: SparkSession,
    *,
    raw: str,
    staging: str,
    curated: str,
    first: date | None = None,
    last: date | None = None,
    now: datetime | None = None,
) -> LoadReport:
    """Backfill a date range of raw customers in a single merge, gated by quality checks."""
    table = VersionedTable(spark, curated)
    return customers.backfill_customers(
        read_parquet(spark, raw), staging, table, first, last, now
    )


@command
def catch_up_customers(
    spark: SparkSession, *, raw: str, curated: str, last: date | None = None
) -> None:
    """Publish the raw customer batches that have not yet been applied to the curated table."""
    customers.catch_up_customers(
        read_parquet(spark, raw), VersionedTable(spark, curated), last
    )


@command
def restage_customers(
    spark: SparkSession,
    *,
    raw: str,
    staging: str,
    first: date,
    last: date,
    now: datetime | None = None,
) -> None:
    """Rebuild a date range of the customer staging table from raw data, leaving other dates unchanged."""
    customers.restage_customers(read_parquet(spark, raw), staging, first, last, now)


@command
def publish_customers(spark: SparkSession, *, staging: str, curated: str) -> LoadReport:
    """Merge every staged daily customer batch that passes its quality checks."""
    return customers.publish_staged_customers(
        read_parquet(spark, staging), VersionedTable(spark, curated)
    )


@command
def upsert_newer_customers(spark: SparkSession, *, staging: str, curated: str) -> None:
    """Upsert staged customers without quality checks, never overwriting a newer version."""
    customers.upsert_newer_customers(
        read_parquet(spark, staging), VersionedTable(spark, curated)
    )


@command
def upsert_events(spark: SparkSession, *, staging: str, curated: str) -> None:
    """Upsert staged event batches without quality checks."""
    events.upsert_events(
        read_parquet(spark, staging), events.event_table(spark, curated)
    )


@command
def refresh_events(spark: SparkSession, *, staging: str, curated: str) -> None:
    """Apply late-arriving and corrected events, rewriting only the affected date partitions."""
    events.refresh_event_partitions(
        read_parquet(spark, staging), events.event_table(spark, curated)
    )


# Streaming


@command
def ingest_events(
    spark: SparkSession,
    *,
    landing: str,
    curated: str,
    output: str,
    run: StreamRun,
    now: datetime | None = None,
) -> None:
    """Upsert events from files added since the last run, quarantining invalid lines under the output directory."""
    lines = LandingZone(spark, landing, EVENTS).stream_lines(
        **micro_batch_limit_options(spark)
    )
    ingest.ingest_event_lines(
        lines, events.event_table(spark, curated), output, run, now
    ).awaitTermination()


@command
def append_events(
    spark: SparkSession, *, data_dir: str, output: str, run: StreamRun
) -> None:
    """Deduplicate the raw event stream and append new events to Parquet partitioned by event date."""
    ingest.append_new_events(
        _read_stream(spark, data_dir, "raw_events"), output, run
    ).awaitTermination()


@command
def track_customers(
    spark: SparkSession, *, data_dir: str, output: str, run: StreamRun
) -> None:
    """Maintain a table of each customer's latest cleaned record from the raw customer stream."""
    table = ingest.latest_customers_table(spark, output)
    ingest.track_latest_customers(
        _read_stream(spark, data_dir, "raw_customers"), table, run
    ).awaitTermination()


@command
def track_quality(
    spark: SparkSession,
    *,
    data_dir: str,
    output: str,
    run: StreamRun,
    now: datetime | None = None,
) -> None:
    """Maintain a table of per-batch data quality metrics from the raw event stream."""
    raw = _read_stream(spark, data_dir, "raw_events")
    monitors.track_quality_metrics(
        raw, VersionedTable(spark, output), run, now
    ).awaitTermination()


@command
def track_counts(
    spark: SparkSession, *, data_dir: str, output: str, run: StreamRun
) -> None:
    """Maintain the events and counts (per day and type) tables under the output directory from staged events."""
    events_table = events.event_table(spark, f"{output}/events")
    counts_table = VersionedTable(spark, f"{output}/counts")
    monitors.track_daily_counts(
        _read_stream(spark, data_dir, "staging_events"), events_table, counts_table, run
    ).awaitTermination()


@command
def track_orphans(
    spark: SparkSession,
    *,
    data_dir: str,
    output: str,
    run: StreamRun,
    grace_days: int = 1,
) -> None:
    """Maintain a state table of staged events that have no matching customer after the grace period."""
    staging_streams = [
        _read_stream(spark, data_dir, name)
        for name in ("staging_events", "staging_customers")
    ]
    customers_df = Dataset(spark, data_dir)["curated_customers"]
    state_table = monitors.orphan_state_table(spark, output)
    monitors.track_orphan_events(
        *staging_streams, customers_df, state_table, run, grace_days
    ).awaitTermination()


@command
def tracked_customers(spark: SparkSession, *, table: str) -> DataFrame:
    """Show each customer's latest record from the table maintained by track-customers."""
    return ingest.latest_customers_table(spark, table).read()


@command
def tracked_orphans(
    spark: SparkSession, *, data_dir: str, table: str, grace_days: int = 1
) -> DataFrame:
    """Show orphan events from the state table maintained by track-orphans. Use the same grace period for both."""
    customers_df = Dataset(spark, data_dir)["curated_customers"]
    return monitors.read_orphans(
        monitors.orphan_state_table(spark, table), customers_df, grace_days
    )


def _read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Dataset(spark, data_dir).stream(name, **micro_batch_limit_options(spark))


# Table queries and maintenance


@command
def sql(spark: SparkSession, *, tables: Mapping[str, str], statement: str) -> DataFrame:
    """Run a Spark SQL statement on the given tables, e.g. to export a curated table as plain Parquet."""
    _register_temp_views(spark, tables)
    return spark.sql(statement)


@command
def check(
    spark: SparkSession, *, tables: Mapping[str, str], statements: Sequence[str]
) -> None:
    """Run Spark SQL quality checks. A check passes if it returns a row in which every value is true."""
    _register_temp_views(spark, tables)
    sql_gate(spark, statements)


def _register_temp_views(spark: SparkSession, tables: Mapping[str, str]) -> None:
    for name, path in tables.items():
        read_table(spark, path).createOrReplaceTempView(name)


@command
def adopt(
    spark: SparkSession, *, input: str, table: str, by_event_day: bool = False
) -> None:
    """Initialize a curated table from existing Parquet files without copying them."""
    VersionedTable(
        spark, table, events.EVENT_DATE_LAYOUT if by_event_day else None
    ).adopt(input)


@command
def expire(
    spark: SparkSession, *, table: str, keep_days: int, today: date | None = None
) -> None:
    """Drop partitions older than the retention period from a date-partitioned table."""
    apply_retention(
        VersionedTable(spark, table), keep_days, today or datetime.now(UTC).date()
    )


@command
def unused_folders(spark: SparkSession, *, table: str, keep_versions: int) -> None:
    """Print the data directories that are not referenced by a table's latest versions."""
    for folder in VersionedTable(spark, table).unused_folders(keep_versions):
        print(folder)


@command
def store_by_day(
    spark: SparkSession,
    *,
    input: str,
    output: str,
    time_column: str,
    day_column: str,
    cluster_by: Sequence[str] = (),
) -> None:
    """Copy a table to Parquet partitioned by the date of a timestamp column, optionally clustered for lookups."""
    require_source_outside_output(spark, input, output)
    df = read_table(spark, input)
    if cluster_by:
        parquet.write_clustered(df, output, time_column, day_column, cluster_by)
    else:
        parquet.write_date_partitioned(df, output, time_column, day_column)


@command
def store_by_key(
    spark: SparkSession, *, input: str, output: str, key: str, slices: int = 200
) -> None:
    """Copy a table to hash-partitioned Parquet so that rows with the same key are co-located."""
    require_source_outside_output(spark, input, output)
    parquet.write_hash_partitioned(read_table(spark, input), output, key, slices)


@command
def compact(
    spark: SparkSession, *, input: str, output: str, max_files: int | None = None
) -> None:
    """Compact a table's small Parquet files into larger ones in a new directory, preserving its partitioning."""
    compaction.compact_files(spark, input, output, max_files)


@command
def compact_days(
    spark: SparkSession, *, table: str, rows_per_file: int = 1_000_000
) -> None:
    """Compact the date partitions of a curated table that have too many files for their row count."""
    compaction.compact_partitions(VersionedTable(spark, table), rows_per_file)


@command
def unify_batches(
    spark: SparkSession, *, input: str, columns: str, output: str
) -> None:
    """Union daily Parquet batches with different schemas into one table with the merged schema."""
    batch_paths = {
        day: folder.path for day, folder in list_date_folders(spark, input).items()
    }
    unify.unify_batches(spark, batch_paths, StructType.fromDDL(columns), output)
