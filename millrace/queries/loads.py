"""End-to-end loads from source data to curated tables: daily runs, backfills and failure recovery."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from millrace.feeds import CUSTOMERS, EVENTS
from millrace.operators.deliveries import complete_days
from millrace.operators.frames import union_with_label
from millrace.plans.contacts import ContactLoad
from millrace.plans.customers import (
    PUBLISHED_COLUMNS,
    CustomerLoad,
    backfill_customers,
    catch_up_customers,
    prepare_catch_up,
)
from millrace.plans.events import EventLoad, backfill_events
from millrace.plans.lineage import write_lineage
from millrace.plans.platform import load_platform
from millrace.plans.publish import SOURCE_DATE, read_with_source_date
from millrace.plans.recovery import QuarantiningEventLoad
from millrace.plans.run_log import event_run_summary, read_run_log
from millrace.plans.runs import DailyLoad, LoadPaths
from millrace.queries import sql_parts as sql
from millrace.queries.defaults import DEFAULT_NOW
from millrace.queries.inputs import (
    curated_customers,
    curated_events,
    create_customer_landing_zone,
    create_event_landing_zone,
)
from millrace.sources.dataset import Dataset
from millrace.sources.landing import LandingZone
from millrace.sources.versioned import VersionedTable
from millrace.sources.workspace import new_workspace, scratch


def _gated_events_sql(source: str) -> str:
    """Build SQL for the top-ranked record per event across completed batches that pass their quality checks."""
    deduplicated_sql = sql.top_row_per_group(
        sql.valid_events_sql(source), "batch_date, event_id", sql.EVENT_RANK_COLUMNS
    )
    passing_batches_sql = f"""(SELECT * FROM {deduplicated_sql} WHERE batch_date IN {sql.COMPLETED_DAYS}
        QUALIFY count(*) FILTER (event_type IS NULL OR event_timestamp > {sql.NOW})
                OVER (PARTITION BY batch_date) = 0)"""
    return sql.top_row_per_group(
        passing_batches_sql, "event_id", sql.EVENT_RANK_COLUMNS
    )


def _replayed_customers_sql(condition: str = "true") -> str:
    """Build SQL for each customer's record from the latest raw batch that matches ``condition``."""
    versions_sql = f"{sql.cleaned_customers_sql(sql.RAW_CUSTOMERS)} WHERE {condition}"
    return sql.top_row_per_group(
        versions_sql, "customer_id", "batch_date, updated_at, seq"
    )


def _build_load_paths(
    landing_zone: LandingZone, curated: VersionedTable, log: str | None = None
) -> LoadPaths:
    layers_dir = new_workspace(landing_zone.spark, f"{landing_zone.feed.name}-layers")
    return LoadPaths(
        landing_zone.root.path,
        f"{layers_dir}/refined",
        f"{layers_dir}/staging",
        curated.root.path,
        log,
    )


def _run_daily_loads(
    load_cls: type[DailyLoad],
    landing_zone: LandingZone,
    curated: VersionedTable,
    **options,
) -> DataFrame:
    """Run a daily load for each batch date in the landing zone and return the curated table."""
    load_cls(
        landing_zone.spark, _build_load_paths(landing_zone, curated), **options
    ).run_days(landing_zone.days())
    return curated.read().select(*landing_zone.feed.fields)


def events_daily_load(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Run the quality-gated daily event load for each landed batch, oldest first, and return the curated table."""
    dataset = Dataset(spark, data_dir)
    curated = curated_events(dataset, new_workspace(spark, "events-daily"))
    with scratch(spark, "landing") as landing_dir:
        return _run_daily_loads(
            EventLoad,
            create_event_landing_zone(dataset, landing_dir.path, with_markers=True),
            curated,
            now=now,
        )


EVENTS_DAILY_LOAD_SQL = (
    f"SELECT * FROM {sql.merged_events_sql(_gated_events_sql(sql.EVENT_LINES))}"
)


def events_load_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    max_bad_percent: float = 10,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Load each landed batch, quarantining invalid lines, and return the curated table.

    A batch is rejected if its percentage of invalid lines exceeds ``max_bad_percent``.
    """
    dataset = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "events-quarantining")
    curated = curated_events(dataset, f"{workspace}/curated")
    options = {
        "quarantine": f"{workspace}/quarantine",
        "max_bad_percent": max_bad_percent,
        "now": now,
    }
    with scratch(spark, "landing") as landing_dir:
        landing_zone = create_event_landing_zone(
            dataset, landing_dir.path, with_markers=True
        )
        return _run_daily_loads(QuarantiningEventLoad, landing_zone, curated, **options)


_WITHIN_BUDGET = f"""(SELECT * FROM {sql.valid(sql.EVENT_LINES)}
    JOIN (SELECT batch_date, count(*) AS n FROM event_lines GROUP BY ALL) USING (batch_date)
    WHERE batch_date IN {sql.COMPLETED_DAYS} QUALIFY 10 * (n - count(*) OVER (PARTITION BY batch_date)) <= n)"""

EVENTS_LOAD_WITH_QUARANTINE_SQL = f"""
SELECT * FROM {sql.merged_events_sql(sql.top_row_per_group(_WITHIN_BUDGET, "event_id", sql.EVENT_RANK_COLUMNS))}
"""


def events_load_audit_log(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Run the daily event load for each landed batch and return a summary of each run from the run log."""
    dataset = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "events-audited")
    with scratch(spark, "landing") as landing_dir:
        landing_zone = create_event_landing_zone(
            dataset, landing_dir.path, with_markers=True
        )
        paths = _build_load_paths(
            landing_zone,
            curated_events(dataset, f"{workspace}/curated"),
            log=f"{workspace}/log",
        )
        EventLoad(spark, paths, now).run_days(landing_zone.days())
    return event_run_summary(read_run_log(spark, paths.log))


EVENTS_LOAD_AUDIT_LOG_SQL = f"""
WITH usable AS {sql.valid_events_sql(sql.EVENT_LINES)},
staged AS {sql.top_row_per_group("usable", "batch_date, event_id", sql.EVENT_RANK_COLUMNS)},
checked AS (
    SELECT batch_date, count(event_id) AS staged_rows, count(event_id) - count(event_type) AS null_types,
           count(*) FILTER (event_timestamp > {sql.NOW}) AS future_times,
           if(staged_rows > 0 AND null_types + future_times = 0, 'published', 'refused') AS status
    FROM (SELECT DISTINCT batch_date FROM {sql.COMPLETED_DAYS}) LEFT JOIN staged USING (batch_date) GROUP BY batch_date
),
versions AS (
    SELECT batch_date, (customer_id, event_type, event_timestamp) AS later,
           lag(later) OVER (PARTITION BY event_id ORDER BY batch_date NULLS FIRST) AS earlier
    FROM (SELECT NULL AS batch_date, {sql.EVENT_COLUMNS} FROM {sql.CURATED_EVENTS} UNION ALL
          SELECT batch_date, {sql.EVENT_COLUMNS} FROM staged JOIN checked USING (batch_date) WHERE status = 'published')
),
runs AS (
    SELECT batch_date, status, (SELECT count(*) FROM event_lines WHERE batch_date = c.batch_date) AS input_lines,
           (SELECT count(*) FROM event_lines ANTI JOIN usable USING (line_id) WHERE batch_date = c.batch_date)
               AS rejected_lines,
           staged_rows, null_types, future_times,
           (SELECT count(*) FROM versions WHERE batch_date = c.batch_date AND earlier IS NULL) AS inserted_rows,
           (SELECT count(earlier) FROM versions WHERE batch_date = c.batch_date AND earlier IS DISTINCT FROM later)
               AS changed_rows,
           (SELECT count(*) FROM versions WHERE earlier IS NULL AND coalesce(batch_date <= c.batch_date, true))
               AS curated_rows
    FROM checked c
)
SELECT * REPLACE (coalesce(status, 'no_marker') AS status)
FROM (SELECT DISTINCT batch_date FROM event_lines) LEFT JOIN runs USING (batch_date)
"""


def events_lineage(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Trace each landed event line to its daily load outcome and to the source line of the event's current version."""
    dataset = Dataset(spark, data_dir)
    completed_dates = complete_days(dataset["landing_files"], EVENTS)
    return write_lineage(
        dataset["event_lines"],
        completed_dates,
        new_workspace(spark, "events-lineage"),
        now,
    )


_MARKED_LINES = (
    f"{sql.valid_events_sql(sql.EVENT_LINES)} WHERE batch_date IN {sql.COMPLETED_DAYS}"
)

EVENTS_LINEAGE_SQL = f"""
WITH staged AS (
    SELECT line_id, event_id, batch_date, coalesce(event_type IS NULL OR event_timestamp > {sql.NOW}, false) AS blocks,
           bool_or(blocks) OVER (PARTITION BY batch_date) AS held
    FROM {sql.top_row_per_group(_MARKED_LINES, "batch_date, event_id", f"{sql.EVENT_RANK_COLUMNS}, line_id")}
)
SELECT l.line_id, l.batch_date, file_name, l.event_id,
       CASE WHEN l.batch_date NOT IN {sql.COMPLETED_DAYS} THEN 'no_marker' WHEN doc IS NULL THEN 'malformed'
            WHEN l.event_id IS NULL OR customer_id IS NULL OR event_timestamp IS NULL THEN 'null_field'
            WHEN s.line_id IS NULL THEN 'duplicate' WHEN s.blocks THEN 'blocking' WHEN s.held THEN 'held_back'
            WHEN c.line_id <> l.line_id THEN 'overwritten' ELSE 'current' END AS fate,
       c.line_id AS current_line_id
FROM {sql.EVENT_LINES} l LEFT JOIN staged s ON s.line_id = l.line_id
LEFT JOIN {sql.top_row_per_group("staged WHERE NOT held", "event_id", "batch_date")} c ON c.event_id = l.event_id
"""


def customer_contacts_daily_load(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Run the basic daily customer load for each landed batch, oldest first, and return the curated table."""
    dataset = Dataset(spark, data_dir)
    curated = curated_customers(dataset, new_workspace(spark, "contacts-daily"))
    with scratch(spark, "landing") as landing_dir:
        return _run_daily_loads(
            ContactLoad,
            create_customer_landing_zone(dataset, landing_dir.path),
            curated,
            now=now,
        )


_LANDED_RANK = "batch_date, updated_at, name, email"
_ALL_FIELDS_NAMED = " AND ".join(
    f"count(json_type(doc, '{name}')) OVER same_day > 0" for name in CUSTOMERS.fields
)
_LANDED_CONTACTS = f"""(SELECT * FROM {sql.CUSTOMER_LINES} WHERE file_name = 'customers.json'
    WINDOW same_day AS (PARTITION BY batch_date) QUALIFY {_ALL_FIELDS_NAMED} AND customer_id IS NOT NULL)"""
_LATEST_CONTACTS = sql.top_row_per_group(_LANDED_CONTACTS, "customer_id", _LANDED_RANK)

CUSTOMER_CONTACTS_DAILY_LOAD_SQL = f"""
SELECT * FROM {sql.merged_customers_sql(_LATEST_CONTACTS, "t.country", "t.updated_at", setting="name, email")}
"""


def customers_daily_load(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Run the strict daily customer load for each landed batch, oldest first, and return the curated table."""
    dataset = Dataset(spark, data_dir)
    curated = curated_customers(dataset, new_workspace(spark, "customers-daily"))
    with scratch(spark, "landing") as landing_dir:
        return _run_daily_loads(
            CustomerLoad,
            create_customer_landing_zone(dataset, landing_dir.path),
            curated,
            now=now,
        )


_LATEST_LANDED_CUSTOMERS = sql.top_row_per_group(
    f"{sql.cleaned_customers_sql(sql.TYPED_CUSTOMER_LINES)} WHERE file_name = 'customers.json'",
    "customer_id",
    _LANDED_RANK,
)

CUSTOMERS_DAILY_LOAD_SQL = f"SELECT {sql.CUSTOMER_COLUMNS} FROM {sql.merged_customers_sql(_LATEST_LANDED_CUSTOMERS, 't.country')}"


def events_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date | None = None,
    last: date | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Backfill a date range of raw events in one job and return the curated table with each row's source date."""
    dataset = Dataset(spark, data_dir)
    curated = curated_events(dataset, new_workspace(spark, "events-backfill"))
    backfill_events(
        dataset["raw_events"],
        complete_days(dataset["landing_files"], EVENTS),
        curated,
        first,
        last,
        now,
    )
    return read_with_source_date(curated).select(*EVENTS.fields, SOURCE_DATE)


EVENTS_BACKFILL_SQL = f"SELECT * FROM {sql.merged_events_sql(_gated_events_sql('raw_events'), 's.batch_date AS source_date')}"


def customers_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date | None = None,
    last: date | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Backfill a date range of raw customers in one job and return the curated table with each row's source date."""
    dataset = Dataset(spark, data_dir)
    paths = LoadPaths.under(new_workspace(spark, "customers-backfill"))
    curated = curated_customers(dataset, paths.curated)
    backfill_customers(
        dataset["raw_customers"], paths.staging, curated, first, last, now
    )
    return read_with_source_date(curated).select(*CUSTOMERS.fields, SOURCE_DATE)


CUSTOMERS_BACKFILL_SQL = f"""
SELECT {sql.CUSTOMER_COLUMNS}, source_date
FROM {sql.merged_customers_sql(_replayed_customers_sql(), "t.country", "s.batch_date AS source_date")}
"""


def customers_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_at: date = date(2026, 9, 15)
) -> DataFrame:
    """Simulate failure recovery: stop a load before it publishes batches from ``stop_at`` onward, then resume it.

    Returns the snapshot visible to readers in each ``phase``. The resumed load recovers its state from the
    table path alone.
    """
    dataset = Dataset(spark, data_dir)
    table_path = new_workspace(spark, "customers-resume")
    raw_df = dataset["raw_customers"]
    curated = curated_customers(dataset, table_path)
    catch_up_customers(raw_df, curated, last=stop_at - timedelta(days=1))
    prepare_catch_up(raw_df, curated)
    stopped_df = curated.read()

    reopened_table = VersionedTable(spark, table_path)
    catch_up_customers(raw_df, reopened_table)
    return union_with_label(
        {"stopped": stopped_df, "resumed": reopened_table.read()}, "phase"
    ).select("phase", *PUBLISHED_COLUMNS)


_BEFORE_THE_STOP = _replayed_customers_sql("batch_date < DATE '2026-09-15'")

CUSTOMERS_RESUME_AFTER_STOP_SQL = f"""
SELECT 'stopped' AS phase, * FROM {sql.merged_customers_sql(_BEFORE_THE_STOP)}
UNION ALL
SELECT 'resumed', * FROM {sql.merged_customers_sql(_replayed_customers_sql())}
"""


def customer_platform_load(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Load both raw feeds end to end into new tables and return the published events enriched with customer country."""
    dataset = Dataset(spark, data_dir)
    tables = load_platform(
        dataset["raw_events"],
        dataset["raw_customers"],
        new_workspace(spark, "platform"),
        now,
    )
    return tables.events.select(
        *EVENTS.fields, "event_date", "known_customer", "country"
    )


CUSTOMER_PLATFORM_LOAD_SQL = f"""
SELECT {sql.EVENT_COLUMNS}, event_timestamp::DATE AS event_date, c.seq IS NOT NULL AS known_customer, country
FROM {sql.top_row_per_group(sql.valid("raw_events"), "event_id", sql.EVENT_RANK_COLUMNS)}
LEFT JOIN {sql.top_row_per_group(sql.cleaned_customers_sql(sql.RAW_CUSTOMERS), "customer_id", "updated_at, seq")} c USING (customer_id)
"""
