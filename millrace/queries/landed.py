"""Queries that read and audit landing zone files before they are loaded."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.feeds import CUSTOMERS, EVENT_FILE_PATTERN, EVENTS
from millrace.operators.deliveries import audit_files, delivery_status
from millrace.operators.frames import union_all, union_with_label
from millrace.operators.parsing import parse_objects, parse_records
from millrace.operators.periods import days_between
from millrace.operators.schema_audit import (
    check_required_fields,
    check_schema,
    infer_field_types,
    schema_drift,
)
from millrace.queries import sql_parts as sql
from millrace.queries.defaults import FIRST_DAY, LAST_DAY
from millrace.queries.inputs import (
    create_customer_landing_zone,
    create_event_landing_zone,
)
from millrace.sources.dataset import Dataset
from millrace.sources.workspace import new_workspace

# (feed, table of landed lines, table of older, already parsed records)
_FEED_TABLES = (
    (EVENTS, "event_lines", "raw_events"),
    (CUSTOMERS, "customer_lines", "raw_customers"),
)

_DECLARED_FIELDS = f"""(
    SELECT 'events' AS feed, *, unnest(string_split('{sql.EVENT_COLUMNS}', ', ')) AS field_name
    FROM {sql.parse_json_objects("event_lines")}
    UNION ALL
    SELECT 'customers', *, unnest(string_split('{sql.CUSTOMER_COLUMNS}', ', ')) FROM {sql.parse_json_objects("customer_lines")})"""


def _json_fields_sql(lines: str) -> str:
    """Build SQL that returns one row per top-level field of every line that is a JSON object."""
    return f"""(
    SELECT batch_date, f.key AS field_name, f.type IN ('BIGINT', 'UBIGINT') AS is_integer,
           CASE f.type WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                       WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_kind
    FROM {sql.parse_json_objects(lines)} l, json_each(l.doc) f)"""


def customers_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all daily customer batches with the declared schema, tolerating malformed lines and invalid values."""
    landing_zone = create_customer_landing_zone(
        Dataset(spark, data_dir), new_workspace(spark, "customer-files")
    )
    return parse_records(landing_zone.lines(), CUSTOMERS.schema, keep=["batch_date"])


CUSTOMERS_TYPED_READ_SQL = f"""
SELECT batch_date, {sql.CUSTOMER_COLUMNS} FROM {sql.TYPED_CUSTOMER_LINES} WHERE trim(raw_line, ' ' || chr(9)) <> ''
"""


def completed_batches_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only event batches that have a _SUCCESS marker, tagging each record with its batch date and file name."""
    landing_zone = create_event_landing_zone(
        Dataset(spark, data_dir), new_workspace(spark, "event-files"), with_markers=True
    )
    return parse_objects(
        landing_zone.lines(landing_zone.complete_days()),
        EVENTS.schema,
        keep=["batch_date", "file_name"],
    )


COMPLETED_BATCHES_READ_SQL = f"""
SELECT batch_date, file_name, {sql.EVENT_COLUMNS} FROM {sql.EVENT_LINES}
WHERE doc IS NOT NULL AND batch_date IN {sql.COMPLETED_DAYS}
"""


def event_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer field names and types from all landed events, including undeclared fields."""
    return infer_field_types(Dataset(spark, data_dir)["event_lines"])


EVENT_SCHEMA_INFERENCE_SQL = f"""
SELECT field_name,
       CASE WHEN count(DISTINCT json_kind) <> 1 THEN 'string'
            WHEN count(*) FILTER (is_integer) = count(json_kind) THEN 'integer'
            ELSE min(json_kind) END AS field_type,
       count(*) AS present_lines, count(*) - count(json_kind) AS null_lines
FROM {_json_fields_sql("event_lines")} GROUP BY field_name
"""


def event_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event fields that were added, removed or changed type between consecutive daily batches."""
    return schema_drift(Dataset(spark, data_dir)["event_lines"], "batch_date")


def customer_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily customer schema drift, which a read with the declared schema would mask as nulls."""
    return schema_drift(Dataset(spark, data_dir)["customer_lines"], "batch_date")


def _schema_drift_sql(lines: str) -> str:
    return f"""
WITH shapes AS (
    SELECT batch_date AS day, field_name, json_kind, count(*) AS line_count
    FROM {_json_fields_sql(lines)} WHERE json_kind IS NOT NULL GROUP BY ALL
), steps AS (
    SELECT batch_date, lag(batch_date) OVER (ORDER BY batch_date) AS previous_date FROM {lines} GROUP BY batch_date
)
SELECT batch_date, field_name, json_kind, previous_date,
       if(day = batch_date, 'appeared', 'vanished') AS change_type, line_count
FROM steps JOIN shapes ON day IN (batch_date, previous_date)
WHERE previous_date IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY batch_date, field_name, json_kind) = 1
"""


EVENT_SCHEMA_DRIFT_SQL = _schema_drift_sql("event_lines")
CUSTOMER_SCHEMA_DRIFT_SQL = _schema_drift_sql("customer_lines")


def required_fields_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required fields missing from each landed file."""
    dataset = Dataset(spark, data_dir)
    reports = {
        feed.name: check_required_fields(
            dataset[table], feed.fields, by=["batch_date", "file_name"]
        )
        for feed, table, _ in _FEED_TABLES
    }
    return union_with_label(reports, "feed")


REQUIRED_FIELDS_CHECK_SQL = f"""
SELECT feed, batch_date, file_name, max(records) AS records,
       coalesce(string_agg(field_name, ',' ORDER BY field_name) FILTER (named = 0), '') AS missing_fields,
       min(named) > 0 AS passed
FROM (SELECT feed, batch_date, file_name, field_name, count(doc) AS records, count(json_type(doc, field_name)) AS named
      FROM {_DECLARED_FIELDS} GROUP BY ALL)
GROUP BY ALL
"""


def field_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count type mismatches in the landed data per batch date and declared field."""
    dataset = Dataset(spark, data_dir)
    reports = {
        feed.name: check_schema(dataset[table], feed.schema, by=["batch_date"])
        for feed, table, _ in _FEED_TABLES
    }
    return union_with_label(reports, "feed")


FIELD_TYPE_CHECK_SQL = f"""
WITH sent AS (
    SELECT *, nullif(json_type(doc, field_name), 'NULL') AS kind, json_extract_string(doc, field_name) AS content
    FROM {_DECLARED_FIELDS}
), judged AS (
    SELECT *, CASE WHEN field_name = 'updated_at' AND kind IN ('BIGINT', 'UBIGINT') THEN true
                   WHEN field_name IN ('updated_at', 'event_timestamp') THEN {sql.parse_iso_timestamp("content")} IS NOT NULL
                   ELSE kind = 'VARCHAR' END AS fits
    FROM sent
)
SELECT feed, batch_date, field_name, count(kind) AS value_count, count(kind) FILTER (NOT fits) AS misfits,
       misfits = 0 AS passed
FROM judged GROUP BY feed, batch_date, field_name
"""


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all landed event files in one job: naming convention, size, line count and presence in the file listing."""
    dataset = Dataset(spark, data_dir)
    return audit_files(
        dataset["event_lines"], dataset["landing_files"], EVENTS, EVENT_FILE_PATTERN
    )


FILE_MANIFEST_SQL = r"""
WITH entries AS (
    SELECT batch_date, file_name, raw_line FROM event_lines
    UNION ALL
    SELECT batch_date, file_name, NULL FROM landing_files
    WHERE feed = 'events' AND batch_date IN (SELECT batch_date FROM event_lines)
)
SELECT batch_date, file_name, bool_or(raw_line IS NULL) AS listed, count(raw_line) AS line_count,
       coalesce(sum(strlen(raw_line) + 1), 0)::BIGINT AS size_bytes,
       regexp_full_match(file_name, 'events-[0-9]{4}\.json') AS name_ok,
       listed AND name_ok AND line_count > 0 AS passed
FROM entries WHERE file_name <> '_SUCCESS' GROUP BY batch_date, file_name
"""


def batch_readiness(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Report input completeness, timeliness and volume per feed and batch date, ahead of a backfill."""
    dataset = Dataset(spark, data_dir)
    batch_dates = days_between(first, last)
    reports = {}
    for feed, *tables in _FEED_TABLES:
        records_df = union_all(dataset[table].select("batch_date") for table in tables)
        reports[feed.name] = delivery_status(
            records_df, dataset["landing_files"], feed, batch_dates
        )
    return union_with_label(reports, "feed")


BATCH_READINESS_SQL = f"""
WITH feeds(feed, awaited, due) AS (
    VALUES ('events', '_SUCCESS', INTERVAL '28 hours'), ('customers', 'customers.json', INTERVAL '26 hours 30 minutes')
), delivered AS (
    SELECT 'events' AS feed, batch_date FROM raw_events UNION ALL SELECT 'events', batch_date FROM event_lines
    UNION ALL SELECT 'customers', batch_date FROM raw_customers
    UNION ALL SELECT 'customers', batch_date FROM customer_lines
), folders AS (
    SELECT f.feed, day, due, count(file_name) AS files, count(*) FILTER (file_name <> '_SUCCESS') AS data_files,
           max(landed_at) FILTER (file_name = awaited) AS landed,
           max(expected_files) FILTER (file_name = awaited) AS announced
    FROM feeds f JOIN {sql.LOAD_DAYS} ON true
    LEFT JOIN {sql.in_utc("landing_files", "landed_at")} l ON l.feed = f.feed AND batch_date = day
    GROUP BY ALL
)
SELECT feed, day AS batch_date, data_files,
       (SELECT count(*) FROM delivered d WHERE d.feed = folders.feed AND d.batch_date = day) AS records,
       CASE WHEN files = 0 THEN 'missing' WHEN landed IS NULL THEN 'incomplete'
            WHEN announced <> data_files THEN 'wrong_file_count' WHEN landed > day + due THEN 'late'
            ELSE 'ready' END AS status
FROM folders
"""
