"""Jobs that quarantine invalid lines, check error-rate thresholds and replay the quarantine."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.feeds import CUSTOMERS
from millrace.operators.frames import union_all, union_with_label
from millrace.plans.publish import SOURCE_DATE
from millrace.plans.quarantine import (
    check_quarantine_threshold,
    validate_customer_lines,
    validate_event_lines,
    quarantine_customer_lines,
    quarantine_event_lines,
)
from millrace.plans.recovery import ORIGIN, load_customer_lines, replay_customers
from millrace.queries import sql_parts as sql
from millrace.queries.defaults import DEFAULT_NOW
from millrace.queries.inputs import curated_customers
from millrace.sources.dataset import Dataset
from millrace.sources.versioned import VersionedTable
from millrace.sources.workspace import new_workspace

# Known misnamed fields from upstream producers, mapped to their canonical names.
EVENT_ALIASES = {"eventType": "event_type"}
CUSTOMER_ALIASES = {"customerId": "customer_id"}


def events_quarantine(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Split event lines into valid and quarantined; return each quarantined line with its location and reason."""
    lines = Dataset(spark, data_dir)["event_lines"]
    return quarantine_event_lines(
        lines, new_workspace(spark, "events-routed"), now
    ).quarantined


EVENTS_QUARANTINE_SQL = f"""
SELECT line_id, batch_date, file_name, raw_line,
       CASE WHEN doc IS NULL THEN 'malformed' WHEN event_id IS NULL THEN 'null_event_id'
            WHEN customer_id IS NULL THEN 'null_customer_id' WHEN event_timestamp IS NULL THEN 'null_event_timestamp'
            WHEN happened IS NULL THEN 'bad_timestamp' WHEN happened > {sql.NOW} THEN 'future_timestamp'
            WHEN event_type IS NULL THEN 'null_event_type' END AS reason
FROM (SELECT *, {sql.parse_iso_timestamp("event_timestamp")} AS happened FROM {sql.EVENT_LINES})
WHERE reason IS NOT NULL
"""


def customers_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every customer line to the cleaned output or to quarantine, and return each line's outcome."""
    lines = Dataset(spark, data_dir)["customer_lines"]
    routed = quarantine_customer_lines(lines, new_workspace(spark, "customers-routed"))
    return union_all(routed).select(
        "line_id", "batch_date", "reason", "customer_id", "raw_line"
    )


CUSTOMERS_QUARANTINE_SQL = f"""
SELECT line_id, batch_date, reason, if(reason IS NULL, trim(customer_id, ' '), NULL) AS customer_id,
       if(reason IS NULL, NULL, raw_line) AS raw_line
FROM (SELECT *, CASE WHEN doc IS NULL THEN 'malformed' WHEN customer_id IS NULL THEN 'null_key'
                     WHEN trim(customer_id, ' ') = '' THEN 'blank_key'
                     WHEN sent_time IS NOT NULL AND updated_at IS NULL THEN 'bad_timestamp' END AS reason
      FROM {sql.TYPED_CUSTOMER_LINES})
"""


def quarantine_budget_check(
    spark: SparkSession,
    data_dir: str,
    max_percent: float = 8,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Check the invalid-line rate per feed and day against ``max_percent``, and report the top rejection reason."""
    dataset = Dataset(spark, data_dir)
    validated = {
        "events": validate_event_lines(dataset["event_lines"], now),
        "customers": validate_customer_lines(dataset["customer_lines"]),
    }
    return union_with_label(
        {
            feed: check_quarantine_threshold(lines, max_percent)
            for feed, lines in validated.items()
        },
        "feed",
    )


QUARANTINE_BUDGET_CHECK_SQL = f"""
WITH reasons AS (
    SELECT 'events' AS feed, l.batch_date, reason, count(*) AS n
    FROM event_lines l LEFT JOIN ({EVENTS_QUARANTINE_SQL}) USING (line_id) GROUP BY ALL
    UNION ALL
    SELECT 'customers', batch_date, reason, count(*) FROM ({CUSTOMERS_QUARANTINE_SQL}) GROUP BY ALL
)
SELECT feed, batch_date, sum(n)::BIGINT AS line_count, sum(if(reason IS NULL, 0, n))::BIGINT AS bad_lines,
       first(reason ORDER BY n DESC, reason) FILTER (reason IS NOT NULL) AS top_reason,
       100 * bad_lines <= 8 * line_count AS passed
FROM reasons GROUP BY feed, batch_date
"""


def events_quarantine_replay(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Revalidate quarantined event lines with field aliases applied, and return the recovered events."""
    dataset = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "events-replay")
    quarantined_df = quarantine_event_lines(
        dataset["event_lines"], f"{workspace}/first", now
    ).quarantined
    return quarantine_event_lines(
        quarantined_df, f"{workspace}/replayed", now, EVENT_ALIASES
    ).valid


_RETYPED_EVENT_LINES = f"""(SELECT * REPLACE (json_extract_string(doc, 'eventType') AS event_type)
    FROM (SELECT * FROM {sql.EVENT_LINES} WHERE event_type IS NULL))"""

EVENTS_QUARANTINE_REPLAY_SQL = f"""
SELECT line_id, batch_date, file_name, {sql.EVENT_COLUMNS} FROM {sql.valid(_RETYPED_EVENT_LINES)}
"""


def customers_quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate quarantined customer lines with field aliases applied, and return the recovered records."""
    dataset = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "customers-replay")
    quarantined_df = quarantine_customer_lines(
        dataset["customer_lines"], f"{workspace}/first"
    ).quarantined
    return quarantine_customer_lines(
        quarantined_df, f"{workspace}/replayed", CUSTOMER_ALIASES
    ).valid


_REKEYED_CUSTOMER_LINES = f"""(SELECT * REPLACE (json_extract_string(doc, 'customerId') AS customer_id)
    FROM (SELECT * FROM {sql.TYPED_CUSTOMER_LINES} WHERE customer_id IS NULL))"""

CUSTOMERS_QUARANTINE_REPLAY_SQL = f"""
SELECT line_id, batch_date, file_name, {sql.CUSTOMER_COLUMNS} FROM {sql.cleaned_customers_sql(_REKEYED_CUSTOMER_LINES)}
WHERE sent_time IS NULL OR updated_at IS NOT NULL
"""


def customers_recovery_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered customer lines, replay the quarantine, and return each curated row with its origin."""
    dataset = Dataset(spark, data_dir)
    workspace = new_workspace(spark, "customers-recovery")
    curated = curated_customers(dataset, f"{workspace}/curated")
    quarantine = VersionedTable(spark, f"{workspace}/quarantine")
    load_customer_lines(
        dataset["customer_lines"].filter(F.col("file_name") == CUSTOMERS.awaited_file),
        curated,
        quarantine,
    )
    replay_customers(quarantine, curated, CUSTOMER_ALIASES)
    return curated.read().select(*CUSTOMERS.fields, SOURCE_DATE, ORIGIN)


_BOTH_PASSES = f"""(SELECT *, 'load' AS origin FROM {sql.cleaned_customers_sql(sql.TYPED_CUSTOMER_LINES)}
    UNION ALL SELECT *, 'replay' FROM {sql.cleaned_customers_sql(_REKEYED_CUSTOMER_LINES)})
    WHERE file_name = 'customers.json' AND (sent_time IS NULL OR updated_at IS NOT NULL)"""
_WINNING_LINES = sql.top_row_per_group(
    _BOTH_PASSES, "customer_id", "batch_date, updated_at, name, email, line_id"
)

CUSTOMERS_RECOVERY_PUBLISH_SQL = f"""
SELECT {sql.CUSTOMER_COLUMNS}, source_date, origin
FROM {sql.merged_customers_sql(_WINNING_LINES, "t.country", "s.batch_date AS source_date", "s.origin")}
"""
