"""Data quality checks on the staging and curated tables."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.feeds import CUSTOMERS, EVENTS
from millrace.operators.frames import union_with_label
from millrace.operators.gate import run_daily_checks
from millrace.operators.integrity import (
    check_distribution,
    check_freshness,
    check_primary_key,
    find_misspelled_values,
    find_unknown_values,
)
from millrace.operators.periods import days_between
from millrace.operators.rules import evaluate_rules, get_allowed_values
from millrace.plans.customers import customer_checks
from millrace.plans.events import event_checks
from millrace.queries import sql_parts as sql
from millrace.queries.defaults import DEFAULT_NOW, FIRST_DAY, LAST_DAY
from millrace.sources.dataset import Dataset


def events_staging_checks(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Run the five pre-publish checks on each staged event batch, including expected dates with no batch."""
    staging_df = Dataset(spark, data_dir)["staging_events"]
    return run_daily_checks(
        staging_df, event_checks(now), "batch_date", days_between(first, last)
    ).drop("message")


EVENTS_STAGING_CHECKS_SQL = f"""
WITH days AS (SELECT day FROM {sql.LOAD_DAYS} UNION SELECT batch_date FROM staging_events),
counts AS (
    SELECT day, count(batch_date) AS row_count, count(batch_date) - count(customer_id) AS null_customer_id,
           count(*) FILTER (copy_number = 2) AS duplicate_event_id,
           count(*) FILTER (event_timestamp > {sql.NOW}) AS future_timestamp,
           count(batch_date) - count(event_type) AS null_event_type
    FROM days LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY batch_date, event_id) AS copy_number
                         FROM {sql.STAGING_EVENTS}) ON batch_date = day
    GROUP BY day
)
SELECT day AS batch_date, check_name, observed, (observed > 0) = (check_name = 'row_count') AS passed,
       bool_and(passed) OVER (PARTITION BY day) AS publishable
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE day) INTO NAME check_name VALUE observed)
"""


def customers_staging_checks(
    spark: SparkSession, data_dir: str, first: date = FIRST_DAY, last: date = LAST_DAY
) -> DataFrame:
    """Run the three pre-publish checks on each staged customer batch, including expected dates with no rows."""
    staging_df = Dataset(spark, data_dir)["staging_customers"]
    return run_daily_checks(
        staging_df, customer_checks(), "ingestion_date", days_between(first, last)
    ).drop("publishable")


CUSTOMERS_STAGING_CHECKS_SQL = f"""
WITH days AS (SELECT day FROM {sql.LOAD_DAYS} UNION SELECT ingestion_date FROM staging_customers),
counts AS (
    SELECT day, count(ingestion_date) AS row_count, count(ingestion_date) - count(customer_id) AS null_customer_id,
           count(*) FILTER (copy_number = 2) AS duplicate_customer_id
    FROM days LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY ingestion_date, customer_id) AS copy_number
                         FROM staging_customers) ON ingestion_date = day
    GROUP BY day
)
SELECT day AS ingestion_date, check_name, observed, (observed > 0) = (check_name = 'row_count') AS passed,
       CASE WHEN passed THEN NULL WHEN check_name = 'row_count' THEN 'No customer records found'
            WHEN check_name = 'null_customer_id' THEN 'customer_id contains NULL values'
            ELSE 'Duplicate customer_id detected' END AS message
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE day) INTO NAME check_name VALUE observed)
"""

# Maps each table to its business key and the batch columns within which that key must be unique.
_KEYS = {
    "raw_events": (EVENTS.key, ["batch_date"]),
    "staging_events": (EVENTS.key, ["batch_date"]),
    "curated_events": (EVENTS.key, []),
    "raw_customers": (CUSTOMERS.key, ["batch_date"]),
    "staging_customers": (CUSTOMERS.key, ["ingestion_date"]),
    "curated_customers": (CUSTOMERS.key, []),
}


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the business key is non-null and unique in every layer, from raw to curated."""
    dataset = Dataset(spark, data_dir)
    return union_with_label(
        {
            table: check_primary_key(dataset[table], *spec)
            for table, spec in _KEYS.items()
        },
        "table_name",
    )


PRIMARY_KEY_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS total_rows, count(*) - count({key}) AS null_key_rows,
               count({key}) FILTER (copy_number = 2) AS duplicate_keys,
               count({key}) FILTER (copy_number > 1) AS surplus_rows, null_key_rows + duplicate_keys = 0 AS passed
        FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join([key, *batch_cols])}) AS copy_number FROM {table})"""
    for table, (key, batch_cols) in _KEYS.items()
)

# Maps each field with configured allowed values to its table and that table's batch date column.
_RESTRICTED_FIELDS = {
    "event_type": ("staging_events", "batch_date"),
    "country": ("staging_customers", "ingestion_date"),
}


def allowed_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged event types and countries outside their allowed values. An empty result means the check passed."""
    dataset = Dataset(spark, data_dir)
    reports = {}
    for field, (table, date_col) in _RESTRICTED_FIELDS.items():
        allowed_df = get_allowed_values(dataset["allowed_values"], field).select(
            "allowed_value"
        )
        reports[field] = find_unknown_values(
            dataset[table], field, allowed_df, date_col
        ).withColumnRenamed(field, "bad_value")
    return union_with_label(reports, "field_name")


ALLOWED_VALUES_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{field}' AS field_name, {field} AS bad_value, count(*) AS row_count,
               min({date_col}) AS first_date, max({date_col}) AS last_date
        FROM {table} WHERE {field} IS NOT NULL
         AND {field} NOT IN (SELECT allowed_value FROM allowed_values a WHERE a.field_name = '{field}')
        GROUP BY {field}""" for field, (table, date_col) in _RESTRICTED_FIELDS.items()
)


def orphan_customers_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer IDs in staged events that are missing from curated customers, flagging those awaiting publish."""
    dataset = Dataset(spark, data_dir)
    key = CUSTOMERS.key
    orphans_df = find_unknown_values(
        dataset["staging_events"],
        key,
        dataset["curated_customers"].select(key),
        "batch_date",
    )
    staged_keys_df = (
        dataset["staging_customers"]
        .select(key)
        .distinct()
        .withColumn("staged", F.lit(True))
    )
    return orphans_df.join(staged_keys_df, key, "left").select(
        key,
        F.col("row_count").alias("event_rows"),
        F.col("first_date").alias("first_batch"),
        F.col("last_date").alias("last_batch"),
        F.col("staged").isNotNull().alias("awaiting_publish"),
    )


ORPHAN_CUSTOMERS_CHECK_SQL = """
SELECT customer_id, count(*) AS event_rows, min(batch_date) AS first_batch, max(batch_date) AS last_batch,
       EXISTS (SELECT 1 FROM staging_customers s WHERE s.customer_id = e.customer_id) AS awaiting_publish
FROM staging_events e
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM curated_customers)
GROUP BY customer_id
"""


def orphan_customer_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan customer IDs in staged events that differ from a curated ID only by case or surrounding spaces.

    Customer IDs are cleaned in the customer feed but not in the event feed, so these events silently fail to join.
    """
    dataset = Dataset(spark, data_dir)
    key = CUSTOMERS.key
    return find_misspelled_values(
        dataset["staging_events"], key, dataset["curated_customers"].select(key)
    )


ORPHAN_CUSTOMER_MATCHES_SQL = f"""
SELECT o.customer_id, event_rows AS row_count, min(c.customer_id) AS likely_value, count(*) AS candidates
FROM ({ORPHAN_CUSTOMERS_CHECK_SQL}) o
JOIN curated_customers c ON upper(trim(o.customer_id, ' ')) = upper(trim(c.customer_id, ' '))
GROUP BY ALL
"""

_RECORD_TIMES = {
    f"{layer}_{feed.name}": feed.time_field
    for feed in (EVENTS, CUSTOMERS)
    for layer in ("staging", "curated")
}


def freshness_check(
    spark: SparkSession,
    data_dir: str,
    max_hours: float = 24,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Check that each staging and curated table has a record from the last ``max_hours`` hours."""
    dataset = Dataset(spark, data_dir)
    max_age = timedelta(hours=max_hours)
    reports = {
        table: check_freshness(dataset[table], time_col, max_age, now)
        for table, time_col in _RECORD_TIMES.items()
    }
    return union_with_label(reports, "table_name")


FRESHNESS_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, max({time_col}) FILTER ({time_col} <= {sql.NOW}) AS newest,
               (epoch_us({sql.NOW}) - epoch_us(newest)) // 1000000 AS age_seconds,
               count(*) FILTER ({time_col} > {sql.NOW}) AS future_rows, coalesce(age_seconds <= 86400, false) AS passed
        FROM {sql.in_utc(table, time_col)}"""
    for table, time_col in _RECORD_TIMES.items()
)


def distribution_check(
    spark: SparkSession, data_dir: str, tolerance: float = 0.05
) -> DataFrame:
    """Compare each staged batch's event type distribution with the expected shares."""
    dataset = Dataset(spark, data_dir)
    expected_df = get_allowed_values(dataset["allowed_values"], "event_type")
    return check_distribution(
        dataset["staging_events"], "event_type", expected_df, tolerance, "batch_date"
    )


def country_distribution_check(
    spark: SparkSession, data_dir: str, tolerance: float = 0.05
) -> DataFrame:
    """Compare each staged batch's customer country distribution with the expected shares."""
    dataset = Dataset(spark, data_dir)
    expected_df = get_allowed_values(dataset["allowed_values"], "country")
    return check_distribution(
        dataset["staging_customers"],
        "country",
        expected_df,
        tolerance,
        "ingestion_date",
    )


def _distribution_sql(field: str) -> str:
    table, date_col = _RESTRICTED_FIELDS[field]
    return f"""
WITH seen AS (SELECT {date_col}, {field}, count(*) AS n FROM {table} WHERE {field} IS NOT NULL GROUP BY ALL),
planned AS (
    SELECT DISTINCT {date_col}, allowed_value AS {field}, expected_share AS listed_share
    FROM seen JOIN allowed_values ON field_name = '{field}'
)
SELECT {date_col}, {field}, coalesce(n, 0) AS row_count, row_count / sum(n) OVER (PARTITION BY {date_col}) AS share,
       if(listed_share BETWEEN 0 AND 1, listed_share, 0) AS expected_share,
       round(abs(share - expected_share), 9) <= 0.05 AS passed
FROM seen FULL JOIN planned USING ({date_col}, {field})
"""


DISTRIBUTION_CHECK_SQL = _distribution_sql("event_type")
COUNTRY_DISTRIBUTION_CHECK_SQL = _distribution_sql("country")


def quality_rule_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the configured quality rules against the staging tables and report each rule's status."""
    dataset = Dataset(spark, data_dir)
    tables = {name: dataset[name] for name in ("staging_events", "staging_customers")}
    return evaluate_rules(dataset["quality_rules"], tables, dataset["allowed_values"])


QUALITY_RULE_SUITE_SQL = """
WITH known_columns(table_name, column_name, is_text) AS (
    SELECT 'staging_events', unnest(['event_id', 'customer_id', 'event_type']), true
    UNION ALL SELECT 'staging_events', unnest(['event_timestamp', 'batch_date', 'processed_at']), false
    UNION ALL SELECT 'staging_customers', unnest(['customer_id', 'name', 'email', 'country']), true
    UNION ALL SELECT 'staging_customers', unnest(['updated_at', 'ingestion_date', 'processed_at']), false
), cells AS (
    SELECT 'staging_events' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_events)
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staging_customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM staging_customers)
        UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
), described AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name, content) AS copies,
           EXISTS (SELECT 1 FROM allowed_values WHERE field_name = column_name AND allowed_value = content) AS listed
    FROM cells
), counted AS (
    SELECT rule_id, count(copies) AS checked_rows,
           count(copies) FILTER (CASE WHEN content IS NULL THEN rule_kind = 'not_null'
                                      WHEN rule_kind = 'unique' THEN copies > 1
                                      WHEN rule_kind = 'allowed' THEN NOT listed
                                      WHEN rule_kind = 'max_length' THEN length(content) > max_length
                                 END) AS failed_rows
    FROM quality_rules JOIN known_columns USING (table_name, column_name)
    LEFT JOIN described USING (table_name, column_name)
    WHERE rule_kind IN ('not_null', 'unique')
       OR is_text AND (rule_kind = 'allowed' OR rule_kind = 'max_length' AND max_length IS NOT NULL)
    GROUP BY rule_id
)
SELECT rule_id, checked_rows, failed_rows,
       CASE WHEN checked_rows IS NULL THEN 'invalid'
            WHEN 100 * failed_rows <= coalesce(max_percent, 0) * checked_rows THEN 'passed' ELSE 'failed' END AS status
FROM quality_rules LEFT JOIN counted USING (rule_id)
"""
