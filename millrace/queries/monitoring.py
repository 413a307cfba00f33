"""Exact daily metrics: row count reconciliation, duplicates, late-arriving data and skew."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.feeds import CUSTOMERS, EVENTS
from millrace.functions.times import utc_day
from millrace.operators.cleaning import parse_timestamp
from millrace.operators.frames import union_with_label
from millrace.operators.periods import find_days_with_late_data
from millrace.operators.profiling import (
    key_balance,
    key_skew,
    profile_table,
    estimate_shuffle_skew,
    volume_trend,
)
from millrace.plans.accounting import (
    count_cleaning_changes,
    reconcile_customer_counts,
    reconcile_event_counts,
    find_duplicate_events,
)
from millrace.queries import sql_parts as sql
from millrace.queries.defaults import DEFAULT_NOW
from millrace.sources.dataset import Dataset


def events_run_report(
    spark: SparkSession, data_dir: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Reconcile input and output event counts for each daily run and report whether the batch is publishable."""
    dataset = Dataset(spark, data_dir)
    return reconcile_event_counts(dataset["raw_events"], dataset["landing_files"], now)


EVENTS_RUN_REPORT_SQL = f"""
WITH steps AS (
    SELECT 'input' AS step, batch_date FROM raw_events
    UNION ALL BY NAME SELECT 'usable' AS step, batch_date FROM {sql.valid_events_sql("raw_events")}
    UNION ALL BY NAME
    SELECT 'kept' AS step, * FROM {sql.top_row_per_group(sql.valid_events_sql("raw_events"), "batch_date, event_id", sql.EVENT_RANK_COLUMNS)}
)
SELECT batch_date, count(*) FILTER (step = 'input') AS input_rows,
       input_rows - count(*) FILTER (step = 'usable') AS rejected_rows,
       input_rows - rejected_rows - count(event_id) AS duplicate_rows, count(event_id) AS output_rows,
       output_rows - count(event_timestamp) AS unreadable_times,
       count(*) FILTER (event_timestamp > {sql.NOW}) AS future_times, output_rows - count(event_type) AS null_types,
       CASE WHEN batch_date NOT IN {sql.COMPLETED_DAYS} THEN 'no_marker' WHEN output_rows = 0 THEN 'empty'
            WHEN future_times > 0 OR null_types > 0 THEN 'blocked' ELSE 'publishable' END AS status
FROM steps GROUP BY batch_date
"""


def customers_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input and output records for each daily run of the strict customer load, and flag runs that must abort."""
    return reconcile_customer_counts(Dataset(spark, data_dir)["customer_lines"])


CUSTOMERS_RUN_COUNTS_SQL = f"""
SELECT batch_date, count(*) FILTER (trim(raw_line, ' ' || chr(9)) <> '') AS input_records,
       input_records - count(id) AS rejected_records, count(id) - count(DISTINCT id) AS superseded_records,
       count(DISTINCT id) AS output_records,
       CASE WHEN input_records = 0 THEN 'Input dataset is empty'
            WHEN output_records = 0 THEN 'Transformation produced zero records' END AS error
FROM (SELECT *, nullif(trim(customer_id, ' '), '') AS id FROM {sql.CUSTOMER_LINES}) GROUP BY batch_date
"""


def customers_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer values that cleaning changes or leaves empty, per batch date and field, to report upstream."""
    return count_cleaning_changes(Dataset(spark, data_dir)["raw_customers"])


CUSTOMERS_CLEANING_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT batch_date, '{name}' AS field_name, count({name}) AS value_count,
               count(*) FILTER ({name} <> {case_func}(trim({name}, ' '))) AS changed_values,
               count(*) FILTER (trim({name}, ' ') = '') AS empty_values
        FROM raw_customers GROUP BY batch_date"""
    for name, case_func in {
        "customer_id": "",
        "name": "",
        "email": "lower",
        "country": "upper",
    }.items()
)


def duplicate_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate event IDs, distinguishing exact duplicates from conflicting records."""
    return find_duplicate_events(Dataset(spark, data_dir)["raw_events"])


DUPLICATE_EVENT_KEYS_SQL = """
SELECT event_id, count(*) AS copies, count(DISTINCT (customer_id, event_type, event_timestamp)) AS variants,
       count(DISTINCT batch_date) AS batches, min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM raw_events GROUP BY event_id HAVING count(*) > 1
"""


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both raw feeds per day and column: rows, null percentage, blanks, distinct values and duplicates."""
    dataset = Dataset(spark, data_dir)
    profiles = {
        feed.name: profile_table(
            dataset[f"raw_{feed.name}"], feed.fields, by=["batch_date"]
        )
        for feed in (EVENTS, CUSTOMERS)
    }
    return union_with_label(profiles, "feed")


FEED_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{feed.name}' AS feed, batch_date, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_count, 100 * null_count / row_count AS null_percent,
               count(*) FILTER (trim({name}::VARCHAR, ' ') = '') AS blank_count,
               count(DISTINCT {name}) AS distinct_count, count({name}) - distinct_count AS duplicate_count
        FROM raw_{feed.name} GROUP BY batch_date"""
    for feed in (EVENTS, CUSTOMERS)
    for name in feed.fields
)


def batch_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each batch with the previous day's to show whether a slow run was due to data volume or customer skew."""
    trend_df = volume_trend(
        Dataset(spark, data_dir)["raw_events"], "customer_id", "batch_date"
    )
    return trend_df.withColumnRenamed("top_key", "top_customer")


BATCH_VOLUME_TREND_SQL = """
WITH days AS (
    SELECT batch_date, sum(n)::BIGINT AS row_count,
           first(customer_id ORDER BY n DESC, customer_id) FILTER (customer_id IS NOT NULL) AS top_customer,
           coalesce(max(n) FILTER (customer_id IS NOT NULL), 0) / row_count AS top_share
    FROM (SELECT batch_date, customer_id, count(*) AS n FROM raw_events GROUP BY ALL) GROUP BY batch_date
)
SELECT d.batch_date, d.row_count, coalesce(p.row_count, 0) AS previous_rows, d.row_count / p.row_count AS volume_ratio,
       d.top_customer, d.top_share, p.top_share AS previous_top_share
FROM days d LEFT JOIN days p ON p.batch_date = d.batch_date - 1
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events that arrived after their event date, to identify the date partitions that need a refresh."""
    events_df = parse_timestamp(
        Dataset(spark, data_dir)["raw_events"], "event_timestamp"
    )
    return find_days_with_late_data(events_df, "event_timestamp", "batch_date")


LATE_ARRIVALS_SQL = f"""
SELECT event_date, count(*) AS total_rows, count(late_batch) AS late_rows, count(DISTINCT late_batch) AS late_batches,
       max(late_batch) AS last_batch, (last_batch - event_date)::INTEGER AS max_days_late
FROM (SELECT ({sql.parse_iso_timestamp("event_timestamp")})::DATE AS event_date,
             if(batch_date > event_date, batch_date, NULL) AS late_batch
      FROM raw_events)
GROUP BY event_date HAVING late_rows > 0
"""


def heaviest_customers(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Rank the top customer IDs by raw event count, to diagnose and plan for skew."""
    return key_skew(
        Dataset(spark, data_dir)["raw_events"], "customer_id", top
    ).withColumnRenamed("count", "event_rows")


HEAVIEST_CUSTOMERS_SQL = """
SELECT (row_number() OVER ranking)::INTEGER AS key_rank, customer_id, event_rows,
       event_rows / sum(event_rows) OVER () AS share,
       sum(event_rows) OVER ranking / sum(event_rows) OVER () AS cumulative_share
FROM (SELECT customer_id, count(*) AS event_rows FROM raw_events GROUP BY customer_id)
WINDOW ranking AS (ORDER BY event_rows DESC, customer_id NULLS FIRST) QUALIFY key_rank <= 20
"""


def shuffle_skew_forecast(
    spark: SparkSession, data_dir: str, partitions: int = 200
) -> DataFrame:
    """Predict the straggler tasks in a shuffle of raw events by customer ID, and the hot keys that cause them."""
    return estimate_shuffle_skew(
        Dataset(spark, data_dir)["raw_events"], "customer_id", partitions
    )


def partition_key_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate partition keys for events by how evenly each would distribute the rows."""
    candidate_keys = {
        name: F.col(name)
        for name in ("event_id", "customer_id", "event_type", "batch_date")
    }
    candidate_keys["event_date"] = utc_day(F.col("event_timestamp"))
    return key_balance(Dataset(spark, data_dir)["staging_events"], candidate_keys)


PARTITION_KEY_BALANCE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS candidate, count(*) AS group_count, min(n) AS smallest_rows,
               list_sort(list(n))[(count(*) + 1) // 2] AS median_rows, max(n) AS largest_rows,
               max(n) / avg(n) AS skew_ratio
        FROM (SELECT count(*) AS n FROM (SELECT *, event_timestamp::DATE AS event_date FROM {sql.STAGING_EVENTS})
              GROUP BY {name})
        HAVING count(*) > 0"""
    for name in ("event_id", "customer_id", "event_type", "batch_date", "event_date")
)
