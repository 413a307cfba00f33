"""Customer reports: current and historical snapshots, event activity and duplicate detection."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.feeds import CUSTOMERS, EVENTS
from millrace.operators.cleaning import drop_null_rows
from millrace.operators.dedupe import find_tied_versions
from millrace.operators.history import build_change_log, snapshots_as_of
from millrace.operators.joins import broadcast_join
from millrace.operators.linking import find_linked_groups
from millrace.operators.profiling import counts_with_total
from millrace.operators.skew import compute_salt_buckets
from millrace.plans.customers import (
    PUBLISHED_COLUMNS,
    VERSION_ORDER,
    clean_customers,
    get_latest_customers,
)
from millrace.plans.enrichment import (
    activity_by_customer,
    activity_by_day_and_country,
    with_customer_details,
    with_customer_version,
)
from millrace.queries import sql_parts as sql
from millrace.queries.defaults import WEEK_ENDS
from millrace.sources.dataset import Dataset


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current customers per country and in total, from one cleaned snapshot."""
    snapshot = get_latest_customers(
        Dataset(spark, data_dir)["raw_customers"], ["country"]
    )
    return counts_with_total(snapshot, ["country"]).toDF(
        "country", "customers", "total_customers"
    )


COUNTRY_COUNTS_SQL = f"""
SELECT country, count(*) AS customers, (sum(count(*)) OVER ())::BIGINT AS total_customers
FROM {sql.top_row_per_group(sql.cleaned_customers_sql(sql.RAW_CUSTOMERS), "customer_id", "updated_at, seq")} GROUP BY country
"""


def key_account_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw events to the small key accounts table, broadcasting it to avoid shuffling the events."""
    dataset = Dataset(spark, data_dir)
    joined = broadcast_join(
        dataset["raw_events"].drop("context", "detail"),
        dataset["key_accounts"],
        CUSTOMERS.key,
    )
    return joined.select(*EVENTS.fields, "amount", "batch_date", "tier", "account_team")


KEY_ACCOUNT_EVENTS_SQL = f"""
SELECT {sql.EVENT_COLUMNS}, amount, batch_date, tier, account_team FROM raw_events JOIN key_accounts USING (customer_id)
"""


def events_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every raw event with customer details, salting the join as both tables are large and the key is skewed."""
    dataset = Dataset(spark, data_dir)
    events = dataset["raw_events"].select(
        "event_id", "customer_id", "event_type", "batch_date"
    )
    salt_buckets = compute_salt_buckets(events, CUSTOMERS.key)
    return with_customer_details(
        events, dataset["curated_customers"], ["name", "email", "country"], salt_buckets
    )


EVENTS_WITH_CUSTOMERS_SQL = """
SELECT event_id, customer_id, event_type, batch_date, c.customer_id IS NOT NULL AS known_customer, name, email, country
FROM raw_events LEFT JOIN curated_customers c USING (customer_id)
"""


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events per curated customer, including the customer's name and country."""
    dataset = Dataset(spark, data_dir)
    customers = dataset["curated_customers"].select("customer_id", "name", "country")
    return activity_by_customer(dataset["curated_events"], customers)


CUSTOMER_ACTIVITY_SQL = f"""
SELECT customer_id, name, country, count(event_id) AS event_count, count(DISTINCT event_type) AS event_types,
       count(DISTINCT event_timestamp::DATE) AS active_days,
       min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at
FROM curated_customers LEFT JOIN {sql.CURATED_EVENTS} USING (customer_id) GROUP BY ALL
"""


def daily_country_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and active customers per day and country from the two curated tables."""
    dataset = Dataset(spark, data_dir)
    return activity_by_day_and_country(
        dataset["curated_events"], dataset["curated_customers"]
    )


DAILY_COUNTRY_ACTIVITY_SQL = f"""
SELECT event_timestamp::DATE AS event_date, country, count(*) AS event_count,
       count(DISTINCT customer_id) AS active_customers, count(*) - count(c.customer_id) AS unmatched_events
FROM {sql.CURATED_EVENTS} LEFT JOIN curated_customers c USING (customer_id) GROUP BY ALL
"""


def customers_as_of(
    spark: SparkSession, data_dir: str, days: Sequence[date] = WEEK_ENDS
) -> DataFrame:
    """Rebuild point-in-time customer snapshots from the raw feed, using only records delivered by each date."""
    versions = clean_customers(Dataset(spark, data_dir)["raw_customers"]).select(
        *CUSTOMERS.fields, "seq", "batch_date"
    )
    return snapshots_as_of(versions, CUSTOMERS.key, VERSION_ORDER, "batch_date", days)


_DELIVERED_BY_SNAPSHOT_DAY = f"""{sql.cleaned_customers_sql(sql.RAW_CUSTOMERS)}
    JOIN (SELECT unnest({list(map(str, WEEK_ENDS))})::DATE AS as_of_date) ON batch_date <= as_of_date"""

CUSTOMERS_AS_OF_SQL = f"""
SELECT as_of_date, {sql.CUSTOMER_COLUMNS}, seq
FROM {sql.top_row_per_group(_DELIVERED_BY_SNAPSHOT_DAY, "as_of_date, customer_id", "updated_at, seq")}
"""


def customer_version_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers whose latest versions differ but share an ``updated_at``, so delivery order is the tiebreaker."""
    versions = clean_customers(Dataset(spark, data_dir)["raw_customers"])
    return find_tied_versions(
        versions, CUSTOMERS.key, "updated_at", compared=["name", "email", "country"]
    )


CUSTOMER_VERSION_TIES_SQL = f"""
SELECT customer_id, updated_at, count(*) AS tied_rows
FROM (SELECT * FROM {sql.cleaned_customers_sql(sql.RAW_CUSTOMERS)}
      QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1)
GROUP BY ALL HAVING count(DISTINCT (name, email, country)) > 1
"""


def customer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log of customer inserts and name or email updates per daily load, with old and new values."""
    dataset = Dataset(spark, data_dir)
    staged = drop_null_rows(dataset["staging_customers"], [CUSTOMERS.key]).select(
        *PUBLISHED_COLUMNS, "ingestion_date"
    )
    return build_change_log(
        dataset["curated_customers"],
        staged,
        CUSTOMERS.key,
        "ingestion_date",
        order_by=["updated_at", "name", "email"],
        tracked=["name", "email"],
    )


CUSTOMER_CHANGE_LOG_SQL = f"""
WITH steps AS (
    SELECT customer_id, ingestion_date, row_number() OVER in_order = 1 AS is_first,
           if(is_first AND t.customer_id IS NULL, 'insert', 'update') AS change_type,
           if(is_first, t.name, lag(s.name) OVER in_order) AS old_name, s.name AS new_name,
           if(is_first, t.email, lag(s.email) OVER in_order) AS old_email, s.email AS new_email
    FROM {sql.top_row_per_group("staging_customers", "customer_id, ingestion_date", "updated_at, name, email")} s
    LEFT JOIN curated_customers t USING (customer_id)
    WHERE customer_id IS NOT NULL WINDOW in_order AS (PARTITION BY customer_id ORDER BY ingestion_date)
)
SELECT * EXCLUDE is_first FROM steps
WHERE change_type = 'insert' OR old_name IS DISTINCT FROM new_name OR old_email IS DISTINCT FROM new_email
"""


def events_with_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each staged event to the customer version effective at event time, for point-in-time reporting."""
    dataset = Dataset(spark, data_dir)
    events = dataset["staging_events"].select(
        "event_id", "customer_id", "event_timestamp", "batch_date"
    )
    return with_customer_version(events, dataset["raw_customers"])


EVENTS_WITH_CUSTOMER_AS_OF_SQL = f"""
SELECT event_id, e.customer_id, event_timestamp, e.batch_date,
       seq AS version_seq, updated_at AS version_updated_at, country
FROM {sql.STAGING_EVENTS} e
ASOF LEFT JOIN {sql.top_row_per_group(sql.cleaned_customers_sql(sql.RAW_CUSTOMERS), "customer_id, updated_at", "seq")} v
ON e.customer_id = v.customer_id AND event_timestamp >= updated_at
"""


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates that key checks miss: customer IDs linked directly or transitively by shared emails."""
    versions = clean_customers(Dataset(spark, data_dir)["raw_customers"])
    return find_linked_groups(
        versions.withColumn("email", F.nullif("email", F.lit(""))),
        CUSTOMERS.key,
        "email",
    )


DUPLICATE_CUSTOMER_GROUPS_SQL = f"""
WITH RECURSIVE versions AS (SELECT DISTINCT customer_id, email FROM {sql.cleaned_customers_sql("raw_customers")}),
ties AS (SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY email) AS b FROM versions WHERE email <> ''),
links AS (SELECT a, b FROM ties UNION SELECT b, a FROM ties),
reached(customer_id, origin) AS (
    SELECT DISTINCT customer_id, customer_id FROM versions WHERE customer_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE b > origin
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY customer_id
"""
