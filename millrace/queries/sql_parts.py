"""DuckDB SQL fragments shared by the queries in this package. Timestamps are timezone-naive UTC."""

from millrace.queries.defaults import DEFAULT_NOW, FIRST_DAY, LAST_DAY

NOW = f"TIMESTAMP '{DEFAULT_NOW:%Y-%m-%d %H:%M:%S}'"
LOAD_DAYS = f"(SELECT d::DATE AS day FROM generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY) t(d))"
COMPLETED_DAYS = "(SELECT batch_date FROM landing_files WHERE feed = 'events' AND file_name = '_SUCCESS')"

EVENT_COLUMNS = "event_id, customer_id, event_type, event_timestamp"
CUSTOMER_COLUMNS = "customer_id, name, email, country, updated_at"


def in_utc(table: str, *time_cols: str) -> str:
    """Build a subquery that converts the given timestamp columns to timezone-naive UTC."""
    replacements = ", ".join(
        f"make_timestamp(epoch_us({name})) AS {name}" for name in time_cols
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def parse_iso_timestamp(expr: str) -> str:
    """Build an expression that parses an ISO 8601 string as a timestamp, or yields null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-](0\d|1[0-7]):[0-5]\d)?)?"
    return rf"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%' THEN
        try_cast(regexp_replace({expr}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        - coalesce(try_cast(regexp_extract({expr}, '\+(\d\d:\d\d)$', 1) || ':00' AS INTERVAL), INTERVAL 0 HOUR)
        + coalesce(try_cast(regexp_extract({expr}, '-(\d\d:\d\d)$', 1) || ':00' AS INTERVAL), INTERVAL 0 HOUR) END"""


def top_row_per_group(relation: str, partition_by: str, order_by: str) -> str:
    """Build a subquery that keeps the first row of each group, sorted by ``order_by`` descending with nulls last."""
    order_clause = ", ".join(f"{name} DESC NULLS LAST" for name in order_by.split(", "))
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_clause}) = 1)"


def parse_json_objects(relation: str) -> str:
    """Build a subquery that adds a ``doc`` column: ``raw_line`` if it is a valid JSON object, otherwise null."""
    doc_expr = "CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\\s*[{]') THEN raw_line END"
    return f"(SELECT *, {doc_expr} AS doc FROM {relation})"


def extract_text_fields(relation: str, field_names: str) -> str:
    """Build a subquery that adds ``doc`` and extracts the given JSON fields as strings."""
    field_exprs = ", ".join(
        f"json_extract_string(doc, '{name}') AS {name}"
        for name in field_names.split(", ")
    )
    return f"(SELECT *, {field_exprs} FROM {parse_json_objects(relation)})"


def valid_events_sql(events: str) -> str:
    """Build a subquery that drops events with a null event ID, customer ID or timestamp, then parses the timestamp."""
    return f"""(SELECT * REPLACE ({parse_iso_timestamp("event_timestamp")} AS event_timestamp) FROM {events}
        WHERE event_id IS NOT NULL AND customer_id IS NOT NULL AND event_timestamp IS NOT NULL)"""


def valid(events: str) -> str:
    """Restrict ``valid_events_sql`` to events with a type and a parseable timestamp that is not in the future."""
    return f"(SELECT * FROM {valid_events_sql(events)} WHERE event_type IS NOT NULL AND event_timestamp <= {NOW})"


def cleaned_customers_sql(customers: str) -> str:
    """Build a subquery that normalises customer records and drops those with a null or blank ID."""
    return f"""(SELECT * REPLACE (trim(customer_id, ' ') AS customer_id, trim(name, ' ') AS name,
        lower(trim(email, ' ')) AS email, upper(trim(country, ' ')) AS country)
        FROM {customers} WHERE trim(customer_id, ' ') <> '')"""


def merged_events_sql(source: str, *extra_exprs: str) -> str:
    """Build a subquery for the result of upserting the source (``s``) into curated events (``t``)."""
    return _merged(
        CURATED_EVENTS,
        source,
        "event_id",
        "customer_id, event_type, event_timestamp",
        extra_exprs,
    )


def merged_customers_sql(
    source: str, *extra_exprs: str, setting: str = "name, email, updated_at"
) -> str:
    """Build a subquery for the result of upserting the source (``s``) into curated customers (``t``).

    It selects the key, the updated columns listed in ``setting``, and ``extra_exprs``.
    """
    return _merged(CURATED_CUSTOMERS, source, "customer_id", setting, extra_exprs)


def _merged(
    target: str, source: str, key: str, setting: str, extra_exprs: tuple[str, ...]
) -> str:
    update_exprs = [
        f"if(s.{key} IS NULL, t.{name}, s.{name}) AS {name}"
        for name in setting.split(", ")
    ]
    return f"(SELECT {key}, {', '.join([*update_exprs, *extra_exprs])} FROM {target} t FULL JOIN {source} s USING ({key}))"


RAW_CUSTOMERS = in_utc("raw_customers", "updated_at")
STAGING_EVENTS = in_utc("staging_events", "event_timestamp", "processed_at")
STAGING_CUSTOMERS = in_utc("staging_customers", "updated_at", "processed_at")
CURATED_EVENTS = in_utc("curated_events", "event_timestamp")
CURATED_CUSTOMERS = in_utc("curated_customers", "updated_at")

EVENT_LINES = extract_text_fields("event_lines", EVENT_COLUMNS)
CUSTOMER_LINES = extract_text_fields("customer_lines", CUSTOMER_COLUMNS)
TYPED_CUSTOMER_LINES = f"""(SELECT updated_at AS sent_time, * REPLACE (CASE
    WHEN json_type(doc, 'updated_at') IN ('BIGINT', 'UBIGINT')
     AND try_cast(updated_at AS BIGINT) BETWEEN -62135596800 AND 253402300799
    THEN make_timestamp(updated_at::BIGINT * 1000000) ELSE {parse_iso_timestamp("updated_at")} END AS updated_at)
    FROM {CUSTOMER_LINES})"""

EVENT_RANK_COLUMNS = "batch_date, event_timestamp, customer_id, event_type"
LATEST_STAGED_EVENTS = top_row_per_group(
    f"{STAGING_EVENTS} WHERE event_id IS NOT NULL", "event_id", EVENT_RANK_COLUMNS
)
