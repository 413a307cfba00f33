"""Access to a data directory containing both feeds' layers and configuration tables, each as ``<name>.parquet``.

A table may be a single file, a directory of files, or a versioned table maintained by the load jobs. Schemas are
explicit, so opening a table reads no data.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.sources.storage import Location
from millrace.sources.versioned import read_table

_EVENT_BASE_SCHEMA = "event_id string, customer_id string, event_type string"
_CUSTOMER_SCHEMA = "customer_id string, name string, email string, country string, updated_at timestamp"
_LINE_SCHEMA = "line_id bigint, batch_date date, file_name string, raw_line string"

TABLE_SCHEMAS = {
    "event_lines": _LINE_SCHEMA,
    "customer_lines": _LINE_SCHEMA,
    "raw_events": (
        f"{_EVENT_BASE_SCHEMA}, event_timestamp string, amount double, context struct<channel: string, app_version: string>, "
        "detail string, batch_date date"
    ),
    "raw_customers": f"seq bigint, {_CUSTOMER_SCHEMA}, batch_date date",
    "staging_events": f"{_EVENT_BASE_SCHEMA}, event_timestamp timestamp, batch_date date, processed_at timestamp",
    "staging_customers": f"{_CUSTOMER_SCHEMA}, ingestion_date date, processed_at timestamp",
    "curated_events": f"{_EVENT_BASE_SCHEMA}, event_timestamp timestamp",
    "curated_customers": _CUSTOMER_SCHEMA,
    "landing_files": (
        "object_path string, feed string, batch_date date, file_name string, landed_at timestamp, expected_files int"
    ),
    "key_accounts": "customer_id string, tier string, account_team string",
    "allowed_values": "field_name string, allowed_value string, expected_share double",
    "quality_rules": (
        "rule_id bigint, table_name string, column_name string, rule_kind string, max_length int, max_percent int"
    ),
}


@dataclass(frozen=True)
class Dataset:
    """Reads tables from a data directory by name, e.g. ``dataset["raw_events"]`` returns a DataFrame."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), self.schema(name))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def schema(self, name: str) -> StructType:
        return StructType.fromDDL(TABLE_SCHEMAS[name])

    def stream(self, name: str, **options: str | int) -> DataFrame:
        """Read the table's existing and new files as a stream. ``options`` are passed to Spark's file source."""
        path, schema = self.path(name), self.schema(name)
        if Location(self.spark, path).file_size() is not None:
            # The file source rejects a single-file path but accepts a glob pattern that matches it.
            path = f"{self.folder}/{{{name}.parquet}}"
        return (
            self.spark.readStream.schema(schema)
            .options(**options)
            .parquet(path)
            .select(*schema.names)
        )
