"""Helpers for building small inputs and comparing results."""

import json
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sources.dataset import TABLE_SCHEMAS
from millrace.sources.versioned import VersionedTable

NOW = datetime(2026, 9, 28, 2, tzinfo=UTC)

EVENT_SCHEMA = (
    "event_id string, customer_id string, event_type string, event_timestamp timestamp"
)
STAGED_EVENT_SCHEMA = f"{EVENT_SCHEMA}, batch_date date"
RAW_EVENT_SCHEMA = "event_id string, customer_id string, event_type string, event_timestamp string, batch_date date"
CUSTOMER_SCHEMA = "customer_id string, name string, email string, country string, updated_at timestamp"
RAW_CUSTOMER_SCHEMA = f"seq bigint, {CUSTOMER_SCHEMA}, batch_date date"
STAGED_CUSTOMER_SCHEMA = (
    f"{CUSTOMER_SCHEMA}, ingestion_date date, processed_at timestamp"
)

# Disable automatic broadcast joins and AQE partition coalescing so small inputs are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def day(number: int) -> date:
    """Return the date for the given day of September 2026."""
    return date(2026, 9, number)


def utc_timestamp(number: int, *time: int) -> datetime:
    """Return a UTC timestamp on the given day of September 2026."""
    return datetime(2026, 9, number, *time, tzinfo=UTC)


def make_arrow_table(schema_ddl: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema string."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, schema_ddl: str, *rows: tuple) -> DataFrame:
    """Build a DataFrame from tuples via Arrow, so reading it requires no Python workers."""
    return spark.createDataFrame(
        make_arrow_table(schema_ddl, rows), StructType.fromDDL(schema_ddl)
    )


def nulls_first_key(*values) -> tuple:
    """Return a sort key that compares values from left to right, ordering None first."""
    return tuple((value is not None, value) for value in values)


@contextmanager
def stop_before_publishing() -> Iterator[None]:
    """Interrupt the enclosed job between writing and publishing its output, and fail if it never tries to publish."""

    def interrupt_publish(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "publish", interrupt_publish)
        yield


def _to_comparable(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.11g}")
    if isinstance(value, dict):
        return _to_comparable(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_to_comparable, value))
    return value


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples, for comparisons that ignore order but count duplicates."""
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return Counter(map(_to_comparable, rows))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def write_json_lines(path: Path, *lines: str | dict) -> str:
    """Write a JSON Lines file, serializing dictionaries and writing strings verbatim."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            f"{line if isinstance(line, str) else json.dumps(line)}\n" for line in lines
        ),
        "utf-8",
    )
    return str(path)


def event(event_id, time="2026-09-22T10:00:00Z", **fields) -> dict:
    """Build a valid event record with optional field overrides."""
    return {
        "event_id": event_id,
        "customer_id": "C1",
        "event_type": "click",
        "event_timestamp": time,
        **fields,
    }


def customer(customer_id, time="2026-09-22T10:00:00Z", **fields) -> dict:
    """Build a valid synthetic customer record with optional field overrides."""
    defaults = {"name": "Ann", "email": "ann@example.test", "country": "US"}
    return {"customer_id": customer_id, **defaults, "updated_at": time, **fields}


def get_parquet_mtimes(directory: Path) -> dict[str, int]:
    """Return the modification time of each Parquet file under ``directory``, keyed by relative path."""
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns
        for path in directory.rglob("*.parquet")
    }


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.sub(r"(?m)^([ :]*)\+- == Initial Plan ==\n(?:\1   .*\n)*", "", plan)


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = [
        row["count"]
        for row in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)
