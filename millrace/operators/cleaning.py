"""Row-level cleaning steps: validation, filtering, normalisation and audit columns. None requires a shuffle."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.errors import EmptyDatasetError, MissingColumnsError
from millrace.functions.columns import all_of
from millrace.functions.times import timestamp_or_now, parse_iso_timestamp, utc_day
from millrace.operators.frames import has_rows


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise ``MissingColumnsError`` listing any missing columns (case-sensitive)."""
    missing_cols = [name for name in names if name not in df.columns]
    if missing_cols:
        raise MissingColumnsError(missing_cols)
    return df


def require_rows(df: DataFrame, message: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``EmptyDatasetError`` if it is empty. The scan stops at the first row."""
    if not has_rows(df):
        raise EmptyDatasetError(message)
    return df


def drop_null_rows(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns. Unlike ``dropna``, this keeps NaN."""
    return df.filter(all_of(F.col(name).isNotNull() for name in names))


def drop_blank_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is null, empty or only spaces."""
    return df.filter(F.trim(key) != "")


def trim_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Trim leading and trailing spaces. Tabs and other whitespace are treated as data and preserved."""
    return df.withColumns({name: F.trim(name) for name in names})


def normalize_lower(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Trim spaces and convert to lowercase using Unicode rules."""
    return df.withColumns({name: F.lower(F.trim(name)) for name in names})


def normalize_upper(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Trim spaces and convert to uppercase using Unicode rules."""
    return df.withColumns({name: F.upper(F.trim(name)) for name in names})


def parse_timestamp(df: DataFrame, name: str, strict: bool = False) -> DataFrame:
    """Parse an ISO 8601 string column as a timestamp. Invalid values become null, or fail the job if ``strict``."""
    raw = F.col(name)
    parsed = parse_iso_timestamp(raw)
    if strict:
        parsed = F.coalesce(
            parsed,
            F.when(raw.isNotNull(), F.raise_error(f"{name} holds an unreadable time")),
        )
    return df.withColumn(name, parsed)


def derive_date(df: DataFrame, time: str, name: str) -> DataFrame:
    """Add column ``name`` with the UTC date of the timestamp column ``time``."""
    return df.withColumn(name, utc_day(F.col(time)))


def add_processed_at(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Add a ``processed_at`` audit column with the run timestamp."""
    return df.withColumn("processed_at", timestamp_or_now(now))


def add_ingestion_date(df: DataFrame, run_date: date) -> DataFrame:
    """Add an ``ingestion_date`` audit column with the logical run date."""
    return df.withColumn("ingestion_date", F.lit(run_date))
