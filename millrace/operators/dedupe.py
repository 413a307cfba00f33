"""Deduplication by key and duplicate-key reports.

Deduplication uses aggregation, so rows are partially aggregated before the shuffle. Even a heavily skewed key sends
only one row per map task to its reducer.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import quoted, columns_to_struct, total


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values per key. Strings compare by code point; nulls sort lowest.

    The remaining columns break ties from left to right, so the result is deterministic across reruns and task retries.
    Map columns are not orderable and are not supported. The aggregation sorts by ``keys``, so it is fastest with the
    highest-cardinality key first.
    """
    sort_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    latest_df = df.groupBy(*keys).agg(
        F.max(columns_to_struct(sort_cols)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*map(quoted, df.columns))


def find_duplicate_keys(
    df: DataFrame, key: str, compared: Sequence[str], date_col: str
) -> DataFrame:
    """Return duplicate keys with their counts of rows (``copies``), distinct ``compared`` values (``variants``) and
    ``batches``, plus ``first_batch`` and ``last_batch``. Nulls compare equal, so null keys form one group.

    Grouping sets count each key's rows by variant and by date in one scan. A second aggregation rolls them up per key.
    """
    counts = df.groupingSets(
        [[key, *compared], [key, date_col]], key, *compared, date_col
    )
    counts = counts.agg(
        F.count("*").alias("_rows"), (F.grouping(date_col) == 0).alias("_of_day")
    )
    summary = counts.groupBy(key).agg(
        total("_rows", F.col("_of_day")).alias("copies"),
        F.count_if(~F.col("_of_day")).alias("variants"),
        F.count_if("_of_day").alias("batches"),
        F.min(date_col).alias("first_batch"),
        F.max(date_col).alias("last_batch"),
    )
    return summary.filter(F.col("copies") > 1)


def find_tied_versions(
    df: DataFrame, key: str, time_col: str, compared: Sequence[str]
) -> DataFrame:
    """Return keys whose latest rows tie on ``time_col`` but differ in a ``compared`` column, with a ``tied_rows`` count.

    For these keys, the timestamp alone cannot determine the current version.
    """
    compared_values = columns_to_struct(compared)
    timestamp_stats = df.groupBy(key, time_col).agg(
        F.count("*").alias("tied_rows"),
        (F.min(compared_values) != F.max(compared_values)).alias("_conflicting"),
    )
    return (
        latest_per_key(timestamp_stats, [key], [time_col])
        .filter("_conflicting")
        .drop("_conflicting")
    )
