"""Table-level data quality reports: primary keys, accepted values, referential integrity, freshness and distributions.

Unlike the pass/fail batch checks in ``gate``, these reports help locate the problem. Each aggregates to one row per
value before any join, so skewed values add no join cost.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import total
from millrace.functions.times import MICROS_PER_SECOND, timestamp_or_now, micros_between
from millrace.operators.cleaning import drop_null_rows
from millrace.operators.frames import union_all


def check_primary_key(df: DataFrame, key: str, within: Sequence[str] = ()) -> DataFrame:
    """Return a one-row report on whether ``key`` is non-null and unique in each ``within`` group."""
    is_duplicate = F.col(key).isNotNull() & (F.col("count") > 1)
    counts = (
        df.groupBy(key, *within)
        .count()
        .agg(
            total("count").alias("total_rows"),
            total("count", F.col(key).isNull()).alias("null_key_rows"),
            F.count_if(is_duplicate).alias("duplicate_keys"),
            total(F.col("count") - 1, is_duplicate).alias("surplus_rows"),
        )
    )
    return counts.withColumn(
        "passed", (F.col("null_key_rows") == 0) & (F.col("duplicate_keys") == 0)
    )


def find_unknown_values(
    df: DataFrame, col_name: str, reference_df: DataFrame, date_col: str | None = None
) -> DataFrame:
    """Return the non-null values missing from the single-column ``reference_df``, each with its ``row_count``.

    Works for both accepted-value and foreign key checks. With ``date_col``, adds the first and last date seen.
    """
    date_range_aggs = (
        [F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date")]
        if date_col
        else []
    )
    value_counts = (
        drop_null_rows(df, [col_name])
        .groupBy(col_name)
        .agg(F.count("*").alias("row_count"), *date_range_aggs)
    )
    return value_counts.join(reference_df.toDF(col_name), col_name, "left_anti")


def find_misspelled_values(
    df: DataFrame, col_name: str, reference_df: DataFrame
) -> DataFrame:
    """Return the ``find_unknown_values`` results that differ from a reference value only in case or surrounding spaces.

    ``candidates`` is the number of matching reference values, and ``likely_value`` is the smallest of them.
    """
    normalized = F.upper(F.trim(col_name)).alias("_folded")
    reference_groups = reference_df.toDF(col_name).groupBy(normalized)
    suggestions = reference_groups.agg(
        F.min(col_name).alias("likely_value"), F.count("*").alias("candidates")
    )
    return (
        find_unknown_values(df, col_name, reference_df)
        .select("*", normalized)
        .join(suggestions, "_folded")
        .drop("_folded")
    )


def check_freshness(
    df: DataFrame, time_col: str, max_age: timedelta, now: datetime | None = None
) -> DataFrame:
    """Return a one-row report on whether the latest record is at most ``max_age`` old, in whole seconds.

    Timestamps after ``now`` are counted separately and do not affect freshness. A table with no valid timestamp fails.
    """
    current_time = timestamp_or_now(now)
    age_seconds = F.call_function(
        "div", micros_between(F.col("newest"), current_time), F.lit(MICROS_PER_SECOND)
    )
    return df.agg(
        F.max(F.when(F.col(time_col) <= current_time, F.col(time_col))).alias("newest"),
        F.count_if(F.col(time_col) > current_time).alias("future_rows"),
    ).select(
        "newest",
        age_seconds.alias("age_seconds"),
        "future_rows",
        F.coalesce(age_seconds <= max_age.total_seconds(), F.lit(False)).alias(
            "passed"
        ),
    )


def check_distribution(
    df: DataFrame,
    category_col: str,
    expected_df: DataFrame,
    tolerance: float,
    date_col: str,
) -> DataFrame:
    """Report whether each category's daily share of non-null rows is within ``tolerance`` of its expected share.

    ``expected_df`` holds categories and their shares. The expected share defaults to 0 if a category is missing from it
    or its share is not a number in [0, 1]. Categories in ``expected_df`` are reported even on dates they do not occur.
    """
    category_counts = (
        drop_null_rows(df, [date_col, category_col])
        .groupBy(date_col, category_col)
        .count()
    )
    daily_totals = category_counts.groupBy(date_col).agg(
        F.sum("count").alias("day_rows")
    )
    observed_dates = daily_totals.select(
        F.collect_list(F.when(F.col("day_rows") > 0, F.col(date_col)))
    ).scalar()
    expected_share = F.col("expected_share")
    expected_by_date = expected_df.toDF(category_col, "expected_share").select(
        F.explode(observed_dates).alias(date_col),
        category_col,
        F.when(expected_share.between(0, 1), expected_share).alias("expected_share"),
    )
    return (
        union_all([category_counts, expected_by_date])
        .groupBy(date_col, category_col)
        .agg(
            total("count").alias("row_count"),
            F.coalesce(F.max(expected_share), F.lit(0.0)).alias("expected_share"),
        )
        .join(daily_totals, date_col)
        .select(
            date_col,
            category_col,
            "row_count",
            (F.col("row_count") / F.col("day_rows")).alias("share"),
            expected_share,
        )
        .withColumn(
            "passed", F.round(F.abs(F.col("share") - expected_share), 9) <= tolerance
        )
    )
