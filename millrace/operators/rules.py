"""Data quality rules configured in a table instead of in code.

A rule has a ``rule_id``, a ``table_name`` and ``column_name``, a ``rule_kind``, a ``max_length`` where the kind needs
one, and ``max_percent``, the percentage of rows that may fail it.

Every kind computes a per-row metric, ``size``, that must not exceed a threshold: the string length, the number of
duplicates, or 1 for a null or disallowed value. Tables are aggregated into histograms of this metric, which any number
of rules can share.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from millrace.functions.columns import any_of, first_match, total
from millrace.operators.frames import union_all

# These keys identify a histogram. A table has at most four histograms per column, regardless of the number of rules.
_METRIC_KEYS = ["table_name", "column_name", "rule_kind"]
_METRIC_SCHEMA = "struct<table_name: string, column_name: string, rule_kind: string, size: bigint, value: string>"


def get_allowed_values(allowed_values_df: DataFrame, field_name: str) -> DataFrame:
    """Return the configured ``allowed_value`` and ``expected_share`` rows for one field."""
    return allowed_values_df.filter(F.col("field_name") == field_name).drop(
        "field_name"
    )


def evaluate_rules(
    rules_df: DataFrame, tables: Mapping[str, DataFrame], allowed_values_df: DataFrame
) -> DataFrame:
    """Return ``rule_id, checked_rows, failed_rows, status`` for every rule.

    The kinds are ``not_null``, ``unique``, ``allowed`` and ``max_length``; the last three skip nulls. A rule that
    cannot be applied is marked ``invalid`` and does not stop the others.
    """
    rules_df = rules_df.withColumn(
        "applies", any_of(_applies_to(name, df) for name, df in tables.items())
    )
    metrics = rules_df.filter("applies").select(*_METRIC_KEYS).distinct().collect()
    metric_dfs = [
        _compute_row_metrics(
            df, [metric for metric in metrics if metric.table_name == name]
        )
        for name, df in tables.items()
    ]
    needs_lookup = F.col("field_name").isin(
        [metric.column_name for metric in metrics if metric.rule_kind == "allowed"]
    )
    histograms_df = _build_histograms(
        union_all([_compute_row_metrics(rules_df, []), *metric_dfs]),
        allowed_values_df.filter(needs_lookup),
    )

    is_applicable = F.col("applies")
    checked_rows = F.col("checked_rows")
    failed_rows = F.col("failed_rows")
    threshold = F.when(
        F.col("rule_kind") == "max_length", F.col("max_length")
    ).otherwise(0)
    within_tolerance = (
        100 * failed_rows <= F.coalesce("max_percent", F.lit(0)) * checked_rows
    )
    status = first_match(
        {"invalid": ~is_applicable, "passed": within_tolerance}, default="failed"
    )
    return (
        rules_df.join(histograms_df, _METRIC_KEYS, "left")
        .groupBy("rule_id", "max_percent", is_applicable)
        .agg(
            F.when(is_applicable, total("count")).alias("checked_rows"),
            F.when(is_applicable, total("count", F.col("size") > threshold)).alias(
                "failed_rows"
            ),
        )
        .select("rule_id", checked_rows, failed_rows, status.alias("status"))
    )


def _applies_to(table_name: str, df: DataFrame) -> Column:
    """Return a condition matching rules that target this table and a column compatible with the rule kind."""
    column_name = F.col("column_name")
    rule_kind = F.col("rule_kind")
    string_cols = [column for column, data_type in df.dtypes if data_type == "string"]
    is_generic_rule = rule_kind.isin("not_null", "unique")
    is_string_rule = (rule_kind == "allowed") | (
        (rule_kind == "max_length") & F.col("max_length").isNotNull()
    )
    is_supported = (is_generic_rule & column_name.isin(df.columns)) | (
        is_string_rule & column_name.isin(string_cols)
    )
    return (F.col("table_name") == table_name) & is_supported


def _compute_row_metrics(df: DataFrame, metrics: Sequence[Row]) -> DataFrame:
    """Compute each row's ``size`` per metric in one scan, or emit its ``value`` if the size depends on other rows."""
    metric_structs = []
    for metric in metrics:
        column = F.col(metric.column_name)
        size_by_kind = {"not_null": column.isNull(), "max_length": F.length(column)}
        size = size_by_kind.get(metric.rule_kind, F.lit(None))
        # Compare timestamps as numbers, because two instants can format identically when DST ends.
        value = (
            F.unix_micros(column)
            if dict(df.dtypes)[metric.column_name] == "timestamp"
            else column
        )
        value = F.lit(None) if metric.rule_kind in size_by_kind else value
        metric_structs.append(
            F.struct(*map(F.lit, metric), size, value).cast(_METRIC_SCHEMA)
        )
    metrics_df = df.select(
        F.inline(F.array(*metric_structs).cast(f"array<{_METRIC_SCHEMA}>"))
    )
    return metrics_df if metric_structs else metrics_df.limit(0)


def _build_histograms(metrics_df: DataFrame, allowed_values_df: DataFrame) -> DataFrame:
    """Return the row ``count`` by ``size`` for each metric."""
    value = F.col("value")
    lookup_df = allowed_values_df.select("field_name", "allowed_value").distinct()
    join_condition = (F.col("column_name") == F.col("field_name")) & (
        value == F.col("allowed_value")
    )
    counts_df = (
        metrics_df.groupBy(*_METRIC_KEYS, "size", "value")
        .count()
        .join(lookup_df, join_condition, "left")
    )
    size = (
        F.when(value.isNull(), F.col("size"))
        .when(F.col("rule_kind") == "unique", F.col("count") - 1)
        .otherwise(F.col("allowed_value").isNull().cast("long"))
    )
    return counts_df.groupBy(*_METRIC_KEYS, size.alias("size")).agg(
        F.sum("count").alias("count")
    )
