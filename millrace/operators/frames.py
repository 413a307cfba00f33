"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames as in ``union_all``, prepending ``label_col`` with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )


def has_rows(df: DataFrame) -> bool:
    """Return whether ``df`` has rows. Scans one partition first, whereas ``isEmpty`` starts a task per partition."""
    return df.select(F.lit(True)).first() is not None


def with_column_computed_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how often it is referenced downstream.

    Catalyst inlines a regular column's expression into every downstream filter on it, but not a generator's output.
    """
    return df.withColumn(col_name, F.explode(F.array(expr)))
