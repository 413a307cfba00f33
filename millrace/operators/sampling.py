"""Reproducible random sampling."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.columns import columns_to_struct
from millrace.functions.hashing import hash_uniform


def sample_per_group(
    df: DataFrame, by: Sequence[str], size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows per group without replacement, adding ``sample_number`` and ``group_rows``.

    Sampling is uniform over all rows, including duplicates, and depends only on the data and the seed, not on row
    order or partitioning. Each row gets an exponentially distributed sort key from a hash of its values, and the rows
    with the smallest keys are selected. For m identical rows, only the first ``size`` order statistics are needed, so
    only those are generated: the i-th spacing is exponential with rate m - i (Renyi's representation). Intended for
    small sample sizes.
    """
    frequency = F.col("_copies")
    row_hash = F.col("_fingerprint")
    distinct_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    group_sizes_df = distinct_df.groupBy(columns_to_struct(by).alias("_group")).agg(
        F.sum(frequency).alias("group_rows")
    )
    spacings = (
        F.when(
            frequency > i, -F.log(hash_uniform(row_hash, F.lit(i))) / (frequency - i)
        )
        for i in range(size)
    )
    rank_window = Window.partitionBy(*by).orderBy("_wait", row_hash)
    return (
        distinct_df.withColumn(
            "_fingerprint",
            F.xxhash64(F.lit(seed), F.to_json(columns_to_struct(df.columns))),
        )
        .withColumn("_wait", F.explode(F.array(*accumulate(spacings))))
        .filter(F.col("_wait").isNotNull())
        .withColumn("sample_number", F.row_number().over(rank_window))
        .filter(F.col("sample_number") <= size)
        .join(group_sizes_df, columns_to_struct(by) == F.col("_group"))
        .select(*df.columns, "sample_number", "group_rows")
    )
