"""Deterministic hashes used in place of random numbers, so that task retries produce identical results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 52


def hash_bucket(value: Column, num_buckets: int) -> Column:
    """Hash a value to a deterministic bucket from 0 to ``num_buckets - 1``. Nulls are also assigned a bucket."""
    return F.pmod(F.xxhash64(value), F.lit(num_buckets)).cast("int")


def row_salt(row: Column) -> Column:
    """Return a non-negative salt that distributes rows evenly, including exact duplicates.

    Duplicates are distinguished by their input partition ID. The salt does not depend on row order within a partition,
    which may change on retry.
    """
    return F.shiftrightunsigned(F.xxhash64(F.spark_partition_id(), row), 1)


def hash_uniform(*values: Column) -> Column:
    """Hash the values to a deterministic, uniformly distributed number in the open interval (0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(*values), 64 - _FRACTION_BITS) + 0.5
    ) / float(2**_FRACTION_BITS)
