"""Readers for JSON Lines data (one object per line) from a single file or recursively from a directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.operators.inference import infer_schema
from millrace.operators.parsing import RAW_LINE_COL, parse_objects, parse_records


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line into a ``raw_line`` column. Large files are split across tasks."""
    return spark.read.text(path, recursiveFileLookup=True).toDF(RAW_LINE_COL)


def read_json_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parse each non-blank line with the given schema. Lines that are not JSON objects produce all-null rows."""
    return parse_records(read_lines(spark, path), schema)


def read_json_inferred(
    spark: SparkSession, path: str, text_fields: Sequence[str] = ()
) -> DataFrame:
    """Read one row per JSON object, using the schema from ``infer_schema``. Inference costs one extra scan."""
    lines_df = read_lines(spark, path)
    return parse_objects(lines_df, infer_schema(lines_df, text_fields))
