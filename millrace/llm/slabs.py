"""Helpers for running vectorized code over a text column in chunks.

Chunks have a target size in bytes, independent of the batches Spark sends. Texts are never split, so a chunk can exceed
the target by at most one text.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from millrace.llm.frames import temp_column_name
from millrace.session import SESSION_DEFAULTS

CHUNK_BYTES = 2 * 2**20

# Fixed per-row overhead, so that chunks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 64

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(col_name: str) -> Column:
    """Cast a column to valid UTF-8 for Python, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    The setting is not restored, because Spark only reads it at execution time. It does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, SESSION_DEFAULTS[_ARROW_BATCH_BYTES_KEY])


def with_text_columns(
    df: DataFrame,
    text: str,
    compute: Callable[[pa.Array], Iterable[Sequence]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, which ``compute`` must return in schema order for each chunk of texts.

    Only the text is sent to Python, so other columns can have any type and can still be pruned from the scan.
    """
    limit_arrow_batch_size(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    @F.arrow_udf(result_type)
    def compute_text_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _rechunk_batches(batches, chunk_bytes):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(compute(texts), fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(columns, fields=fields)
        # Python workers are reused across tasks, and Arrow would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it in every downstream filter on its result.
    result_col = temp_column_name(df, "computed")
    result_df = df.withColumn(
        result_col, compute_text_columns.asNondeterministic()(sanitize_text(text))
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def chunk_by_label(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[str, pa.Array]]:
    """Group each ``label, text`` batch by label and yield ``(label, texts)`` chunks."""
    for batch in batches:
        for label in pc.unique(batch["label"]):
            for texts in _split_into_chunks(
                batch["text"].filter(pc.equal(batch["label"], label)), chunk_bytes
            ):
                yield label.as_py(), texts


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES


def _split_into_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    sizes = _estimate_row_bytes(texts)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // chunk_bytes, return_index=True)
    return (texts[start:end] for start, end in pairwise([*starts, len(texts)]))


def _rechunk_batches(
    batches: Iterable[pa.Array], chunk_bytes: int
) -> Iterator[pa.Array]:
    """Split large batches and merge small ones, preserving row order."""
    buffer, remaining_bytes = [], chunk_bytes
    for chunk in (
        chunk for batch in batches for chunk in _split_into_chunks(batch, chunk_bytes)
    ):
        size = _estimate_row_bytes(chunk).sum()
        if buffer and size > remaining_bytes:
            yield pa.concat_arrays(buffer)
            buffer, remaining_bytes = [], chunk_bytes
        # Copy the chunk, because a view would keep its whole batch in memory while the next one is read.
        buffer.append(pa.concat_arrays([chunk]))
        remaining_bytes -= size
    if buffer:
        yield pa.concat_arrays(buffer)
