"""Access to the corpus tables, each stored as ``<name>.parquet`` in one directory, and their tokenizer files.

- ``documents``: ``doc_id, text, lang, source``
- ``labels``: ``doc_id, quality, toxic`` for reviewed documents; ``quality`` and ``toxic`` are 0 or 1
- ``pages``: ``page_id, url, html``
- ``embeddings``: ``vec_id, embedding``
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.parquet import read_parquet

BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``data_dir``, including any extra columns."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the local path of a file in ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_language_holdout() -> Column:
    """Return a predicate for the 20% of documents held out from training to evaluate language identification."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def is_quality_holdout() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out from quality classifier training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
