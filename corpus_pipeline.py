"""Five-stage pipeline that converts raw documents into shuffled training tokens.

Each stage consumes the full output of the previous one. Results are checkpointed as Parquet in the shared directory,
so losing an executor recomputes at most part of one stage. All stages except the last preserve the input schema and
row values, and every stage returns an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.byte_bpe import Vocabulary, encode_and_decode
from millrace.llm.corpus import (
    BYTE_BPE_FILE,
    is_language_holdout,
    is_quality_holdout,
    read_corpus_table,
    tokenizer_path,
)
from millrace.llm.frames import materialize
from millrace.llm.language_id import fit_language_model, filter_by_language_score
from millrace.llm.mixing import assign_cyclic_weights, mix_sources
from millrace.llm.near_duplicates import drop_near_duplicates
from millrace.llm.quality_classifier import fit_quality_model, filter_by_quality_score
from millrace.session import build_session
from millrace.sources.workspace import scratch


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, contain no letters, or are not primarily in one of the corpus languages."""
    return filter_by_language_score(
        docs, fit_language_model(docs.filter(~is_language_holdout()))
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty and low-quality documents using a compression-based classifier trained on the ``labels`` table."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_quality_holdout())
    return filter_by_quality_score(docs, fit_quality_model(docs, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and near-duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources into shuffled shards with cyclic weights 1, 2, 3. Each document appears zero to three times."""
    packed = docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")
    return mix_sources(packed, assign_cyclic_weights(docs)).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` and a decoded-text hash for round-trip checks. Null text yields no tokens."""
    return encode_and_decode(
        docs, Vocabulary.from_file(tokenizer_path(BYTE_BPE_FILE))
    ).select(
        "doc_id",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", filter_by_language),
    ("quality_classifier", filter_by_quality),
    ("near_dedup", deduplicate),
    ("mix_sources", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final stage's output is retained."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (final_name, final_stage) = STAGES
    with scratch(spark, "corpus-stages") as scratch_dir:
        for _, stage in intermediate_stages:
            docs = scratch_dir.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_name)


def main() -> None:
    parser = ArgumentParser(
        description="Turn a folder's documents into shuffled training tokens."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
