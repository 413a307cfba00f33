"""Queries that apply each corpus operator to a full table in a corpus directory. Each takes ``(spark, data_dir)``."""

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.byte_bpe import Vocabulary, decode, encode
from millrace.llm.corpus import (
    BYTE_BPE_FILE,
    PIECE_MODEL_FILE,
    is_language_holdout,
    is_quality_holdout,
    read_corpus_table,
    tokenizer_path,
)
from millrace.llm.html_text import extract_main_text
from millrace.llm.language_id import fit_language_model, identify_languages
from millrace.llm.mixing import assign_cyclic_weights, build_mix_report
from millrace.llm.near_duplicates import find_near_duplicate_groups
from millrace.llm.neighbours import build_index
from millrace.llm.quality_classifier import (
    QUALITY_THRESHOLD,
    fit_quality_model,
    score_quality,
)
from millrace.llm.quality_rules import apply_quality_rules, fit_language_profiles
from millrace.llm.token_counts import UnigramModel, count_tokens
from millrace.llm.url_filter import ALLOW, BLOCK, filter_urls, mine_block_rules
from millrace.llm.url_labels import label_urls

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

# Vectors whose ID is a multiple of this value are used as search queries.
QUERY_STRIDE = 50


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a corpus-sized mix, with source weights cycling 1, 2, 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return build_mix_report(docs, assign_cyclic_weights(docs))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to rules mined from labelled URLs."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    labelled_urls = label_urls(
        pages, read_corpus_table(spark, data_dir, "labels"), URL_RULES
    )
    classified_pages = filter_urls(pages, URL_RULES, mine_block_rules(labelled_urls))
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing navigation, ads, comments and markup."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours of every 50th vector by cosine similarity."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, repetition and language divergence metrics, along with its ``kept`` flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return apply_quality_rules(
        docs.select("doc_id", "text"), fit_language_profiles(docs)
    ).drop("text")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of both results for comparison with another tokenizer."""
    vocabulary = Vocabulary.from_file(tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    ids = F.col("token_ids")
    return encode(read_corpus_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        _ids_sha256(ids).alias("ids_sha256"),
        F.sha2(decode(ids, vocabulary), 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using a unigram tokenizer with the public 32k vocabulary."""
    model = UnigramModel.from_file(tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), model).select(
        "doc_id", "source", "n_tokens"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language proportions, excluding the holdout set from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_language_holdout()
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~F.col("held_out")))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        "lang_pred",
        F.col("lang_score").alias("score"),
        "lang_shares",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, excluding the holdout labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    score = F.col("quality_score")
    return score_quality(
        docs, fit_quality_model(docs, labels.filter(~is_quality_holdout()))
    ).select(
        "doc_id",
        is_quality_holdout().alias("held_out"),
        score.alias("score"),
        (score >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def _ids_sha256(token_ids: Column) -> Column:
    """Return the SHA-256 hex digest of the token IDs encoded as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("string")
    def compute_digests(rows: pa.Array) -> pa.Array:
        ids = rows.values.to_numpy().astype("<u4")
        bounds = pairwise(rows.offsets.to_pylist())
        return pa.array(
            [hashlib.sha256(ids[start:end]).hexdigest() for start, end in bounds],
            pa.string(),
        )

    return compute_digests(token_ids)
