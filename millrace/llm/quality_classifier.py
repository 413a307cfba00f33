"""A compression-based document quality classifier.

One zstandard dictionary is trained on text labelled good and one on text labelled bad. A document is compressed with
each, and the size difference per byte is converted to a probability by Platt scaling, fitted on held-out labelled
documents. It needs no tokenizer or feature engineering, and works in any language.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from millrace.llm.slabs import sanitize_text, with_text_columns
from millrace.llm.words import to_utf8_bytes
from millrace.operators.frames import union_all
from millrace.sources.workspace import scratch

QUALITY_THRESHOLD = 0.7

# Texts are compressed in chunks of this size. Otherwise a long text would soon reference itself, not the dictionary.
_CHUNK_BYTES = 2048
_DICTIONARY_BYTES = 64 * 2**10
_COMPRESSION_LEVEL = 3

# Added to the text length when normalizing the size difference, so a few bytes of noise cannot dominate a short text.
_PRIOR_BYTES = 256

# Calibration features. A dictionary saves less on a text that is short or already compresses well on its own.
_FEATURE_NAMES = ("constant", "saving", "shortness", "compressed share")

_NUM_FOLDS = 4
_NEWTON_STEPS = 50
_RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class QualityModel:
    """The (bad, good) compression dictionaries and the weights that map ``_extract_features`` output to log-odds."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, ...]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    label: str = "quality",
    text: str = "text",
    max_per_class: int = 4000,
) -> QualityModel:
    """Train on the documents that ``labels`` marks 1 (good) or 0 (bad), ignoring null and other labels.

    At most ``max_per_class`` documents per class are sampled by key hash. Each contributes one chunk to its class's
    dictionary. For calibration, the full text is compressed with out-of-fold dictionaries. Documents are deduplicated
    by key, keeping the greatest text. If there are no labels, every text will score 0.5.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    valid_labels = labels.select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("good")
    ).filter("good IN (0, 1)")
    matched_labels = valid_labels.distinct().join(texts, "key", "semi")
    sampled_keys = union_all(
        _sample_by_hash(
            matched_labels.filter(F.col("good") == class_label), max_per_class
        )
        for class_label in (0, 1)
    )
    training_docs = (
        texts.join(F.broadcast(sampled_keys), "key")
        .groupBy("good", "rank")
        .agg(F.max("text").alias("text"))
    )

    with scratch(docs.sparkSession, "quality") as scratch_space:
        sample = scratch_space.store(
            training_docs.withColumn("text", sanitize_text("text")).filter(
                F.col("text") != ""
            )
        )
        chunks = _pieces(sample)
        folds = (
            _with_features(sample, fold, _train_dictionaries(chunks, without=fold))
            for fold in range(_NUM_FOLDS)
        )
        examples = sorted(union_all(folds).select("good", "evidence").collect())
    features = np.array([example.evidence for example in examples]).reshape(
        -1, len(_FEATURE_NAMES)
    )
    return QualityModel(
        _train_dictionaries(chunks),
        _fit_logistic_regression(
            features, np.array([example.good for example in examples])
        ),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add ``quality_score``, the probability that the row would be labelled good; 0 for a null or empty text."""

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        log_odds = (_extract_features(texts, model.dictionaries) * model.weights).sum(
            axis=1
        )
        return [
            np.where(pc.binary_length(texts).to_numpy() > 0, _sigmoid(log_odds), 0.0)
        ]

    return with_text_columns(docs, text, score_batch, "quality_score double")


def filter_by_quality_score(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = QUALITY_THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return rows scoring at least ``threshold``, unchanged. A model fitted without labels drops only empty texts."""
    threshold = threshold if any(model.weights) else 0.5
    packed = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return (
        score_quality(packed, model)
        .filter(F.col("quality_score") >= threshold)
        .select("row.*")
    )


def _sample_by_hash(df: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the smallest key hashes, with their ``rank``. Each task takes a local limit first."""
    sort_keys = (F.xxhash64("key"), F.col("key"))
    return (
        df.orderBy(*sort_keys)
        .limit(limit)
        .withColumn("rank", F.row_number().over(Window.orderBy(*sort_keys)))
    )


def _pieces(sample: DataFrame) -> list[Row]:
    """Collect ``rank, good`` and one text chunk per document, taken from a pseudo-random offset."""
    start = (
        F.pmod(
            F.xxhash64("text"),
            F.greatest(F.octet_length("text") - _CHUNK_BYTES, F.lit(1)),
        ).cast("int")
        + 1
    )
    chunk = F.substring(F.col("text").cast("binary"), start, _CHUNK_BYTES)
    return sorted(sample.select("rank", "good", chunk).collect())


def _with_features(
    sample: DataFrame, fold: int, dictionaries: Sequence[bytes]
) -> DataFrame:
    fold_docs = sample.filter(F.col("rank") % _NUM_FOLDS == fold)
    return with_text_columns(
        fold_docs,
        "text",
        lambda batch: [list(_extract_features(batch, dictionaries))],
        "evidence array<double>",
    )


def _train_dictionaries(
    chunks: Sequence[Row], without: int | None = None
) -> tuple[bytes, bytes]:
    """Train the (bad, good) dictionaries, holding out fold ``without`` if given."""
    training_chunks = [
        (label, bytes(chunk))
        for rank, label, chunk in chunks
        if rank % _NUM_FOLDS != without
    ]
    bad_chunks, good_chunks = (
        [chunk for label, chunk in training_chunks if label == class_label]
        for class_label in (0, 1)
    )
    return _train_dictionary(bad_chunks), _train_dictionary(good_chunks)


def _train_dictionary(chunks: list[bytes]) -> bytes:
    """Train a zstandard dictionary, falling back to the raw text if there is too little to train on."""
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, chunks, k=32, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(chunks)[:_DICTIONARY_BYTES]


def _extract_features(texts: pa.Array, dictionaries: Sequence[bytes]) -> np.ndarray:
    """Return a row of ``_FEATURE_NAMES`` per text. ``saving`` is the good dictionary's per-byte gain over the bad one."""
    encoded_texts = to_utf8_bytes(texts)
    bad_sizes, good_sizes = (
        _compressed_sizes(encoded_texts, dictionary) for dictionary in dictionaries
    )
    smoothed_lengths = np.fromiter(map(len, encoded_texts), float) + _PRIOR_BYTES
    return np.column_stack(
        [
            size / smoothed_lengths
            for size in (
                smoothed_lengths,
                bad_sizes - good_sizes,
                _PRIOR_BYTES,
                good_sizes,
            )
        ]
    )


def _compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
    ).compress
    return np.array(
        [
            sum(
                len(compress(text[i : i + _CHUNK_BYTES]))
                for i in range(0, len(text), _CHUNK_BYTES)
            )
            for text in texts
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression by Newton's method. A small ridge penalty keeps weights finite for separable classes."""
    scale = np.ones(len(_FEATURE_NAMES))
    saving_idx = _FEATURE_NAMES.index("saving")
    if len(features):
        scale[saving_idx] = features[:, saving_idx].std() or 1
    scaled = features / scale
    weights = np.zeros(len(scale))
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(scaled @ weights)
        hessian = (
            scaled.T * (predicted * (1 - predicted))
        ) @ scaled + _RIDGE_PENALTY * np.eye(len(scale))
        weights -= np.linalg.solve(
            hessian, scaled.T @ (predicted - labels) + _RIDGE_PENALTY * weights
        )
    return tuple((weights / scale).tolist())
