"""Language identification for documents that may mix languages.

A document is modelled as a mixture: each word comes from one language, with a likelihood given by its character
n-grams. Expectation-maximisation estimates the mixture weights, and a language is selected only if it improves the
likelihood by more than a penalty (based on Lui, Lau and Baldwin, "Automatic detection and language identification of
multilingual documents", TACL 2014). A background component, uniform over n-grams, models words in unknown languages.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import extend_hashes
from millrace.llm.frames import collect_at_most
from millrace.llm.slabs import (
    CHUNK_BYTES,
    limit_arrow_batch_size,
    sanitize_text,
    chunk_by_label,
    with_text_columns,
)
from millrace.llm.words import (
    build_character_class_table,
    to_code_points,
    split_words,
    to_strings,
)

UNDETERMINED_LANGUAGE = "und"

# N-grams are hashed into a fixed number of buckets, so a model takes 0.5 MB per language regardless of corpus size.
MAX_LANGUAGES = 256
_BUCKET_BITS = 17
_NUM_BUCKETS = 2**_BUCKET_BITS
_MAX_NGRAM_LENGTH = 4

# Fraction of each language's probability mass spread uniformly over all buckets to account for unseen n-grams.
_SMOOTHING = 0.01

# Cap on the log-likelihood ratio, in nats, that a single word can contribute against a language.
_MAX_EVIDENCE = 20.0

_EM_STEPS = 50
_EM_TOLERANCE = 1e-3

_OUTPUT_SCHEMA = "lang_pred string, lang_score double, lang_shares array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """A hashed character n-gram model for language identification.

    ``log_likelihoods[i, bucket]`` is the log-likelihood of an n-gram in ``languages[i]``. The last row is the
    background component for unknown languages.
    """

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray
    is_letter: np.ndarray


def fit_language_model(
    docs: DataFrame, lang: str = "lang", text: str = "text"
) -> LanguageModel:
    """Fit an n-gram model on documents with a non-null language. Languages whose text has no letters are skipped."""
    labelled_df = docs.select(
        F.col(lang).cast("string").alias("label"), sanitize_text(text).alias("text")
    )
    labelled_df = labelled_df.filter(F.col("label").isNotNull())
    label_rows = collect_at_most(
        labelled_df.select("label").distinct(), MAX_LANGUAGES, "languages"
    )
    labels = sorted(row.label for row in label_rows)
    is_letter = build_character_class_table([r"\p{L}"]) == 0

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(labels), _NUM_BUCKETS))
        for label, texts in chunk_by_label(batches):
            words = split_words(texts)
            frequencies = np.bincount(words.ids)
            for word_ids, buckets in _hash_ngrams(words.vocabulary, is_letter):
                counts[labels.index(label)] += np.bincount(
                    buckets, frequencies[word_ids], _NUM_BUCKETS
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": cells, "count": counts.ravel()[cells].astype(np.int64)}
        )

    limit_arrow_batch_size(docs.sparkSession)
    partial_counts_df = labelled_df.mapInArrow(count_ngrams, "cell long, count long")
    cell_counts = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros((len(labels), _NUM_BUCKETS), np.float32)
    np.put(totals, cell_counts["cell"].to_numpy(), cell_counts["count"].to_numpy())

    observed = totals.any(axis=1)
    smoothed = (1 - _SMOOTHING) * totals[observed] / totals[observed].sum(
        axis=1, keepdims=True
    ) + _SMOOTHING / _NUM_BUCKETS
    likelihoods = np.vstack(
        [smoothed, np.full(_NUM_BUCKETS, 1 / _NUM_BUCKETS, np.float32)]
    )
    return LanguageModel(
        tuple(labels[i] for i in np.flatnonzero(observed)),
        np.log(likelihoods),
        is_letter,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 2.0
) -> DataFrame:
    """Add the primary language ``lang_pred``, its ``lang_score`` and the ``lang_shares`` of all selected languages.

    Each additional language must improve the log-likelihood by ``penalty`` times the log of the word count. The score
    is the primary language's share of the words, discounted for very short texts. Words in unknown languages appear
    in the shares as ``und``. Text that is null or has no letters gets ``und`` with score 0 and no shares, as does all
    text if the model has no languages.
    """
    chunk_bytes = CHUNK_BYTES // (1 + len(model.languages) // 32)
    return with_text_columns(
        docs,
        text,
        lambda texts: zip(*_predict_languages(texts, model, penalty)),
        _OUTPUT_SCHEMA,
        chunk_bytes,
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4, text: str = "text"
) -> DataFrame:
    """Keep rows whose primary language is known and scores at least ``min_score``. The schema is unchanged."""
    packed_df = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    is_confident = (F.col("lang_pred") != UNDETERMINED_LANGUAGE) & (
        F.col("lang_score") >= min_score
    )
    return identify_languages(packed_df, model).filter(is_confident).select("row.*")


def _hash_ngrams(
    vocabulary: pa.Array, is_letter: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the word ids and hash buckets of n-grams containing a letter. Non-letters are boundaries."""
    lowercased = pc.utf8_lower(vocabulary)
    code_points = to_code_points(
        " ".join(["", *to_strings(lowercased), " " * _MAX_NGRAM_LENGTH])
    )
    code_points = np.where(is_letter[code_points], code_points, 0).astype(np.uint64)
    word_ids = np.repeat(
        np.arange(len(lowercased)), pc.utf8_length(lowercased).to_numpy() + 1
    )

    starts = np.arange(len(word_ids))
    hashes = np.ones(len(word_ids), np.uint64)
    for offset in range(_MAX_NGRAM_LENGTH):
        last_chars = code_points[starts + offset]
        hashes = extend_hashes(hashes, last_chars)
        has_letter = (
            (last_chars > 0) | (code_points[starts] > 0) if offset < 2 else slice(None)
        )
        yield word_ids[starts[has_letter]], (
            hashes[has_letter] >> np.uint64(64 - _BUCKET_BITS)
        ).astype(np.intp)
        if offset:
            starts = starts[last_chars > 0]
            hashes = hashes[last_chars > 0]


def _word_likelihoods(
    vocabulary: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's per-component likelihoods, relative to its maximum, and a mask of words with a letter."""
    log_probs = np.zeros((len(model.log_likelihoods), len(vocabulary)))
    for word_ids, buckets in _hash_ngrams(vocabulary, model.is_letter):
        for word_log_probs, ngram_log_probs in zip(
            log_probs, model.log_likelihoods, strict=True
        ):
            word_log_probs += np.bincount(
                word_ids, ngram_log_probs[buckets], len(vocabulary)
            )
    # N-grams of different lengths cover the same letters, so average their log-likelihood ratios.
    log_ratios = (log_probs - log_probs.max(axis=0)) / _MAX_NGRAM_LENGTH
    return np.exp(np.maximum(log_ratios, -_MAX_EVIDENCE)).T.copy(), log_probs[-1] < 0


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> Iterator[tuple[str, float, list]]:
    words = split_words(texts)
    labels = [*model.languages, UNDETERMINED_LANGUAGE]
    likelihoods, has_letter = _word_likelihoods(words.vocabulary, model)
    for start, end in pairwise(words.bounds):
        word_ids = words.ids[start:end]
        word_ids = word_ids[has_letter[word_ids]]
        if not len(word_ids) or not model.languages:
            yield UNDETERMINED_LANGUAGE, 0.0, []
            continue
        doc_likelihoods = likelihoods.take(word_ids, axis=0).T.copy()
        weights = _fit_mixture_weights(doc_likelihoods)
        primary = weights[:-1].argmax()
        score = (weights[primary] * len(word_ids) + 1 / len(labels)) / (
            len(word_ids) + 1
        )
        ranked = np.argsort(-weights, kind="stable")
        shares = _select_components(
            doc_likelihoods[ranked], penalty * np.log(len(word_ids) + 1)
        )
        yield labels[primary], score, [
            (labels[i], share) for i, share in zip(ranked, shares)
        ]


def _fit_mixture_weights(likelihoods: np.ndarray) -> np.ndarray:
    """Estimate maximum-likelihood mixture weights with EM. Rows are components and columns are words."""
    num_components, num_words = likelihoods.shape
    weights = np.full(num_components, 1 / num_components)
    for _ in range(_EM_STEPS):
        prev_weights = weights
        weights = weights * (likelihoods @ (1 / (weights @ likelihoods))) / num_words
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _select_components(likelihoods: np.ndarray, min_gain: float) -> np.ndarray:
    """Add components in order while the log-likelihood gain exceeds ``min_gain``, and return their mixture weights."""
    weights = np.ones(1)
    log_likelihood = np.log(likelihoods[0]).sum()
    for num_components in range(2, len(likelihoods) + 1):
        candidate_weights = _fit_mixture_weights(likelihoods[:num_components])
        candidate_log_likelihood = np.log(
            candidate_weights @ likelihoods[:num_components]
        ).sum()
        if candidate_log_likelihood - log_likelihood <= min_gain:
            break
        weights = candidate_weights
        log_likelihood = candidate_log_likelihood
    return weights
