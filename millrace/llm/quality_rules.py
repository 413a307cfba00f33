"""Quality filters based on length and repetition thresholds and on divergence from per-language profiles.

A language profile consists of two histograms fitted on the corpus itself: one over character classes, and one over the
most common words plus a bin for all other words. Prose stays close to both. Symbol-heavy text, all-caps text, numeric
dumps and keyword lists do not, so the Jensen-Shannon distance detects them without a list of low-quality patterns.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.arrays import rolling_hashes
from millrace.llm.frames import collect_at_most
from millrace.llm.language_id import MAX_LANGUAGES, UNDETERMINED_LANGUAGE
from millrace.llm.slabs import (
    limit_arrow_batch_size,
    sanitize_text,
    chunk_by_label,
    with_text_columns,
)
from millrace.llm.words import (
    TokenizedTexts,
    build_character_class_table,
    to_code_points,
    split_words,
    to_strings,
    word_hashes,
)

# A character belongs to the first matching class. An extra class covers the rest, such as control characters.
CHARACTER_CLASSES = {
    "space": r"[\x20\x09-\x0D]",
    "symbol": r"[#*$%&|<>]",
    "capital": r"[\p{Lu}\p{Lt}]",
    "letter": r"[\p{L}\p{M}]",
    "digit": r"\p{N}",
    "stop": r"[.,]",
    "punctuation": r"\p{P}",
    "sign": r"\p{S}",
}
_SPACE = 0
_SYMBOL = 1
_CLASS_COUNT = len(CHARACTER_CLASSES) + 1

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_PUNCTUATION = ".,;:!?\"'()«»“”„‘’¿¡"
_REPEAT_WINDOW = 5

# Square roots of proportions are summed as scaled integers, so the sum is independent of document order.
_SQRT_SCALE = 2**16

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "nearest_lang string, char_distance double, word_distance double, kept boolean"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    Distances range from 0 to 1. Their thresholds apply to long texts and are relaxed for shorter ones, by allowing an
    extra ``sampling_slack`` times the divergence expected from sampling noise at that length.
    The corresponding distance check is skipped below ``min_judged_chars`` characters or ``min_judged_words`` words,
    because a single address or number would dominate the histogram.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.17
    max_word_distance: float = 0.3
    sampling_slack: float = 2.0
    min_judged_chars: int = 200
    min_judged_words: int = 30


@dataclass(frozen=True)
class LanguageProfile:
    """Reference histograms for a language. The last ``word_shares`` bin covers all words not in ``common_words``."""

    lang: str
    class_shares: np.ndarray
    common_words: tuple[str, ...]
    word_shares: np.ndarray


def fit_language_profiles(
    docs: DataFrame,
    lang: str = "lang",
    text: str = "text",
    n_common_words: int = 24,
    thresholds: QualityThresholds = QualityThresholds(),
) -> list[LanguageProfile]:
    """Fit one profile per language from exact counts over all documents that pass the length and repetition rules.

    Character class proportions are averaged as per-document square roots (the Hellinger centroid), which is robust to a
    minority of low-quality documents. Null languages are grouped as ``und``, used only if there is no other language.
    """
    class_table = build_character_class_table(list(CHARACTER_CLASSES.values()))

    def count_partition_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for label, texts in chunk_by_label(batches):
            for kind, (terms, counts) in _count_terms(
                texts, class_table, thresholds
            ).items():
                labels = pa.repeat(label, len(terms))
                kinds = pa.repeat(kind, len(terms))
                yield pa.record_batch(
                    {
                        "lang": labels,
                        "kind": kinds,
                        "term": terms,
                        "n": counts.astype(np.int64),
                    }
                )

    limit_arrow_batch_size(docs.sparkSession)
    label = F.coalesce(F.col(lang).cast("string"), F.lit(UNDETERMINED_LANGUAGE))
    rank = F.row_number().over(
        Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "term")
    )
    histograms = (
        docs.select(label.alias("label"), sanitize_text(text).alias("text"))
        .mapInArrow(
            count_partition_terms, "lang string, kind string, term string, n long"
        )
        .groupBy("lang", "kind", "term")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= max(n_common_words, _CLASS_COUNT))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("kind", "rank", "term", "n"))).alias(
                "terms"
            )
        )
    )
    rows = sorted(collect_at_most(histograms, MAX_LANGUAGES, "languages"))
    profiles = [
        _build_language_profile(row.lang, row.terms, n_common_words) for row in rows
    ]
    return [
        profile for profile in profiles if profile.lang != UNDETERMINED_LANGUAGE
    ] or profiles


def apply_quality_rules(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    text: str = "text",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and a ``kept`` flag to each row, without a shuffle.

    - ``n_words``, ``word_chars`` and ``n_symbols``: counts of words, characters in words and ``symbol`` characters.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a 5-gram that occurs more than once.
    - ``base_failed``: too few words, or too many repeated words. Null or empty text has zero counts and fails.
    - ``char_distance`` and ``word_distance``: distances to ``nearest_lang``, the best-matching profile. The row's own
      language label is ignored, so a wrong label cannot reject a document. Without profiles these columns are null and
      only the base rules apply.
    """
    class_table = build_character_class_table(list(CHARACTER_CLASSES.values()))

    def compute_metrics(texts: pa.Array) -> list[Sequence]:
        words = split_words(texts)
        decoded = to_strings(texts)
        class_counts = _count_character_classes(decoded, class_table)
        n_words = np.diff(words.bounds)
        n_repeated = _count_repeated_words(words)
        base_failed = _fails_base_rules(n_words, n_repeated, thresholds)
        word_chars = class_counts.sum(axis=1) - class_counts[:, _SPACE]
        base_metrics = [
            n_words,
            word_chars,
            class_counts[:, _SYMBOL],
            list(map(_count_duplicate_lines, decoded)),
            n_repeated,
            base_failed,
        ]
        if not profiles:
            return [*base_metrics, *[[None] * len(texts)] * 3, ~base_failed]
        *profile_metrics, within_thresholds = _find_nearest_profile(
            class_counts, words, profiles, thresholds
        )
        return [*base_metrics, *profile_metrics, within_thresholds & ~base_failed]

    return with_text_columns(docs, text, compute_metrics, _METRICS_SCHEMA)


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) between each row of ``counts`` and the ``reference`` distribution."""
    probs = _normalize_counts(counts)
    divergence = (
        _entropy((probs + reference) / 2) - (_entropy(probs) + _entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)


def _count_character_classes(
    texts: Sequence[str], class_table: np.ndarray
) -> np.ndarray:
    return np.array(
        [
            np.bincount(class_table.take(to_code_points(text)), minlength=_CLASS_COUNT)
            for text in texts
        ]
    )


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    ngram_hashes = rolling_hashes(word_hashes(words), _REPEAT_WINDOW)
    n_repeated = np.zeros(len(words.bounds) - 1, np.int64)
    for text_index, (start, end) in enumerate(pairwise(words.bounds)):
        text_hashes = ngram_hashes[start : max(start, end - _REPEAT_WINDOW + 1)]
        sorted_hashes = np.sort(text_hashes)
        duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        if len(duplicates):
            starts = np.flatnonzero(
                duplicates.take(duplicates.searchsorted(text_hashes), mode="clip")
                == text_hashes
            )
            n_repeated[text_index] = (
                np.minimum(np.diff(starts), _REPEAT_WINDOW).sum() + _REPEAT_WINDOW
            )
    return n_repeated


def _fails_base_rules(
    n_words: np.ndarray, n_repeated: np.ndarray, thresholds: QualityThresholds
) -> np.ndarray:
    return (n_words < thresholds.min_words) | (
        100 * n_repeated > thresholds.max_repeat_percent * n_words
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words, _SENTENCE_PUNCTUATION))


def _count_terms(
    texts: pa.Array, class_table: np.ndarray, thresholds: QualityThresholds
) -> dict[str, tuple[Sequence, np.ndarray]]:
    """Return terms and their counts, keyed by kind, for the texts that pass the base rules."""
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    passed = ~_fails_base_rules(n_words, _count_repeated_words(words), thresholds) & (
        n_words > 0
    )
    if not passed.any():
        return {}
    normalized_vocab = _normalize_words(words.vocabulary)
    frequencies = np.bincount(
        words.ids[np.repeat(passed, n_words)], minlength=len(normalized_vocab)
    )
    word_mask = pc.utf8_is_alpha(normalized_vocab).to_numpy(zero_copy_only=False) & (
        frequencies > 0
    )
    sqrt_probs = np.sqrt(
        _normalize_counts(
            _count_character_classes(to_strings(texts)[passed], class_table)
        )
    )
    return {
        "class": (
            list(map(str, range(_CLASS_COUNT))),
            np.rint(sqrt_probs * _SQRT_SCALE).sum(axis=0),
        ),
        "word": (normalized_vocab.filter(word_mask), frequencies[word_mask]),
        "total": (["words"], frequencies.sum(keepdims=True)),
    }


def _build_language_profile(
    lang: str, terms: Sequence[tuple[str, int, str, int]], n_common_words: int
) -> LanguageProfile:
    counts = {(kind, term): n for kind, _, term, n in terms}
    class_weights = (
        np.array(
            [counts["class", str(class_id)] for class_id in range(_CLASS_COUNT)], float
        )
        ** 2
    )
    top_words = {
        term: n
        for kind, rank, term, n in terms
        if kind == "word" and rank <= n_common_words
    }
    word_counts = np.array(
        [*top_words.values(), counts["total", "words"] - sum(top_words.values())]
    )
    return LanguageProfile(
        lang,
        class_weights / class_weights.sum(),
        tuple(top_words),
        word_counts / word_counts.sum(),
    )


def _find_nearest_profile(
    class_counts: np.ndarray,
    words: TokenizedTexts,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds,
) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's best-matching language, both distances to it, and whether they are within the thresholds."""
    normalized_vocab = _normalize_words(words.vocabulary)
    rows = np.arange(len(class_counts))
    text_indices = np.repeat(rows, np.diff(words.bounds))
    char_distances = []
    word_distances = []
    within_thresholds = []
    for profile in profiles:
        n_bins = len(profile.word_shares)
        vocab_bins = (
            pc.index_in(
                normalized_vocab, pa.array(profile.common_words, normalized_vocab.type)
            )
            .fill_null(n_bins - 1)
            .to_numpy()
        )
        word_counts = np.bincount(
            text_indices * n_bins + vocab_bins[words.ids], minlength=len(rows) * n_bins
        ).reshape(-1, n_bins)
        char_distances.append(
            jensen_shannon_distance(class_counts, profile.class_shares)
        )
        word_distances.append(jensen_shannon_distance(word_counts, profile.word_shares))
        char_threshold = _adjust_threshold_for_sample_size(
            thresholds.max_char_distance,
            class_counts,
            thresholds.min_judged_chars,
            thresholds.sampling_slack,
        )
        word_threshold = _adjust_threshold_for_sample_size(
            thresholds.max_word_distance,
            word_counts,
            thresholds.min_judged_words,
            thresholds.sampling_slack,
        )
        within_thresholds.append(
            (char_distances[-1] <= char_threshold)
            & (word_distances[-1] <= word_threshold)
        )
    char_distances, word_distances, within_thresholds = map(
        np.array, (char_distances, word_distances, within_thresholds)
    )
    best = np.lexsort((char_distances + word_distances, ~within_thresholds), axis=0)[0]
    return (
        [profiles[i].lang for i in best],
        char_distances[best, rows],
        word_distances[best, rows],
        within_thresholds[best, rows],
    )


def _adjust_threshold_for_sample_size(
    threshold: float, counts: np.ndarray, min_size: int, slack: float
) -> np.ndarray:
    """Return each histogram's threshold. Sampling noise for n draws into k bins is about (k - 1) / (8 n) nats."""
    sample_sizes = counts.sum(axis=1)
    expected_divergence = (counts.shape[1] - 1) / (
        8 * np.log(2) * np.maximum(sample_sizes, 1)
    )
    return np.where(
        sample_sizes < min_size,
        np.inf,
        np.sqrt(threshold**2 + slack * expected_divergence),
    )
