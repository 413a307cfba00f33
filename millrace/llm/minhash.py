"""NumPy routines for near-duplicate detection: shingling, MinHash LSH bucketing and exact Jaccard comparison."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import (
    lengths_to_offsets,
    extend_hashes,
    concat_ranges,
    rolling_hashes,
)
from millrace.llm.words import split_words, word_hashes


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's word n-grams, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words forms a single shingle, and a text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = word_hashes(words)
    shingle_hashes = rolling_hashes(hashes, shingle_size)
    for start, end in pairwise(words.bounds):
        if end - start < shingle_size:
            yield rolling_hashes(hashes[start:end], max(end - start, 1))
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
            yield sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]


class OnePermutationHasher:
    """Compute MinHash signatures from one hash per shingle (Shrivastava, "Optimal densification for fast and accurate
    minwise hashing", ICML 2017).

    The hash range is split into bins, and the signature holds each bin's minimum hash. An empty bin copies the first
    non-empty bin in its own random probe order, which is the same for all sets, so bins stay nearly independent.
    """

    def __init__(self, bands: int, rows: int):
        self._bands, self._bins = bands, bands * rows
        bins = np.arange(self._bins, dtype=np.uint64)
        self._lower_edges = bins * np.uint64((2**64 - 1) // self._bins)
        # Entry [source, target] encodes when the target bin probes the source bin, as probe rank * bin count + source.
        pair_hashes = reduce(
            extend_hashes, (bins[:, None], bins, bins[:, None]), np.ones(1, np.uint64)
        )
        probe_ranks = pair_hashes.argsort(axis=0).argsort(axis=0) + 1
        np.fill_diagonal(probe_ranks, 0)
        self._probes = (
            probe_ranks * self._bins + np.arange(self._bins)[:, None]
        ).astype(np.int32)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return one hash per bin for a sorted set. Two sets' per-bin match probability is their Jaccard similarity."""
        if not len(shingles):
            return np.zeros(self._bins, np.uint64)
        bin_starts = shingles.searchsorted(self._lower_edges)
        non_empty = bin_starts < np.concatenate([bin_starts[1:], [len(shingles)]])
        return shingles[bin_starts[self._probes[non_empty].min(axis=0) % self._bins]]

    def buckets(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return an LSH bucket for each set and band, hashed from the band's index and signature values."""
        banded_signatures = np.array(
            [self.signature(shingles) for shingles in sets]
        ).reshape(len(sets), self._bands, -1)
        band_ids = np.arange(self._bands, dtype=np.uint64)
        return reduce(
            extend_hashes, banded_signatures.transpose(2, 0, 1), band_ids
        ).view(np.int64)


def merge_similar(
    sets: pa.ListArray, labels: np.ndarray, min_percent: int
) -> np.ndarray:
    """Return the labels after merging sets with Jaccard similarity of at least ``min_percent`` into the smaller label.

    Each set in turn acts as a star centre: an inverted index gives its exact overlap with all other sets at once.
    The set with the smallest label goes first. Sets that share its label are skipped, since any edge from them to
    another label is found from the other endpoint. A group of near-duplicates thus takes one pass regardless of size.
    """
    shingles = sets.flatten().to_numpy()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    offsets = lengths_to_offsets(sizes)
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    labels, first_centre = labels.copy(), labels.argmin()

    def merge_neighbours(centre: int) -> None:
        centre_shingles = shingles[offsets[centre] : offsets[centre + 1]]
        starts = sorted_shingles.searchsorted(centre_shingles)
        lengths = sorted_shingles.searchsorted(centre_shingles, "right") - starts
        if 100 * np.count_nonzero(lengths > 1) >= min_percent * len(centre_shingles):
            overlaps = np.bincount(
                set_ids[concat_ranges(starts, lengths)], minlength=len(sets)
            )
            matched_labels = labels[
                100 * overlaps
                >= min_percent * (sizes + len(centre_shingles) - overlaps)
            ]
            if matched_labels.min() < matched_labels.max():
                labels[np.isin(labels, matched_labels)] = matched_labels.min()

    merge_neighbours(first_centre)
    for centre in range(len(sets)):
        if labels[centre] != labels[first_centre]:
            merge_neighbours(centre)
    return labels
