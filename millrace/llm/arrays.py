"""NumPy helpers for ragged arrays, stored as many short segments concatenated into one flat array."""

import numpy as np

# Fibonacci hashing multiplier (odd): 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` of all segments."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated 64-bit hashes after appending one value to each sequence."""
    mixed = (hashes + values) * _GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``window_size`` values, indexed by start position."""
    hashes = np.zeros(max(len(values) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        hashes = extend_hashes(hashes, values[offset : offset + len(hashes)])
    return hashes
