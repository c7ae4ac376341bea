"""NumPy helpers for ragged arrays, stored as a flat array plus segment offsets."""

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_segments(
    lengths: np.ndarray, max_len: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split segments into chunks of ``max_len`` elements plus a remainder.

    Returns each chunk's segment id, start within the segment and length.
    """
    chunk_offsets = lengths_to_offsets(-(-lengths // max_len))
    segment_ids = offsets_to_segment_ids(chunk_offsets)
    starts = (np.arange(len(segment_ids)) - chunk_offsets[segment_ids]) * max_len
    return segment_ids, starts, np.minimum(lengths[segment_ids] - starts, max_len)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements with equal keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any range.

    ``starts`` and ``ends`` must be sorted in ascending order. Ranges may overlap.
    """
    starts = np.maximum(starts, np.concatenate([[0], ends])[:-1])
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits using the bijective SplitMix64 finalizer."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(factor)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def extend_hash(prefix_hashes: np.ndarray, symbol_hashes: np.ndarray) -> np.ndarray:
    """Extend each sequence hash by one symbol, itself given as a 64-bit hash."""
    hashes = prefix_hashes * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(32)
    hashes += symbol_hashes
    return hashes
