"""Shingle sets, bottom-k sketches, and near-duplicate clustering of a bounded number of sets."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termwise.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from termwise.llm.words import Words, window_hashes

# Index sketches by adjacent pairs only if near duplicates reliably share this fraction of them.
_MIN_PAIR_SHARE = 1 / 8
_PAIR_MULTIPLIER = 0x1E3779B97F4A7C15


class SimilarityConfig(NamedTuple):
    """Similarity threshold and sketch settings for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``min_percent`` percent. The sketch filter's false negative rate is at most
    ``miss_chance`` at that threshold and drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-6

    def min_overlap(self) -> int:
        """Return how many values of a full union sketch two sets must share to pass the filter."""
        size = self.sketch_size
        threshold = self.min_percent / 100
        miss_prob = 0.0
        for overlap in range(size):
            miss_prob += (
                math.comb(size, overlap)
                * threshold**overlap
                * (1 - threshold) ** (size - overlap)
            )
            if miss_prob > self.miss_chance:
                return max(overlap, 1)
        return size

    def min_pairs(self) -> int:
        """Return how many :func:`adjacent_pairs` two full sketches must share.

        Returns 0 if too few shared pairs can be guaranteed. Shared values that are adjacent in the
        union sketch are also adjacent in both sketches. The combined false negative rate of this
        bound and :meth:`min_overlap` stays within ``miss_chance``.
        """
        size = self.sketch_size
        threshold = self.min_percent / 100
        min_overlap = self.min_overlap()
        if threshold <= 0.5:
            return 0

        def joint_prob(overlap: int, n_pairs: int) -> float:
            n_orderings = math.comb(overlap, n_pairs) * math.comb(
                size - overlap, overlap - n_pairs
            )
            return (
                n_orderings * threshold**overlap * (1 - threshold) ** (size - overlap)
            )

        miss_prob = sum(
            joint_prob(overlap, n)
            for overlap in range(min_overlap)
            for n in range(overlap + 1)
        )
        for n_pairs in range(size):
            miss_prob += sum(
                joint_prob(overlap, n_pairs)
                for overlap in range(max(min_overlap, n_pairs), size + 1)
            )
            if miss_prob > self.miss_chance:
                return n_pairs if n_pairs >= _MIN_PAIR_SHARE * size else 0
        return size


def adjacent_pairs(sketch: np.ndarray) -> np.ndarray:
    """Hash each sketch value with its predecessor. The first value is returned unchanged."""
    return sketch + np.append(0, sketch)[:-1] * _PAIR_MULTIPLIER


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. The first k form its bottom-k sketch.

    ASCII letters are lowercased. A text with fewer than ``width`` words has a single shingle, and
    a text with no words has none.
    """
    words = Words(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(
        word_hashes, np.arange(len(word_hashes) - width + 1), width
    )
    sets = []
    for start, count in zip(words.offsets.tolist(), words.counts.tolist()):
        if count >= width:
            hashes = shingle_hashes[start : start + count - width + 1]
        else:
            hashes = window_hashes(
                word_hashes[start : start + count], np.arange(min(count, 1)), count
            )
        hashes = np.sort(hashes.view(np.int64))
        sets.append(np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]))
    return sets


def cluster_sets(sets: list[np.ndarray], similarity: SimilarityConfig) -> np.ndarray:
    """Label each set with its connected component in the near-duplicate graph.

    An inverted index of sketch values finds candidates with enough overlap, the union sketch
    estimates their similarity, and the full sets verify it. Sets already in the same component are
    skipped, so a cluster of near duplicates takes about one comparison per set.
    """
    size = similarity.sketch_size
    min_overlap = similarity.min_overlap()
    sizes = np.array([len(members) for members in sets])
    offsets = lengths_to_offsets(sizes)
    values, ranks = np.unique(np.concatenate(sets), return_inverse=True)

    sketch_lengths = np.minimum(sizes, size)
    sketch_ranks = ranks[concat_ranges(offsets[:-1], sketch_lengths)]
    posting_counts = np.bincount(sketch_ranks)
    posting_offsets = lengths_to_offsets(posting_counts)
    postings = offsets_to_segment_ids(lengths_to_offsets(sketch_lengths))[
        np.argsort(sketch_ranks)
    ]
    sketches = np.full((len(sets), size), len(values))
    sketches[np.arange(size) < sketch_lengths[:, None]] = sketch_ranks

    labels = np.arange(len(sets))
    is_member = np.zeros(len(values), bool)
    for i in range(len(sets) - 1):
        candidates = i + np.flatnonzero(labels[i:] != labels[i])
        if not len(candidates):
            break
        sketch = sketches[i, : sketch_lengths[i]]
        set_ids = postings[
            concat_ranges(posting_offsets[sketch], posting_counts[sketch])
        ]
        overlaps = np.bincount(set_ids, minlength=len(sets))[candidates]
        candidates = candidates[overlaps * size >= min_overlap * len(sketch)]
        n_common, n_union = count_sketch_overlap(
            sketch, sketches[candidates], sketch_lengths[candidates]
        )
        candidates = candidates[n_common * size >= min_overlap * n_union]

        members = ranks[offsets[i] : offsets[i + 1]]
        is_member[members] = True
        hits = is_member[ranks[concat_ranges(offsets[candidates], sizes[candidates])]]
        is_member[members] = False
        n_shared = segment_sums(hits, lengths_to_offsets(sizes[candidates]))
        is_match = 100 * n_shared >= similarity.min_percent * (
            sizes[i] + sizes[candidates] - n_shared
        )
        labels[np.isin(labels, labels[candidates[is_match]])] = labels[i]
    return labels


def count_sketch_overlap(
    sketch: np.ndarray, candidates: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the shared and total values in the bottom-k union of ``sketch`` and each candidate.

    ``candidates`` has k columns and one sketch per row, padded with a sentinel larger than any real
    value. The ratio of the two counts is an unbiased estimate of the Jaccard similarity.
    """
    size = candidates.shape[1]
    n_smaller = np.searchsorted(sketch, candidates)
    is_common = sketch.take(n_smaller, mode="clip") == candidates
    rank_in_union = (
        np.arange(size) + n_smaller - (np.cumsum(is_common, axis=1) - is_common)
    )
    n_union = np.minimum(len(sketch) + lengths - is_common.sum(axis=1), size)
    return (is_common & (rank_in_union < size)).sum(axis=1), n_union
