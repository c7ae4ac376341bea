"""Block-max WAND (Ding and Suel, 2011), vectorized over a batch of queries scanning one shard.

All posting lists share block boundaries, so a query's cursors enter a block together and the
pivot test can run on all documents in the block at once. Each query tracks its current top k,
uses the lowest of those scores as its threshold, and processes each block in three steps:

1. Skip the block if the block maxima of the query's lists sum to less than the threshold.
2. Mark a document as a pivot if the upper bounds of the lists containing it reach the threshold.
3. Fully score only the pivots, which may raise the threshold.

Lists that are long within the block and shared by many queries are not bounded in step 2. They
are scored for all queries in one matrix multiplication, which is cheaper and tightens the bound.
"""

import math
from collections.abc import Iterable

import numpy as np

from termwise.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)

_QUANTIZATION_SCALE = 2.0**20
_EXACT_SUM_LIMIT = 2.0**53 / _QUANTIZATION_SCALE**2
# A large sum may be rounded down, so only prune documents that are clearly below the threshold.
_PRUNING_MARGIN = 1 - 1e-9
_MAX_SHARED_TERMS = 2_048
_MIN_SHARING = 1 / 64
# Matrix multiplication beats traversal once a list covers this fraction of query-document pairs.
_MIN_DENSITY = 1 / 400
# Above this fraction of active queries in a block, filtering out the rest is not worth the cost.
_MOSTLY = 0.6


def quantize(values: np.ndarray) -> np.ndarray:
    """Round positive factors to 20 fractional bits so that their products sum exactly.

    Scores below 8,192 are then independent of summation order, and identical documents tie.
    The few larger scores that reach a top k are recomputed with exact summation.
    """
    return np.maximum(np.rint(values * _QUANTIZATION_SCALE), 1) / _QUANTIZATION_SCALE


class PostingBlock:
    """Posting lists for a block of documents: sorted terms, document positions and impacts."""

    def __init__(self, doc_ids, terms, list_sizes, places, impacts):
        self.doc_ids = doc_ids
        self.terms = terms
        self.list_sizes = list_sizes
        self.places, self.impacts = places, impacts
        self.list_starts = lengths_to_offsets(list_sizes)[:-1]
        self.maxima = np.maximum.reduceat(impacts, self.list_starts)

    def postings(self, list_idx: np.ndarray) -> np.ndarray:
        """Return the concatenated posting indices of the given lists."""
        return concat_ranges(self.list_starts[list_idx], self.list_sizes[list_idx])


class QueryBatch:
    """A batch of queries, given as (query, term, weight) triples, and their running top k."""

    def __init__(
        self, query_ids: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
    ):
        order = np.argsort(terms)
        self.query_ids, self._queries = np.unique(query_ids[order], return_inverse=True)
        self._weights = weights[order]
        offsets = find_run_offsets(terms[order])
        self._starts = offsets[:-1]
        self._askers = np.diff(offsets)
        self._terms = terms[order[self._starts]]

        shared = np.argsort(-self._askers)[:_MAX_SHARED_TERMS]
        shared = shared[self._askers[shared] > 1 + _MIN_SHARING * len(self.query_ids)]
        self._column = np.full(len(self._terms), -1)
        self._column[shared] = np.arange(len(shared))
        self._shared_weights = np.zeros((len(shared), len(self.query_ids)))
        entries = concat_ranges(self._starts[shared], self._askers[shared])
        columns = np.repeat(self._column[shared], self._askers[shared])
        np.add.at(
            self._shared_weights,
            (columns, self._queries[entries]),
            self._weights[entries],
        )

        self.scores = np.zeros((len(self.query_ids), k))
        self.doc_ids = np.zeros((len(self.query_ids), k), np.int64)
        self.blocks_skipped = self.pivots_scored = 0

    def visit(self, block: PostingBlock) -> None:
        """Score a block and update each query's top k."""
        term_idx = np.searchsorted(self._terms, block.terms)
        list_idx = np.flatnonzero(
            self._terms.take(term_idx, mode="clip") == block.terms
        )
        term_idx = term_idx[list_idx]
        n_queries = len(self.query_ids)
        n_docs = len(block.doc_ids)
        n_cursors = self._askers[term_idx]
        columns = self._column[term_idx]
        is_dense = (
            n_cursors * block.list_sizes[list_idx] > _MIN_DENSITY * n_queries * n_docs
        )
        is_shared = is_dense & (columns >= 0)
        shared = np.flatnonzero(is_shared)
        sparse = np.flatnonzero(~is_shared)
        shared_lists, shared_weights = list_idx[shared], self._shared_weights.take(
            columns[shared], 0
        )

        # A cursor is one query's position in one list. Each list's cursors are contiguous.
        list_idx = list_idx[sparse]
        n_cursors = n_cursors[sparse]
        cursors = concat_ranges(self._starts[term_idx[sparse]], n_cursors)
        queries = self._queries.take(cursors)
        weights = self._weights.take(cursors)
        bounds = weights * np.repeat(block.maxima[list_idx], n_cursors)

        block_bounds = block.maxima[shared_lists] @ shared_weights
        block_bounds += np.bincount(queries, bounds, n_queries)
        thresholds = np.maximum(
            self.scores[:, -1] * _PRUNING_MARGIN, np.finfo(float).tiny
        )
        is_active = block_bounds >= thresholds
        active = np.flatnonzero(is_active)
        if len(active) > _MOSTLY * n_queries:
            active = np.arange(n_queries)
        self.blocks_skipped += n_queries - len(active)
        if not len(active):
            return
        if len(active) < n_queries:
            cursor_mask = is_active.take(queries)
            active_cursors = np.flatnonzero(cursor_mask)
            n_cursors = np.diff(
                lengths_to_offsets(cursor_mask)[lengths_to_offsets(n_cursors)]
            )
            queries = (np.cumsum(is_active) - 1).take(queries.take(active_cursors))
            weights = weights.take(active_cursors)
            bounds = bounds.take(active_cursors)
            shared_weights = shared_weights.take(active, axis=1)

        impacts = np.zeros((len(shared_lists), n_docs))
        postings = block.postings(shared_lists)
        row_offsets = np.repeat(
            np.arange(len(shared_lists)) * n_docs, block.list_sizes[shared_lists]
        )
        impacts.put(
            row_offsets + block.places.take(postings), block.impacts.take(postings)
        )
        scores = (shared_weights.T @ impacts).ravel()

        # Pair each posting in the remaining lists with every cursor on the same list.
        postings = block.postings(list_idx)
        sizes = block.list_sizes[list_idx]
        pair_offsets = lengths_to_offsets(np.repeat(n_cursors, sizes))
        posting_idx = offsets_to_segment_ids(pair_offsets)
        cursor_idx = (
            np.repeat(lengths_to_offsets(n_cursors)[:-1], sizes) - pair_offsets[:-1]
        ).take(posting_idx)
        cursor_idx += np.arange(len(cursor_idx))
        cells = (queries * n_docs).take(cursor_idx, mode="wrap")
        cells += block.places.take(postings).take(posting_idx, mode="wrap")
        doc_bounds = scores.copy()
        np.add.at(doc_bounds, cells, bounds.take(cursor_idx, mode="wrap"))
        is_pivot = (doc_bounds.reshape(-1, n_docs) >= thresholds[active, None]).ravel()

        pivots = np.flatnonzero(is_pivot)
        pivot_pairs = np.flatnonzero(is_pivot.take(cells, mode="wrap"))
        self.pivots_scored += len(pivots)
        term_scores = weights.take(cursor_idx[pivot_pairs]) * block.impacts.take(
            postings
        ).take(posting_idx[pivot_pairs])
        np.add.at(scores, cells[pivot_pairs], term_scores)
        pivots = pivots[scores[pivots] >= thresholds[active[pivots // n_docs]]]
        if len(large_pivots := pivots[scores[pivots] >= _EXACT_SUM_LIMIT]):
            shared_scores = (
                shared_weights[:, cell // n_docs] * impacts[:, cell % n_docs]
                for cell in large_pivots
            )
            scores[large_pivots] = _exact_sums(
                large_pivots, shared_scores, cells[pivot_pairs], term_scores
            )
        self._admit(
            active[pivots // n_docs], block.doc_ids[pivots % n_docs], scores[pivots]
        )

    def _admit(
        self, queries: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        updated = np.unique(queries)
        k = self.scores.shape[1]
        queries = np.append(np.repeat(updated, k), queries)
        doc_ids = np.append(self.doc_ids[updated], doc_ids)
        scores = np.append(self.scores[updated], scores)
        order = np.lexsort((doc_ids, -scores, queries))
        top_k = order[np.searchsorted(queries[order], updated)[:, None] + np.arange(k)]
        self.doc_ids[updated], self.scores[updated] = doc_ids[top_k], scores[top_k]


def _exact_sums(
    target_cells: np.ndarray,
    shared_scores: Iterable[np.ndarray],
    cells: np.ndarray,
    term_scores: np.ndarray,
) -> list[float]:
    """Sum each target cell's shared and sparse term scores, rounding only once.

    ``target_cells`` must be sorted in ascending order.
    """
    entries = np.flatnonzero(np.isin(cells, target_cells))
    entries = entries[np.argsort(cells[entries])]
    sparse_scores = np.split(
        term_scores[entries], np.searchsorted(cells[entries], target_cells[1:])
    )
    return [
        math.fsum(np.concatenate(parts).tolist())
        for parts in zip(shared_scores, sparse_scores)
    ]
