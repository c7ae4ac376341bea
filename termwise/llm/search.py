"""Exact BM25 top-k search over a sharded inverted index.

The index is built within each partition, without a shuffle. Each shard is searched with block-max
WAND using corpus-wide statistics, so its scores are final and merging the per-shard top k gives
the exact global top k.
"""

import string
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrays_zip,
    avg,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    log1p,
    pmod,
    row_number,
    xxhash64,
)

from termwise.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
)
from termwise.llm.batches import (
    Batches,
    Columns,
    doc_id,
    map_batches,
    split_batches,
    text,
)
from termwise.llm.block_max import PostingBlock, QueryBatch, quantize
from termwise.llm.words import Words, hash_strings
from termwise.operators.joins import null_safe_join
from termwise.workspace import materialize

BLOCK_DOCS = 128
BLOCK_POSTINGS = 50_000
TERMS_PER_PASS = 2_000_000

_SEPARATORS = bytes(
    b for b in range(128) if chr(b) not in string.ascii_lowercase + string.digits
)
_SORTED_POSTINGS = 4_000_000
_QUERIES_PER_BATCH = 1_024
_BLOCK_SCHEMA = (
    "doc_ids array<long>, lengths array<int>, terms array<long>, list_sizes array<short>, "
    "places binary, frequencies binary"
)


class Bm25(NamedTuple):
    """BM25 parameters for term frequency saturation (``k1``) and length normalization (``b``)."""

    k1: float = 1.2
    b: float = 0.75


def build_index(docs: DataFrame) -> DataFrame:
    """Build an inverted index of ``text`` with one row per document block. Save it for reuse.

    Terms are lowercased, split on ASCII whitespace and punctuation, and stored as 64-bit hashes.
    Long texts are not truncated. Null or empty text counts as a document but matches nothing.
    Duplicate rows count as separate documents, and rows with a null id are dropped. Other columns
    are ignored.
    """
    texts = docs.select(doc_id(), text()).filter(col("doc_id").isNotNull())
    return map_batches(texts, _build_index_blocks, _BLOCK_SCHEMA)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    wave_terms: int = TERMS_PER_PASS,
) -> DataFrame:
    """Return the top ``k`` documents for each query (query_id, text), with ``rank`` and ``score``.

    Each occurrence of a query term has IDF weight ln(1 + (N - df + 0.5) / (df + 0.5)). Ties go to
    the smaller document id. A document must match at least one term, so a null or empty query, or
    an empty index, returns no rows. Queries are deduplicated by id, keeping the lexicographically
    greatest text, and queries with a null id are ignored.

    Queries are broadcast in passes of about ``wave_terms`` terms, and each pass scans the index
    once. A few large shards are used because pruning improves as the top-k threshold rises.
    """
    sc = index.sparkSession.sparkContext
    lengths = index.select(explode("lengths").alias("length"))
    n_docs, mean_length = lengths.agg(count("*"), avg("length")).first()
    weights = materialize(_compute_term_weights(index, queries, n_docs))
    n_terms, n_queries = weights.agg(
        count("*"), approx_count_distinct("query_id")
    ).first()
    n_passes = 1 + (n_terms + k * n_queries) // wave_terms
    shards = index.coalesce(2 * sc.defaultParallelism)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    )

    def run_pass(pass_id: int) -> DataFrame:
        table = weights.filter(
            pmod(xxhash64("query_id"), lit(n_passes)) == pass_id
        ).toArrow()
        broadcast_queries = sc.broadcast(_split_query_batches(table))
        scan = partial(_search_shard, broadcast_queries, k, scoring, mean_length or 1.0)
        hits = map_batches(shards, scan, "query_id long, doc_id long, score double")
        ranked = hits.select("query_id", rank.alias("rank"), "doc_id", "score")
        top_k = materialize(ranked.filter(col("rank") <= k))
        broadcast_queries.destroy()
        return top_k

    return reduce(DataFrame.union, map(run_pass, range(n_passes)))


def _compute_term_weights(
    index: DataFrame, queries: DataFrame, n_docs: int
) -> DataFrame:
    def count_terms(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            bags = _build_bags_of_words(batch["text"])
            row = offsets_to_segment_ids(
                lengths_to_offsets([len(bag.terms) for bag in bags])
            )
            yield {
                "query_id": batch["query_id"].take(row),
                "leading": np.array([bag.leading for bag in bags]).astype(np.int32)[
                    row
                ],
                "term": np.concatenate([bag.terms for bag in bags]),
                "n": np.concatenate([bag.frequencies for bag in bags]),
            }

    unique_queries = (
        queries.select(col("query_id").cast("long"), text())
        .dropna(subset="query_id")
        .groupBy("query_id")
        .agg(F.max("text").alias("text"))
    )
    terms = map_batches(
        unique_queries, count_terms, "query_id long, leading int, term long, n long"
    )
    doc_frequencies = (
        index.select(inline(arrays_zip("terms", "list_sizes")))
        .groupBy(col("terms").alias("term"))
        .agg(F.sum("list_sizes").alias("df"))
    )
    idf = log1p((n_docs - col("df") + 0.5) / (col("df") + 0.5))
    return null_safe_join(terms, doc_frequencies, ["term"], "inner").select(
        "query_id", "leading", "term", (col("n") * idf).alias("weight")
    )


class _BagOfWords(NamedTuple):
    """The distinct terms of a text in ascending order, with their frequencies.

    The ``leading`` term is frequent in both this text and others, making it a proxy for language.
    """

    leading: int
    length: int
    terms: np.ndarray
    frequencies: np.ndarray


def _build_bags_of_words(texts: pa.Array) -> list[_BagOfWords]:
    words = Words(pc.utf8_lower(texts), _SEPARATORS)
    vocab, codes = words.encode()
    term_hashes, term_ids = np.unique(
        hash_strings(vocab).view(np.int64), return_inverse=True
    )
    pairs = np.sort(offsets_to_segment_ids(words.offsets) << 32 | term_ids[codes])
    runs = find_run_offsets(pairs)
    row = pairs[runs[:-1]] >> 32
    term_ids = pairs[runs[:-1]] & 0xFFFFFFFF
    terms = term_hashes[term_ids]
    frequencies = np.diff(runs).astype("<u4")
    tf_df_scores = frequencies * np.bincount(term_ids)[term_ids]

    def build_bag(length: int, start: int, end: int) -> _BagOfWords:
        leading_term = terms[start + tf_df_scores[start:end].argmax()] if length else 0
        return _BagOfWords(
            int(leading_term), length, terms[start:end], frequencies[start:end]
        )

    offsets = np.searchsorted(row, np.arange(len(texts) + 1)).tolist()
    return list(map(build_bag, words.counts.tolist(), offsets, offsets[1:]))


def _build_index_blocks(batches: Batches) -> Iterator[Columns]:
    buffered_docs, n_postings = [], 0
    for batch in split_batches(batches):
        bags = _build_bags_of_words(batch["text"])
        buffered_docs += zip(batch["doc_id"].to_pylist(), bags)
        n_postings += sum(len(bag.terms) for bag in bags)
        if n_postings >= _SORTED_POSTINGS:
            yield from _build_postings(buffered_docs)
            buffered_docs, n_postings = [], 0
    yield from _build_postings(buffered_docs)


def _build_postings(documents: list[tuple[int, _BagOfWords]]) -> Iterator[Columns]:
    # Clustering documents by leading term and length tightens the block-max bounds.
    sorted_docs = sorted(documents, key=lambda doc: (doc[1].leading, -doc[1].length))
    # Long documents vary most in length, so they get smaller blocks.
    block_fractions = [
        max(1 / BLOCK_DOCS, len(bag.terms) / BLOCK_POSTINGS) for _, bag in sorted_docs
    ]
    for start, end in pairwise(find_run_offsets(np.ceil(np.cumsum(block_fractions)))):
        doc_ids, bags = zip(*sorted_docs[start:end])
        terms = np.concatenate([bag.terms for bag in bags])
        doc_indices = np.repeat(
            np.arange(len(bags), dtype=np.uint8), [len(bag.terms) for bag in bags]
        )
        order = np.argsort(terms)
        posting_offsets = find_run_offsets(terms[order])
        yield {
            "doc_ids": [doc_ids],
            "lengths": [[bag.length for bag in bags]],
            "terms": [terms[order[posting_offsets[:-1]]]],
            "list_sizes": [np.diff(posting_offsets).astype(np.int16)],
            "places": [doc_indices[order].tobytes()],
            "frequencies": [
                np.concatenate([bag.frequencies for bag in bags])[order].tobytes()
            ],
        }


def read_blocks(
    batches: Batches, scoring: Bm25, mean_length: float
) -> Iterator[PostingBlock]:
    """Decode index rows into posting blocks, computing impacts from the corpus-wide mean length."""
    for batch in batches:
        for *arrays, doc_indices, frequencies in zip(*batch.columns):
            doc_ids, lengths, terms, list_sizes = (
                array.values.to_numpy() for array in arrays
            )
            doc_indices = np.frombuffer(doc_indices.as_buffer(), np.uint8).astype(
                np.int64
            )
            frequencies = np.frombuffer(frequencies.as_buffer(), "<u4")
            norms = scoring.k1 * (1 - scoring.b + scoring.b * lengths / mean_length)
            impacts = quantize(
                frequencies * (scoring.k1 + 1) / (frequencies + norms[doc_indices])
            )
            yield PostingBlock(
                doc_ids, terms, list_sizes.astype(np.int64), doc_indices, impacts
            )


def _split_query_batches(table: pa.Table) -> list[tuple[np.ndarray, ...]]:
    """Split weighted terms into batches of similar queries, sized to keep working arrays small."""
    table = table.sort_by([("leading", "ascending"), ("query_id", "ascending")])
    columns = [table[name].to_numpy() for name in ("query_id", "term", "weight")]
    offsets = [*find_run_offsets(columns[0])[:-1:_QUERIES_PER_BATCH], len(table)]
    return [
        tuple(column[start:end] for column in columns)
        for start, end in pairwise(offsets)
    ]


def _search_shard(
    asked: Broadcast, k: int, scoring: Bm25, mean_length: float, batches: Batches
) -> Iterator[Columns]:
    query_batches = [
        QueryBatch(ids, terms, quantize(weights), k)
        for ids, terms, weights in asked.value
    ]
    for block in read_blocks(batches, scoring, mean_length):
        for query_batch in query_batches:
            query_batch.visit(block)
    for query_batch in query_batches:
        query_indices, hit_indices = np.nonzero(query_batch.scores)
        yield {
            "query_id": query_batch.query_ids[query_indices],
            "doc_id": query_batch.doc_ids[query_indices, hit_indices],
            "score": query_batch.scores[query_indices, hit_indices],
        }
