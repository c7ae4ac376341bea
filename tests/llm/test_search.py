"""Test BM25 search against brute-force scoring of every query-document pair."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import lit

from termwise.llm import jobs
from termwise.llm.block_max import PostingBlock, QueryBatch, quantize
from termwise.llm.search import Bm25, build_index, read_blocks, search
from termwise.llm.words import hash_strings
from termwise.workspace import materialize
from tests.llm.corpora import make_documents_df, make_edge_case_rows


def count_terms(text):
    lowered = pc.utf8_lower(text or "").as_py()
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_top_k(rows, queries, k):
    docs = [(doc_id, count_terms(text)) for doc_id, text in rows if doc_id is not None]
    doc_freq = Counter(term for _, terms in docs for term in terms)
    avg_doc_length = sum(terms.total() for _, terms in docs) / len(docs)

    def score(query_terms, doc_terms):
        length_norm = 1.2 * (0.25 + 0.75 * doc_terms.total() / avg_doc_length)
        return math.fsum(
            query_terms[term]
            * math.log1p((len(docs) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            * (doc_terms[term] * 2.2 / (doc_terms[term] + length_norm))
            for term in query_terms.keys() & doc_terms.keys()
        )

    for query_id, text in sorted(queries):
        query_terms = count_terms(text)
        top_k = sorted((-score(query_terms, terms), doc_id) for doc_id, terms in docs)[
            :k
        ]
        for rank, (neg_score, doc_id) in enumerate(top_k, 1):
            if neg_score:
                yield query_id, rank, doc_id, pytest.approx(-neg_score, rel=1e-5)


def ask(spark, queries):
    return make_documents_df(spark, queries).toDF("query_id", "text")


@pytest.fixture(scope="module")
def zipf_rows():
    rng = random.Random(1)
    vocabulary = [f"w{rank}" for rank in range(3_000)]
    weights = [1 / (rank + 1) for rank in range(len(vocabulary))]
    texts = [
        rng.choices(vocabulary, weights, k=rng.randint(1, 80)) for _ in range(1_500)
    ]
    return list(enumerate(" ".join(words) for words in texts + texts[:300]))


@pytest.fixture(scope="module")
def zipf_index(spark, zipf_rows):
    return materialize(build_index(make_documents_df(spark, zipf_rows)))


def test_keyword_and_document_queries_across_multiple_batches(
    spark, zipf_rows, zipf_index
):
    queries = [
        *zipf_rows[::40],
        (-1, "W0"),
        (-2, "w0, w1 w2900"),
        (-3, "absent"),
        (-4, None),
    ]
    results_df = search(zipf_index, ask(spark, queries), k=7, wave_terms=1_000)
    assert sorted(map(tuple, results_df.collect())) == list(
        brute_force_top_k(zipf_rows, queries, 7)
    )


def test_selective_query_skips_blocks_and_scores_few_documents(zipf_index):
    blocks = list(read_blocks(zipf_index.toArrow().to_batches(), Bm25(), 40.0))
    terms = hash_strings(pa.array([b"w0", b"w400"])).view("int64")
    query_batch = QueryBatch(np.array([1, 1]), terms, np.array([0.125, 5.0]), k=1)
    for block in blocks:
        query_batch.visit(block)
    assert query_batch.blocks_skipped >= len(blocks) / 2
    assert query_batch.pivots_scored < sum(len(block.doc_ids) for block in blocks) / 4


def test_long_queries_with_many_common_terms_use_bounded_memory():
    n_terms = 1_000
    n = 64
    rng = np.random.default_rng(3)
    weights, impacts = quantize(rng.random((2, n_terms, n)))
    terms, indices = np.divmod(np.arange(n_terms * n), n)
    block = PostingBlock(
        np.arange(n), np.arange(n_terms), np.full(n_terms, n), indices, impacts.ravel()
    )
    query_batch = QueryBatch(indices, terms, weights.ravel(), k=3)
    tracemalloc.start()
    query_batch.visit(block)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        query_batch.scores.tolist() == np.sort(weights.T @ impacts)[:, :-4:-1].tolist()
    )
    assert peak < 10_000_000


def test_duplicate_documents_tie_exactly_for_very_long_queries(spark):
    rng = random.Random(2)
    vocabulary = [f"w{rank}" for rank in range(6_000)]
    duplicate_text = " ".join(vocabulary)
    rows = [
        (n, "other" if n % 20 else duplicate_text)
        for n in rng.sample(range(1_200), 1_200)
    ]
    queries = [(n, " ".join(rng.choices(vocabulary, k=60_000))) for n in range(12)]
    index = materialize(build_index(make_documents_df(spark, rows).coalesce(1)))
    results = sorted(search(index, ask(spark, queries), k=3).collect())
    assert [row.doc_id for row in results] == [0, 20, 40] * len(queries)
    assert len({(row.query_id, row.score) for row in results}) == len(queries)
    assert min(row.score for row in results) > 8_192


def test_search_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    queries = [*list(enumerate(text for _, text in rows)), (None, "one")]
    index = build_index(
        make_documents_df(spark, rows).withColumns({"score": lit(1), "terms": lit("")})
    )
    results_df = search(
        materialize(index), ask(spark, queries * 2).withColumn("doc_id", lit(0)), k=3
    )
    assert sorted(map(tuple, results_df.collect())) == list(
        brute_force_top_k(rows, queries[:-1], 3)
    )


@pytest.mark.parametrize(
    ("rows", "queries"), [([], [(1, "a")]), ([(1, None)], [(1, "a")]), ([(1, "a")], [])]
)
def test_search_handles_empty_or_null_input(spark, rows, queries):
    assert (
        search(
            build_index(make_documents_df(spark, rows)), ask(spark, queries)
        ).collect()
        == []
    )


def test_job_uses_every_fiftieth_document_as_query(spark, small_dir):
    rows = jobs.read_documents(spark, small_dir).select("doc_id", "text").collect()
    expected = brute_force_top_k(
        rows, [row for row in rows if row.doc_id % 50 == 0], 10
    )
    assert sorted(
        map(tuple, jobs.find_similar_documents(spark, small_dir).collect())
    ) == list(expected)
