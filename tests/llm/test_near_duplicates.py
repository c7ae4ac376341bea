"""Tests comparing near-duplicate groups with all-pairs Jaccard similarity on full shingle sets."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from termwise.llm import near_duplicates
from termwise.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from termwise.llm.sketches import SimilarityConfig, count_sketch_overlap
from tests.llm.corpora import (
    ascii_lower,
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    random_words,
    words_of,
)


def shingles(text, width):
    words = words_of(ascii_lower(text))
    starts = range(max(len(words) - width, 0) + 1)
    return {tuple(words[start : start + width]) for start in starts if words}


def brute_force_groups(rows, width):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    roots = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets, 2):
        if None not in (id_a, id_b) and a and 100 * len(a & b) >= 80 * len(a | b):
            min_root, max_root = sorted((roots[id_a], roots[id_b]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return sorted(
        (
            (doc_id, len(shingle_set), roots[doc_id], roots[doc_id] == doc_id)
            for doc_id, shingle_set in shingle_sets
        ),
        key=repr,
    )


def collect_duplicate_groups(docs_df, *args):
    rows = find_near_duplicates(docs_df, *args).drop("row_key").collect()
    return sorted(map(tuple, rows), key=repr)


def make_near_duplicate_corpus():
    """Generate a corpus with varying degrees of duplication.

    Includes loose and tight clusters, a chain of incremental edits, documents sharing a passage,
    and very short texts from a small vocabulary.
    """
    rng = random.Random(2)
    texts = []
    for n_words, n_copies, max_changes in [
        (150, 90, 16),
        (12, 25, 1),
        (60, 30, 5),
        (900, 12, 70),
    ]:
        original = random_words(rng, n_words)
        texts += [
            replace_random_words(rng, original, rng.randint(0, max_changes))
            for _ in range(n_copies)
        ]
    texts.append(random_words(rng, 200))
    for _ in range(30):
        texts.append(replace_random_words(rng, texts[-1], 4))
    passage = random_words(rng, 60)
    texts += [passage + random_words(rng, rng.randint(0, 40)) for _ in range(40)]
    texts += [rng.choices("abAB", k=rng.randint(1, 9)) for _ in range(40)]
    return list(zip(rng.sample(range(-99, 999), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(("width", "cell_shingles"), [(2, 4_000), (5, 400_000)])
def test_groups_match_brute_force(spark, width, cell_shingles):
    rows = make_near_duplicate_corpus()
    expected = brute_force_groups(rows, width)
    assert 20 < sum(is_kept for *_, is_kept in expected) < len(rows) - 50
    assert (
        collect_duplicate_groups(
            make_documents_df(spark, rows), SimilarityConfig(width), cell_shingles
        )
        == expected
    )


def test_uses_inclusive_threshold_and_handles_edge_case_rows(spark):
    words = [f"w{i}" for i in range(501)]
    boundary_cases = [
        (100, words),
        (101, words[:401]),
        (102, words[101:]),
        (103, ["ONE"]),
    ]
    rows = make_edge_case_rows() + [
        (doc_id, " ".join(tokens)) for doc_id, tokens in boundary_cases
    ]
    conflicting_columns = {
        name: lit(None).cast("int") for name in ("kept", "row_key", "root", "sketch")
    }
    actual = collect_duplicate_groups(
        make_documents_df(spark, rows).withColumns(conflicting_columns),
        SimilarityConfig(2),
    )
    assert actual == brute_force_groups(rows, 2)
    assert {(101, 400, 100, False), (102, 399, 102, True), (103, 1, 4, False)} <= set(
        actual
    )


def test_sketch_overlap_uses_bottom_k_of_union():
    rng = random.Random(5)
    for _ in range(200):
        a, b = (set(rng.sample(range(30), rng.randint(1, 20))) for _ in range(2))
        padded = np.array([(sorted(b) + [99] * 8)[:8]])
        overlaps, union_sizes = count_sketch_overlap(
            np.array(sorted(a)[:8]), padded, np.array([min(len(b), 8)])
        )
        bottom_k = set(sorted(a | b)[:8])
        assert (overlaps[0], union_sizes[0]) == (len(bottom_k & a & b), len(bottom_k))


def test_handles_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    deduplicated_df = drop_near_duplicates(empty_df)
    assert (deduplicated_df.columns, deduplicated_df.collect()) == (
        empty_df.columns,
        [],
    )


def test_near_duplicates_with_distinct_home_keys_avoid_quadratic_replication(
    spark, monkeypatch
):
    words = [f"w{i}" for i in range(60)]
    unrelated = [f"{word} only{word}" for word in words]
    duplicates = [" ".join([*words, f"own{i}"]) for i in range(100)]
    member_counts = []
    original_neighbourhoods = near_duplicates._neighbourhoods

    def spy_neighbourhoods(rare_df):
        members_df = original_neighbourhoods(rare_df)
        member_counts.append(members_df.count())
        return members_df

    def assign_distinct_home_keys(
        sketches, similarity, original_rarest_lists=near_duplicates._rarest_lists
    ):
        return original_rarest_lists(sketches, similarity).withColumn(
            "home", col("row_key")
        )

    monkeypatch.setattr(near_duplicates, "_neighbourhoods", spy_neighbourhoods)
    monkeypatch.setattr(near_duplicates, "_rarest_lists", assign_distinct_home_keys)
    docs_df = make_documents_df(spark, list(enumerate(duplicates + unrelated)))
    result_df = find_near_duplicates(docs_df, SimilarityConfig(1))
    assert (
        result_df.filter("component_id = 0").count() == 100
        and result_df.filter("kept").count() == 61
    )
    assert member_counts[0] <= 2 * len(duplicates)


def test_incidental_shingle_overlap_does_not_create_candidates(spark, monkeypatch):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(6_000)]
    texts = [rng.sample(vocabulary, 70) for _ in range(300)]
    rows = list(enumerate(map(" ".join, texts + [words[:60] for words in texts[:5]])))
    candidate_counts = []
    original_neighbourhoods = near_duplicates._neighbourhoods

    def spy_neighbourhoods(rare_df):
        candidate_counts.append(rare_df.count())
        return original_neighbourhoods(rare_df)

    monkeypatch.setattr(near_duplicates, "_neighbourhoods", spy_neighbourhoods)
    assert collect_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(1)
    ) == brute_force_groups(rows, 1)
    assert candidate_counts == [10]


@pytest.mark.parametrize("min_percent", [40, 80])
def test_matches_pairs_at_exact_threshold_across_set_sizes(spark, min_percent):
    rows = []
    for pair_id in range(400):
        words = [f"p{pair_id}w{i}" for i in range(5 * (1 + pair_id % 40))]
        n_unshared = len(words) * (100 - min_percent) // 100
        doc_pair = words[n_unshared // 2 :], words[: n_unshared // 2 - n_unshared]
        rows += enumerate(map(" ".join, doc_pair), start=2 * pair_id)
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(1, min_percent)
    )
    components = dict(result_df.select("doc_id", "component_id").collect())
    assert components == {doc_id: doc_id - doc_id % 2 for doc_id, _ in rows}
