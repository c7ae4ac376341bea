"""Tests comparing the operators' shared batch helpers with reference implementations."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from termwise.llm import regrouping
from termwise.llm.arrays import lengths_to_offsets
from termwise.llm.batches import add_computed_columns, split_batches
from termwise.llm.components import connected_components
from termwise.llm.language import label_words
from termwise.llm.viterbi import viterbi_decode
from termwise.llm.words import Words
from termwise.operators.shapes import create_local_table
from termwise.workspace import materialize
from tests.llm.corpora import words_of
from tests.support import final_plan


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("ab\u00e9\u00a0 \t\n\x0b\x1c", max_size=12), min_size=1
    )
)
def test_tokenization_matches_regex(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    vocabulary, codes = words.encode()
    tokens = [word.decode() for word in vocabulary.take(codes).to_pylist()]
    tokens_by_text = [tokens[start:end] for start, end in pairwise(words.offsets)]
    assert tokens_by_text == list(map(words_of, texts))


def total(scores, labels, penalty):
    n_transitions = sum(prev != curr for prev, curr in pairwise(labels))
    return scores[np.arange(len(labels)), list(labels)].sum() - penalty * n_transitions


@pytest.mark.parametrize("penalty", [0, 0.7, 5])
def test_viterbi_matches_brute_force(penalty):
    offsets = lengths_to_offsets(np.array([3, 0, 6, 1, 5, 0]))
    scores = np.random.default_rng(1).normal(size=(offsets[-1], 3))
    labels = viterbi_decode(scores, offsets, penalty)
    for start, end in pairwise(offsets):
        seq_scores = scores[start:end]
        best_path = max(
            product(range(3), repeat=end - start),
            key=lambda path: total(seq_scores, path, penalty),
        )
        assert tuple(labels[start:end]) == best_path


def test_collapsing_unambiguous_runs_matches_full_viterbi():
    rng = np.random.default_rng(2)
    scores = rng.normal(size=(90, 3)) + 2 * np.eye(3).repeat(30, axis=0)
    codes = rng.integers(30, size=3_000) + 30 * rng.integers(3, size=300).repeat(10)
    offsets = np.array([0, 5, 5, 1_234, 3_000])
    expected = viterbi_decode(scores[codes], offsets, 3.0)
    assert (label_words(scores, codes, offsets, 3.0) == expected).all()


@pytest.mark.parametrize("fan_out", [3, regrouping.MAX_FAN_OUT])
def test_one_and_two_stage_shuffles_keep_groups_intact(spark, monkeypatch, fan_out):
    monkeypatch.setattr(regrouping, "MAX_FAN_OUT", fan_out)

    def assign_groups(batches):
        return ({"group": batch["id"].to_numpy() ** 2 % 41} for batch in batches)

    def count_records(records):
        return {"group": records["group"][:1], "n": [len(records)]}

    counts_df = regrouping.run_grouped_steps(
        spark.range(0, 500, 1, 3),
        assign_groups,
        count_records,
        n_groups=41,
        schema="group int, n int",
    )
    assert sorted(counts_df.collect()) == sorted(
        Counter(n * n % 41 for n in range(500)).items()
    )


def test_splitting_and_merging_batches_preserves_all_rows():
    texts = ["x" * size for size in (5, 5, 900, 0, 300, 300, 300, 5)]
    batches = [
        pa.record_batch({"text": texts[start:end]})
        for start, end in pairwise([0, 1, 2, 8])
    ]
    actual = [batch["text"].to_pylist() for batch in split_batches(batches, size=700)]
    assert actual == [texts[:2], texts[2:5], texts[5:]]


def test_filter_on_computed_column_does_not_reevaluate_udf(spark):
    df = spark.range(3).select(col("id").cast("string").alias("text"))
    result_df = add_computed_columns(
        df, lambda texts: {"a": texts, "b": texts}, "a string, b int", col("text")
    )
    assert final_plan(result_df.filter("b > 0")).count("ArrowEvalPython") == 1


def test_finds_connected_components_of_chains_and_stars(spark):
    chain = random.Random(4).sample(range(100, 160), 60)
    edges = [
        *pairwise(chain),
        *((7, leaf) for leaf in range(3, 40)),
        (50, 50),
        (None, 1),
        (-2, -1),
    ]
    roots_df = connected_components(
        create_local_table(spark, edges * 2, "a long, b long"), materialize
    )
    expected = (
        dict.fromkeys(range(101, 160), 100) | dict.fromkeys(range(4, 40), 3) | {-1: -2}
    )
    assert sorted(roots_df.collect()) == sorted(expected.items())
