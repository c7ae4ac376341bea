"""Test substring deduplication against a brute-force n-gram lookup."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from termwise.llm.repeats import find_hot_prefixes, find_deep_nodes, remove_repeats
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    random_words,
    words_of,
)


def expected_deduplicated_words(rows, width):
    first_doc_by_ngram = {}
    tokenized = [(doc_id, words_of(text)) for doc_id, text in rows]
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - width + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + width]), doc_id)
    for doc_id, words in tokenized:
        removed_positions = set()
        for start in range(len(words) - width + 1):
            if (
                doc_id is not None
                and first_doc_by_ngram[tuple(words[start : start + width])] < doc_id
            ):
                removed_positions.update(range(start, start + width))
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), remaining_words


def assert_matches_reference(deduped_rows, rows, width):
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.text))
        for row in deduped_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        expected_deduplicated_words(rows, width), key=repr
    )


@pytest.mark.parametrize(("width", "group_bytes"), [(13, 20_000), (3, 1 << 20)])
def test_handles_near_duplicates_shared_passages_and_periodic_texts(
    spark, width, group_bytes
):
    rng = random.Random(6)
    passage = random_words(rng, 40)
    original = random_words(rng, 300)
    texts = [replace_random_words(rng, original, rng.randint(0, 30)) for _ in range(15)]
    for _ in range(60):
        excerpt = passage[rng.randint(0, 20) : rng.randint(20, 40)]
        texts.append(
            [*random_words(rng, rng.randint(0, 9)), *excerpt, *random_words(rng, 2)]
        )
    texts += [rng.choices("aab", k=rng.randint(10, 200)) for _ in range(20)]
    texts += [["same"] * 100, ["same"] * 13, ["Same"] * 50]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), map(" ".join, texts)))
    deduped_df = remove_repeats(make_documents_df(spark, rows), width, group_bytes)
    assert_matches_reference(deduped_df.collect(), rows, width)


def test_preserves_whitespace_reports_spans_and_handles_edge_cases(spark):
    rows = make_edge_case_rows()
    rows += [
        (50, "a b c d"),
        (51, " x\ty\na b  c\nd z\n\nw b c d\n"),
        (52, rows[11][1]),
    ]
    rows += [(None, "a b c d"), (53, rows[-4][1])]
    extra_columns = {
        "n_words": lit("old"),
        "repeats": lit(1),
        "row": lit(2),
        "text_key": lit(3),
    }
    deduped_rows = remove_repeats(
        make_documents_df(spark, rows).withColumns(extra_columns), min_words=3
    ).collect()
    assert_matches_reference(deduped_rows, rows, 3)
    by_id = {row.doc_id: row for row in deduped_rows}
    assert (by_id[51].text, by_id[51].repeats) == (" x\ty\nz\n\nw", [(2, 6), (8, 11)])
    assert (by_id[52].text, by_id[53].n_removed) == ("", 0)
    assert all(by_id[doc_id].text == text for doc_id, text in rows[:10])
    assert {(row.row, row.text_key) for row in deduped_rows} == {(2, 3)}


def test_find_deep_nodes_groups_identical_paths():
    paths = np.random.default_rng(7).integers(3, size=(200, 5))
    path_indices, offsets = find_deep_nodes(paths)
    groups = {frozenset(np.flatnonzero((paths == path).all(axis=1))) for path in paths}
    assert set(map(frozenset, np.split(path_indices, offsets[1:-1]))) == {
        s for s in groups if len(s) > 1
    }


def test_only_hot_prefixes_are_extended(spark):
    text = " ".join(f"of the word{number}" for number in range(2_000))
    passages = make_documents_df(spark, [(1, text)]).withColumn("text_key", lit(0))
    # The hot prefixes are 'of', 'the' and 'of the'.
    assert np.unpackbits(find_hot_prefixes(passages, 13, 20_000)).sum() == 3


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_remove_repeats_handles_empty_null_or_short_input(spark, rows):
    assert_matches_reference(
        remove_repeats(make_documents_df(spark, rows)).collect(), rows, 13
    )
