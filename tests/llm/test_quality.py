"""Test quality metrics against a reference and the line classifier on held-out documents."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from termwise.llm import jobs
from termwise.llm.quality import (
    LineModel,
    assess_quality,
    fit_line_model,
    compute_marginals,
)
from termwise.operators.shapes import create_local_table
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    random_prose,
    random_words,
    words_of,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(9)
    fragments = ["a ", "b ", "a b a ", "\n", "\r\n", "|", "\u00e9 "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(200)]
    rows = make_edge_case_rows() + list(enumerate(texts))
    docs = make_documents_df(spark, rows).withColumns(
        {"kept": lit("old"), "other": lit(None)}
    )
    assessed = assess_quality(docs).collect()
    assert len(assessed) == len(rows)
    for row in assessed:
        assert tuple(row[name] for name in COUNT_COLUMNS) == expected_counts(row.text)
        assert row.kept is (not row.base_failed and row.content_share >= 0.5)


def test_flags_menus_as_boilerplate_but_not_short_line_between_paragraphs(spark):
    rng = random.Random(10)
    menu = "Home | News | Contact\nLOG IN\n"
    article = (
        f"{menu}\n{random_prose(rng, 2)}\nIndeed\n{random_prose(rng, 2)}\n*** SHARE ***"
    )
    index_page = (
        "\n".join(" | ".join(random_words(rng, 9)) for _ in range(9))
        + f"\n{random_prose(rng, 1)}"
    )
    article_row, index_row = sorted(
        assess_quality(
            make_documents_df(spark, [(1, article), (2, index_page)])
        ).collect()
    )
    assert (article_row.boilerplate_lines, article_row.kept) == ([0, 1, 8], True)
    assert (index_row.boilerplate_lines, index_row.base_failed, index_row.kept) == (
        list(range(9)),
        False,
        False,
    )


def test_marginals_match_brute_force_enumeration():
    scores = np.random.default_rng(11).normal(size=(1, 6))
    penalty = 0.8
    labellings = np.array(list(product((0, 1), repeat=6)))
    transitions = labellings[:, 1:] != labellings[:, :-1]
    weights = np.exp(labellings @ scores[0] - penalty * transitions.sum(axis=1))
    content_probs, transition_probs = compute_marginals(scores, penalty)
    assert content_probs[0] == pytest.approx(np.average(labellings, 0, weights))
    assert transition_probs[0] == pytest.approx(np.average(transitions, 0, weights))


def test_training_labels_override_prior(spark):
    rng = random.Random(12)
    rows = [
        (n, random_prose(rng, 8).upper() if n % 2 else random_prose(rng, 8))
        for n in range(200)
    ]
    labels = create_local_table(
        spark, [(n, n % 2) for n in range(150)], "doc_id long, quality int"
    )
    docs = make_documents_df(spark, rows)
    held_out = (
        assess_quality(docs, fit_line_model(docs, labels))
        .filter("doc_id >= 150")
        .collect()
    )
    assert all(row.kept == bool(row.doc_id % 2) for row in held_out)


def test_held_out_accuracy(spark, medium_dir):
    docs = jobs.read_documents(spark, medium_dir)
    labels = spark.read.parquet(jobs.table_path(medium_dir, "labels"))
    model = fit_line_model(docs, labels.filter("doc_id % 2 = 0"))
    predictions_df = assess_quality(docs, model).filter(
        "doc_id % 2 = 1 AND NOT base_failed"
    )
    confusion_matrix = Counter(
        predictions_df.join(labels, "doc_id").select("quality", "kept").collect()
    )
    assert confusion_matrix[1, True] >= 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] >= max(5, 10 * confusion_matrix[0, True])


@pytest.mark.parametrize(
    "labels", [[], [(None, 1), (1, None), (10, 1), (10, 1), (11, 1)]]
)
def test_falls_back_to_prior_without_both_classes(spark, labels):
    labels_df = create_local_table(spark, labels, "doc_id long, quality int")
    assert (
        fit_line_model(make_documents_df(spark, make_edge_case_rows()), labels_df)
        == LineModel()
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_assess_quality_handles_empty_or_null_input(spark, rows):
    assessed = assess_quality(make_documents_df(spark, rows)).collect()
    assert [row.kept for row in assessed] == [False] * len(rows)
