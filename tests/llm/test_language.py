"""Tests for language identification on synthetic languages and accuracy on held-out documents."""

import random
import string
import zlib

import pytest
from pyspark.sql.functions import lit

from termwise.llm import jobs
from termwise.llm.language import fit_language_model, identify_languages
from termwise.operators.shapes import create_local_table
from tests.llm.corpora import make_documents_df, make_edge_case_rows, random_prose

ALPHABETS = {
    "aa": "abcdefgh\u00e9",
    "bb": "efghklmno",
    "cyr": "\u0430\u0431\u0432\u0433\u0434",
}


def make_labelled_df(spark, rows):
    return create_local_table(spark, rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(19)
    rows = [
        (n, random_prose(rng, 9, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(20)
    ]
    rows += [(None, None, "aa"), (1, "123", "digits"), (2, "\u03b1\u03b2", None)]
    return fit_language_model(make_labelled_df(spark, rows))


def test_detects_spans_in_mixed_language_text(spark, model):
    rng = random.Random(20)
    line_counts = {"aa": 1, "cyr": 1, "bb": 6}
    segments = [
        (lang, random_prose(rng, n, ALPHABETS[lang])) for lang, n in line_counts.items()
    ]
    text = " \U0001f393 ".join(segment for _, segment in segments)
    noisy_text = f"{random_prose(rng, 1, ALPHABETS['bb'])} ea {random_prose(rng, 1, ALPHABETS['bb'])}"
    docs_df = make_documents_df(spark, [(1, text), (2, noisy_text)])
    mixed, monolingual = sorted(identify_languages(docs_df, model).collect())
    spans = [(span.lang, text[span.start : span.end]) for span in mixed.spans]
    assert spans == [(lang, segment.rstrip(".")) for lang, segment in segments]
    expected_score = sum(map(str.isalpha, segments[2][1])) / sum(map(str.isalpha, text))
    assert (mixed.lang_pred, mixed.score) == ("bb", pytest.approx(expected_score))
    assert [span.lang for span in monolingual.spans] == ["bb"]


def test_gibberish_in_known_script_does_not_contribute_to_score(spark, model):
    rng = random.Random(21)
    # The gibberish is synthetic test data.
    clean = random_prose(rng, 3, ALPHABETS["bb"])
    gibberish = random_prose(rng, 4, string.ascii_lowercase)
    docs_df = make_documents_df(
        spark, enumerate([clean, gibberish, f"{clean} {gibberish}"])
    )
    known, unknown, mixed = sorted(identify_languages(docs_df, model).collect())
    assert (known.score, unknown.score) == (1, 0)
    assert unknown.lang_pred in model.languages
    assert [span.lang for span in mixed.spans] == ["bb", "und"]
    expected_score = known.n_letters / mixed.n_letters
    assert (mixed.lang_pred, mixed.score) == (
        "bb",
        pytest.approx(expected_score, abs=0.02),
    )


def test_handles_edge_case_rows(spark, model):
    assert model.languages == ["aa", "bb", "cyr"]
    rows = [*make_edge_case_rows(), (50, "\u044e\u044f"), (51, "\u03b1\u03b2")]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"score": lit("old"), "lang": lit("cyr")}
    )
    predictions = identify_languages(docs_df, model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert row.n_letters == sum(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (model.languages if row.n_letters else ["und"])
        assert 0 <= row.score <= 1
    predictions_by_id = {row.doc_id: (row.lang_pred, row.score) for row in predictions}
    assert (predictions_by_id[50], predictions_by_id[51]) == (("cyr", 1), ("aa", 0))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, model, rows):
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    assert [row.lang_pred for row in predictions] == ["und"] * len(rows)


def test_predicts_undetermined_when_training_set_is_empty(spark):
    empty_model = fit_language_model(make_labelled_df(spark, []))
    [row] = identify_languages(
        make_documents_df(spark, [(1, "words")]), empty_model
    ).collect()
    assert (row.lang_pred, row.score, row.n_letters, row.spans) == ("und", 0, 5, [])


def test_learns_rarest_of_many_languages(spark):
    greek = "\u03b1\u03b2\u03b3 \u03b4\u03b5"
    rows = [(n, "some words", f"common {n // 2}") for n in range(410)] + [
        (410, greek, "rare")
    ]
    fitted_model = fit_language_model(make_labelled_df(spark, rows))
    [row] = identify_languages(
        make_documents_df(spark, [(1, greek)]), fitted_model
    ).collect()
    assert (len(fitted_model.languages), row.lang_pred, row.score) == (206, "rare", 1)


def test_held_out_accuracy(spark, medium_dir):
    true_labels = dict(
        jobs.read_documents(spark, medium_dir).select("doc_id", "lang").collect()
    )
    predictions = jobs.predict_languages(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0
