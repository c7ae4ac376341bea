"""Test the corpus pipeline on synthetic documents that each target one stage."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from termwise.llm import jobs
from termwise.operators.shapes import create_local_table
from tests.llm.corpora import replace_random_words, random_prose, random_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "kept",
    "n_words",
    "row_key",
    "repeats",
    "offset",
    "a.b",
)


def run_on(spark, data_dir, rows):
    docs = create_local_table(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("own"))
    )
    docs.coalesce(2).write.parquet(jobs.table_path(str(data_dir), "documents"))
    corpus_pipeline.run(spark, str(data_dir), str(data_dir))
    stages = [
        spark.read.parquet(str(data_dir / name)) for name, _ in corpus_pipeline.STAGES
    ]
    assert all(stage.dtypes == docs.dtypes for stage in stages[:-1])
    return [stage.collect() for stage in stages]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(23)
    original = random_prose(rng, 20)
    passage = random_prose(rng, 4)
    return {
        1: original,
        2: f"{random_prose(rng, 9)}\n{passage}",
        3: random_prose(rng, 1_000),
        None: random_prose(rng, 3),
        10: None,
        11: "12 345 " * 20,
        20: "Too short.",
        21: " | ".join(random_words(rng, 80)),
        30: " ".join(replace_random_words(rng, original.split(" "), 2)),
        40: f"{passage}\n{random_prose(rng, 9)}",
        41: passage,
    }


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory, texts):
    rows = [
        (n, text, None if n == 2 else "xx", None, len(text or ""))
        for n, text in texts.items()
    ]
    return run_on(spark, tmp_path_factory.mktemp("corpus"), [*rows, rows[0]])


def test_each_stage_removes_expected_documents(stages):
    ids = [sorted(row.doc_id or 0 for row in stage) for stage in stages]
    assert ids[:4] == [
        [0, 1, 1, 2, 3, 20, 21, 30, 40, 41],
        [0, 1, 1, 2, 3, 30, 40, 41],
        [0, 1, 2, 3, 40, 41],
        [0, 1, 2, 3, 40],
    ]
    assert set(ids[4]) == set(ids[3]) and ids[4].count(3) > 1


def test_removes_only_repeated_passage(stages, texts):
    expected = texts | {40: texts[40].removeprefix(f"{texts[41]}\n")}
    for row in stages[3]:
        assert (row.text, row.n_chars) == (expected[row.doc_id], len(row.text))
        assert {row[name] for name in CONFLICTING_COLUMNS} == {"own"}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert run_on(spark, tmp_path, []) == [[]] * 5
