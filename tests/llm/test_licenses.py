"""Tests comparing license scanning with brute-force matching of every block and template."""

import random
import re

from pyspark.sql.functions import lit

from termwise.llm.licenses import PHRASES, scan_licenses
from tests.llm.corpora import ascii_lower, make_documents_df, make_edge_case_rows
from tests.support import final_plan


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_base_stats(text):
    words = tokenize(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_matches_phrases_in_edge_case_rows(spark):
    rng = random.Random(17)
    words = ["GNU general", "public", "License", "cc", "BY", "mit", "Apache"]
    words += ["m\u0130t", "cc\u00e9"]
    texts = [
        rng.choice([" ", ".\n", "-"]).join(rng.choices(words, k=30)) for _ in range(60)
    ]
    rows = make_edge_case_rows() + list(enumerate(texts))
    docs_df = make_documents_df(spark, rows).withColumns(
        dict.fromkeys(("row", "words", "score"), lit(1))
    )
    actual = [tuple(row)[:6] for row in scan_licenses(docs_df).collect()]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, *expected_base_stats(text)) for doc_id, text in rows), key=repr
    )


def test_candidate_filters_keep_all_blocks_meeting_threshold(spark):
    rng = random.Random(18)
    vocabulary = [f"w{i}" for i in range(25)]
    weights = range(1, len(vocabulary) + 1)
    templates = {
        f"t{size}": [" ".join(rng.sample(vocabulary, size))] for size in (2, 5, 10, 14)
    }

    def random_block():
        return " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 40)))

    blocks_by_doc = {doc_id: [random_block() for _ in range(4)] for doc_id in range(80)}
    expected = {
        (
            doc_id,
            block_index,
            label,
            len(template_tokens & set(tokenize(text))) / len(template_tokens),
        )
        for doc_id, texts in blocks_by_doc.items()
        for block_index, text in enumerate(texts)
        for label, template_tokens in (
            (label, set(tokenize(template))) for label, [template] in templates.items()
        )
        if 100 * len(template_tokens & set(tokenize(text))) >= 70 * len(template_tokens)
    }
    docs_df = make_documents_df(
        spark, [(doc_id, "\n\n".join(texts)) for doc_id, texts in blocks_by_doc.items()]
    )
    actual = scan_licenses(docs_df, templates, min_percent=70).collect()
    assert {
        (row.doc_id, *notice) for row in actual for notice in row.notices
    } == expected
    assert sum(len(row.notices) for row in actual) == len(expected) > 50


def test_notices_add_labels_without_python_udfs(spark):
    wrapped_notice = (
        "# Permission is hereby granted, free of charge, to every person obtaining\n"
        "# a copy of this software and associated documentation files, to deal\n"
        "# in the Software without restriction."
    )
    texts = [
        wrapped_notice,
        "Licensed under CC BY-NC 4.0.",
        "All rights.\nSeats are reserved.",
        "cc by",
    ]
    texts.append(
        "kommt mit " * 20 + "\nLicensed under the Apache License, Version 2.0."
    )
    result_df = scan_licenses(make_documents_df(spark, list(enumerate(texts))))
    actual = sorted(result_df.collect())
    assert [(row.base_labels, row.labels, round(row.score, 2)) for row in actual] == [
        ("", "mit", 0.96),
        ("cc-by", "cc-by,cc-by-nc", 1),
        ("", "", 0),
        ("cc-by", "cc-by", 0),
        ("apache", "apache", 1),
    ]
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", final_plan(result_df))


def test_handles_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
