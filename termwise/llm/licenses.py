"""Licence detection using an exact set containment join of text blocks and notice templates.

A block matches a template if it contains a given fraction of the template's distinct words. Words
on both sides are sorted by corpus frequency, rarest first. Only the first few words are used as
join keys (prefix filter), short blocks are skipped (length filter), and pairs whose first shared
word occurs too late are pruned before verification (positional filter). Everything runs in the JVM.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from termwise.llm.batches import ascii_lower, doc_id, text
from termwise.workspace import materialize

MIN_CONTAINMENT_PERCENT = 90

# Phrases that identify a licence when their words appear consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Standard licence notice texts, keyed by label.
TEMPLATES = {
    "agpl": ["under the terms of the GNU Affero General Public License"],
    "all-rights-reserved": ["All rights reserved"],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "You may obtain a copy of the License at apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD Clause",
    ],
    "cc-by": [
        "Licensed under CC BY",
        "licensed under a Creative Commons Attribution License",
    ],
    "cc-by-nc": [
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "Creative Commons Attribution-NonCommercial",
    ],
    "cc-by-nd": [
        "CC BY-ND 4.0",
        "CC BY-ND 3.0",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "cc-by-sa": [
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike",
    ],
    "cc0": [
        "CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights",
    ],
    "gpl": [
        "licensed under the GNU General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted"
    ],
    "lgpl": ["under the terms of the GNU Lesser General Public License"],
    "mit": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Split blocks after a line that ends a sentence or is too long to have been wrapped, and before
# a blank line. This keeps a line-wrapped notice in a single block.
_BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|(?<=[^\n]{120}\n)|[ \t\r]*\n)"


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_percent: int = MIN_CONTAINMENT_PERCENT,
) -> DataFrame:
    """Find licence phrases and notices in each row's ``text``, ignoring ASCII case.

    - ``n_words``: the word count. A word is a run of digits, ASCII letters or non-ASCII characters.
    - ``n_base``, ``first_word``, ``last_word``: the number of ``PHRASES`` matches, and the
      zero-based word positions of the first and last match (null if there are none).
    - ``notices``: each block and template pair where the block contains at least ``min_percent``
      of the template's words.
    - ``base_labels``: the sorted, comma-separated labels of the matched phrases. ``labels`` also
      includes the labels of the matched notices.
    - ``score``: the highest containment among the notices, or 0 if there are none.

    Null or empty texts have no words or labels. Texts are never truncated, and all tied templates
    are reported. Duplicate rows and rows with a null id each get their own result. Other columns
    are ignored, and empty input produces empty output.
    """
    word_sets = [
        (label, set(re.findall(_WORD_PATTERN, variant.encode().lower().decode())))
        for label, variants in templates.items()
        for variant in variants
    ]
    if not word_sets or not all(words for _, words in word_sets):
        raise ValueError("At least one template is needed, and each must have a word")
    vocabulary = sorted(set().union(*(words for _, words in word_sets)))
    min_overlap = min(
        _required_overlap(len(words), min_percent) for _, words in word_sets
    )

    scanned = materialize(_scan_texts(docs, vocabulary, min_overlap))
    blocks = scanned.select("row", inline("blocks"))
    counts = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    words_by_frequency = sorted(vocabulary, key=lambda word: -counts.get(word, 0))
    prefixes = _build_template_prefixes(
        docs.sparkSession, word_sets, words_by_frequency, min_percent
    )
    notices = (
        _containment_join(blocks, prefixes, words_by_frequency, min_overlap)
        .groupBy("row")
        .agg(
            sort_array(collect_list(struct("block", "label", "containment"))).alias(
                "found"
            )
        )
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    notice_matches = coalesce("found", array())
    return scanned.join(notices, "row", "left").select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.word").cast("long").alias("first_word"),
        array_max("places.word").cast("long").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(concat("places.label", notice_matches["label"])).alias("labels"),
        coalesce(array_max(notice_matches["containment"]), lit(0.0)).alias("score"),
        notice_matches.alias("notices"),
    )


def _required_overlap(n_words: int, min_percent: int) -> int:
    return max(1, -(-n_words * min_percent // 100))


def _scan_texts(docs: DataFrame, vocabulary: list[str], min_overlap: int) -> DataFrame:
    """Extract phrase matches and per-block vocabulary words in a single pass over the texts."""
    lowered = ascii_lower(coalesce(text(), lit("")))
    blocks = transform(
        split(lowered, _BLOCK_END_PATTERN),
        lambda block: regexp_extract_all(block, lit(_WORD_PATTERN), 0),
    )

    def filter_to_vocabulary(block: Column, index: Column) -> Column:
        vocabulary_words = array_distinct(
            F.filter(block, lambda word: word.isin(vocabulary))
        )
        return struct(index.alias("block"), vocabulary_words.alias("words"))

    return (
        docs.select(doc_id(), blocks.alias("blocks"))
        .withColumn("words", flatten("blocks"))
        .select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            size("words").cast("long").alias("n_words"),
            concat(*map(_places, PHRASES, PHRASES.values())).alias("places"),
            F.filter(
                transform("blocks", filter_to_vocabulary),
                lambda block: size(block["words"]) >= min_overlap,
            ).alias("blocks"),
        )
    )


def _places(phrase: str, label: str) -> Column:
    words = col("words")
    phrase_words = phrase.split()

    def match_at(word: Column, index: Column) -> Column:
        is_match = (word == phrase_words[0]) & (
            F.slice(words, index + 1, len(phrase_words)) == lit(phrase_words)
        )
        return when(is_match, struct(index.alias("word"), lit(label).alias("label")))

    matches = array_compact(transform(words, match_at))
    return when(array_contains(words, phrase_words[0]), matches).otherwise(array())


def _build_template_prefixes(
    spark: SparkSession,
    word_sets: list[tuple[str, set[str]]],
    words_by_frequency: list[str],
    min_percent: int,
) -> DataFrame:
    """Return one row per template prefix token. Any matching block contains at least one."""
    word_ranks = {word: rank for rank, word in enumerate(words_by_frequency, 1)}
    templates = [
        struct(
            lit(label).alias("label"),
            lit(sorted(map(word_ranks.get, words), reverse=True)).alias("wanted"),
            lit(_required_overlap(len(words), min_percent)).alias("overlap"),
        )
        for label, words in word_sets
    ]
    prefix = F.slice("wanted", 1, size("wanted") - col("overlap") + 1)
    return spark.tvf.inline(array(*templates)).select(
        "*", posexplode(prefix).alias("wanted_place", "token")
    )


def _containment_join(
    blocks: DataFrame,
    prefixes: DataFrame,
    words_by_frequency: list[str],
    min_overlap: int,
) -> DataFrame:
    word_order = lit(words_by_frequency)
    ranks = transform(
        "words", lambda word: array_position(word_order, word).cast("int")
    )
    prefix = F.slice("tokens", 1, size("tokens") - min_overlap + 1)
    probes = blocks.select(
        "row", "block", sort_array(ranks, asc=False).alias("tokens")
    ).select("*", posexplode(prefix).alias("place", "token"))

    length_filter = size("tokens") >= col("overlap")
    positional_filter = size("tokens") - col("place") >= col("overlap")
    # Verify each pair only at its first shared word to avoid a deduplication shuffle.
    has_earlier_match = arrays_overlap(
        F.slice("tokens", 1, "place"), F.slice("wanted", 1, "wanted_place")
    )
    n_shared = size(array_intersect("tokens", "wanted"))
    return (
        probes.join(broadcast(prefixes), "token")
        .filter(
            length_filter
            & positional_filter
            & ~has_earlier_match
            & (n_shared >= col("overlap"))
        )
        .select(
            "row", "block", "label", (n_shared / size("wanted")).alias("containment")
        )
    )
