"""Test packing against a naive best-fit reference and chunks against the tokenizer's IDs."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from termwise.llm import jobs
from termwise.llm.byte_pairs import Vocabulary
from termwise.llm.packing import (
    OpenWindows,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from termwise.workspace import materialize
from tests.llm.corpora import make_documents_df, make_edge_case_rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(jobs.tokenizer_path(jobs.BYTE_PAIR_FILE))


def make_single_text_encoder(encoder):
    return lambda text: np.frombuffer(
        encoder(pa.array(["ab\u00e9", text]))[1].as_py(), "<u4"
    )


@pytest.fixture(scope="module")
def encode(vocabulary):
    return make_single_text_encoder(vocabulary.encoder())


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(text=st.text() | st.text(" \n\t'slre1.\u00a0\u00e9"))
def test_fast_encoder_matches_tokenizer(encode, ids_of, text):
    assert encode(text).tolist() == ids_of(text)


def test_long_texts_are_split_on_token_boundaries(encode, ids_of):
    for text in [
        "a  b \n c's " * 5_000,
        "x" * 140_000 + " y",
        " " * 40_000 + "z <|endoftext|>",
    ]:
        assert encode(text).tolist() == ids_of(text)


def test_unsupported_definitions_fall_back_to_tokenizer():
    path = jobs.tokenizer_path("word_bpe_49k.json")
    expected = (
        Tokenizer.from_file(path).encode("Two  Words", add_special_tokens=False).ids
    )
    assert (
        make_single_text_encoder(Vocabulary(path).encoder())("Two  Words").tolist()
        == expected
    )


@pytest.mark.parametrize("capacity", [1, 37, 64])
def test_segment_tree_finds_best_fit_window(capacity):
    rng, windows, remaining = random.Random(16), OpenWindows(capacity), []
    for length in (rng.randint(1, capacity) for _ in range(500)):
        best_fit = min(
            (space for space in remaining if space >= length), default=capacity
        )
        window, offset = windows.place(length)
        remaining += [capacity] * (window == len(remaining))
        assert remaining[window] == best_fit == capacity - offset
        remaining[window] -= length


def test_edge_case_rows_round_trip_through_packing(spark, vocabulary, ids_of):
    rows = make_edge_case_rows()
    docs = make_documents_df(spark, rows).withColumn("length", lit("old"))
    pieces = tokenize_and_split(docs, vocabulary, end_id=1, window=100).withColumn(
        "offset", lit("old")
    )
    packed = materialize(pack_pieces(pieces, shards=3, window=100))
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, 7, 100).collect()
    }

    actual = []
    for piece in packed.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].token_ids, "<u4")
        actual.append(
            (piece.doc_id, piece.start, ids[piece.offset :][: piece.length].tolist())
        )
    tokenized = [(doc_id, [*ids_of(text), 1]) for doc_id, text in rows]
    expected = [
        (doc_id, i, ids[i : i + 100])
        for doc_id, ids in tokenized
        for i in range(0, len(ids), 100)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else 100 - row.n_tokens
        assert (
            np.frombuffer(row.token_ids, "<u4")[row.n_tokens :].tolist()
            == [7] * padding
        )


def test_packing_handles_empty_input(spark, vocabulary):
    assert (
        pack_pieces(
            tokenize_and_split(make_documents_df(spark, []), vocabulary, 1), 1
        ).collect()
        == []
    )


def test_packing_plan_fills_sequences_without_gaps(spark, small_dir, ids_of):
    ids = {
        r.doc_id: [*ids_of(r.text), 1]
        for r in jobs.read_documents(spark, small_dir).collect()
    }
    sequence_lengths = defaultdict(int)
    for piece in sorted(
        jobs.build_packing_plan(spark, small_dir).collect(), key=lambda row: row.offset
    ):
        piece_ids = np.array(ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_ids),
            len(ids[piece.doc_id]),
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 2048
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, ids.values()))
        > 0.98 * 2048 * len(sequence_lengths)
    )
