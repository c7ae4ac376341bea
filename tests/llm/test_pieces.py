"""Test token counting, encoding and decoding against the SentencePiece library."""

import random
import struct
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from termwise.llm import jobs
from termwise.llm.piece_codec import decode, encode, segment_sorted
from termwise.llm.pieces import SPACE_MARKER, TRIE_DEPTH, PieceModel
from termwise.llm.token_counts import count_tokens, terminal_counts
from termwise.operators.shapes import create_local_table
from tests.llm.corpora import make_documents_df, make_edge_case_rows


@pytest.fixture(scope="module")
def ranked():
    return PieceModel(jobs.tokenizer_path(jobs.PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def unigram(tmp_path_factory):
    """Build a unigram model with synthetic pieces and scores from a hand-serialized protobuf."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_entry(piece, score, piece_type=1):
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    rng = random.Random(21)
    subwords = {
        rng.choice(["", SPACE_MARKER]) + "".join(rng.choices("abc", k=n))
        for n in (2, 3, 4) * 20
    }
    pieces = [
        encode_entry(piece, -rng.uniform(2, 9))
        for piece in [SPACE_MARKER, *"abc", *sorted(subwords)]
    ]
    path = tmp_path_factory.mktemp("unigram") / "made_up.model"
    path.write_bytes(
        encode_entry("<unk>", 0, piece_type=2)
        + b"".join(pieces)
        + encode_field(3, encode_field(1, b"identity"))
    )
    return PieceModel(str(path))


def assert_matches_sentencepiece(model, texts):
    distinct_words, codes, offsets = model.marked_words(pa.array(texts, pa.string()))
    ids_by_word = segment_sorted(model, distinct_words).to_pylist()
    assert terminal_counts(model, distinct_words[::-1])[::-1] == list(
        map(len, ids_by_word)
    )
    for text, start, end in zip(texts, offsets, offsets[1:]):
        ids = [token_id for code in codes[start:end] for token_id in ids_by_word[code]]
        assert ids == model.processor.encode(text)


@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.text() | st.text("  theringa\n=.\u00e9" + SPACE_MARKER, max_size=60),
        max_size=4,
    )
)
def test_bpe_model_matches_sentencepiece(ranked, texts):
    assert_matches_sentencepiece(ranked, texts)


def test_unigram_model_matches_sentencepiece(unigram):
    rng = random.Random(22)
    fragments = ["ab", "bc", "ca", "c", " ", " ", "x", "\u00e9"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(300)]
    assert not unigram.is_ranked
    assert_matches_sentencepiece(unigram, texts)


@pytest.mark.parametrize("solve", [segment_sorted, terminal_counts])
def test_shared_prefix_is_processed_once(ranked, monkeypatch, solve):
    suffixes, extend = [], ranked.extend
    monkeypatch.setattr(
        ranked,
        "extend",
        lambda path, suffix: suffixes.append(suffix) or extend(path, suffix),
    )
    solve(ranked, ["tea", "team", "teams", "ten"])
    assert "".join(suffixes) == "teamsn"


def test_word_lengths_near_trie_depth_limit(ranked):
    stem = "".join(
        random.Random(23).choices(["ther", "ing", "a", "\u00e9", "\U0001f393"], k=200)
    )
    lengths = [*range(TRIE_DEPTH - 3, TRIE_DEPTH + 20), len(stem)]
    assert_matches_sentencepiece(
        ranked, [word[:n] for word in (stem, "=" * 500) for n in lengths]
    )


@pytest.mark.parametrize("solve", [segment_sorted, terminal_counts])
def test_text_without_spaces_uses_bounded_memory(ranked, solve):
    word = "\u4e2d\u6587" * 25_000
    tracemalloc.start()
    try:
        solve(ranked, [word])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 40 * len(word)


def test_counts_encodes_and_decodes_edge_case_rows(spark, ranked):
    rows = [
        *make_edge_case_rows(),
        (50, f"a{SPACE_MARKER}b"),
        (51, "ab" * 20_000 + " " * 100),
    ]
    docs = make_documents_df(spark, rows).withColumns(
        {"ids": lit("old"), "n_tokens": lit("old")}
    )
    encoded_df = encode(count_tokens(docs, ranked), ranked, verify=True).withColumn(
        "was", col("text")
    )
    decoded_rows = decode(encoded_df, ranked).collect()
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        assert row.ids == (
            None if row.was is None else ranked.processor.encode(row.was)
        )
        assert row.n_tokens == len(row.ids or [])
        assert row.text == (row.was and row.was.replace(SPACE_MARKER, " "))
        assert row.round_trip is (row.text == row.was)


def test_decode_handles_special_and_invalid_ids(spark, ranked):
    word_ids = ranked.processor.encode("word")
    unk_text = ranked.processor.decode([0])
    lead_byte_id = ranked.processor.piece_to_id("<0xC3>")
    rows = [([1, *word_ids, 2],), ([*word_ids, None, -1, 10**9, lead_byte_id],)]
    ids_df = create_local_table(spark, rows, "ids array<int>")
    texts = [row.text for row in decode(ids_df, ranked).collect()]
    assert texts == ["word", f"word{unk_text * 3}\ufffd"]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_encode_handles_empty_or_null_input(spark, ranked, rows):
    encoded_df = encode(
        count_tokens(make_documents_df(spark, rows), ranked), ranked, verify=True
    )
    assert [(row.n_tokens, row.ids) for row in encoded_df.collect()] == [
        (0, None)
    ] * len(rows)


def test_jobs_match_sentencepiece(spark, small_dir, ranked):
    docs = jobs.read_documents(spark, small_dir).collect()
    expected = {row.doc_id: ranked.processor.encode(row.text) for row in docs}
    encoded_rows = jobs.encode_documents(spark, small_dir).collect()
    assert {row.doc_id: row.ids for row in encoded_rows if row.round_trip} == expected
    token_counts = (
        jobs.count_document_tokens(spark, small_dir)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert dict(token_counts) == {doc_id: len(ids) for doc_id, ids in expected.items()}
