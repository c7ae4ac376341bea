"""SentencePiece encoding (Viterbi with shared-prefix reuse) and decoding."""

from array import array
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from termwise.llm.arrays import lengths_to_offsets
from termwise.llm.batches import Columns, add_computed_columns, text
from termwise.llm.pieces import (
    EDGE,
    IDS,
    LENGTH,
    SPACE_MARKER,
    NOTHING,
    TRIE_DEPTH,
    PieceModel,
)
from termwise.llm.words import concat_segments

_SHARED_BYTES = 12 << 20


def encode(docs_df: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column without a shuffle.

    If ``verify`` is set, also add ``round_trip``, which is true when decoding reproduces the text.
    It is false if normalization changes the text or the text contains a literal ``SPACE_MARKER``,
    which decodes to a space.

    Null text produces null and empty text produces an empty array. Texts are never truncated, and
    duplicate rows are encoded identically. Score ties are broken in favor of the longer final
    piece. Other columns are preserved, including nulls, unless an output column has the same name.
    """
    schema = "ids array<int>" + (", round_trip boolean" if verify else "")
    decoder = _Decoder(model) if verify else None
    return add_computed_columns(
        docs_df,
        partial(_encode_batch, model, decoder),
        schema,
        text(),
        size=_SHARED_BYTES,
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing it if it exists.

    A null array produces null text. Control IDs are skipped, null or out-of-vocabulary IDs map to
    the unknown token, and invalid UTF-8 bytes become replacement characters.
    """
    decoder = _Decoder(model)
    ids = col("ids").cast("array<long>")
    return add_computed_columns(
        df, lambda lists: {"text": decoder(lists)}, "text string", ids
    )


def segment_sorted(model: PieceModel, words: Iterable[str]) -> pa.ListArray:
    """Return the token IDs of each word, reusing Viterbi states across shared prefixes.

    Iterating over sorted words is a depth-first traversal of their trie. The stack holds the
    forward scores from the root to the current node. For each word it is popped back to the prefix
    shared with the previous word, so only the remaining characters need a Viterbi step.
    """
    stack = [NOTHING]
    backpointers = []
    cached_prefix = ""
    ids, offsets = array("i"), array("i", [0])
    for word in words:
        shared_length = 0
        for prev_char, curr_char in zip(cached_prefix, word):
            if prev_char != curr_char:
                break
            shared_length += 1
        del stack[shared_length + 1 :], backpointers[shared_length:]
        cached_prefix = word[:TRIE_DEPTH]
        for character in cached_prefix[shared_length:]:
            stack.append(state := model.extend(stack, character))
            backpointers.append(state[EDGE])
        if len(word) > TRIE_DEPTH:
            backpointers += (
                state[EDGE] for state in model.run_on(stack, word[TRIE_DEPTH:])
            )

        end, reversed_ids = len(word), []
        while end:
            edge = backpointers[end - 1]
            reversed_ids += edge[IDS][::-1]
            end -= edge[LENGTH]
        ids.extend(reversed(reversed_ids))
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))


class _Decoder:
    def __init__(self, model: PieceModel):
        processor = model.processor

        def id_to_bytes(token_id: int) -> bytes:
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                return bytes([int(piece[1:-1], 16)])
            if piece in model.ids:
                return piece.replace(SPACE_MARKER, " ").encode()
            return processor.decode([token_id]).encode()

        self._surfaces = pa.array(
            map(id_to_bytes, range(len(processor))), pa.large_binary()
        )
        self._unknown = processor.unk_id()
        self._added_prefix = (
            b" " if processor.normalize("a").startswith(SPACE_MARKER) else b""
        )

    def __call__(self, lists: pa.ListArray) -> pa.Array:
        ids = lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        offsets = lengths_to_offsets(
            pc.list_value_length(lists).fill_null(0).to_numpy()
        )
        texts = [
            text_bytes.removeprefix(self._added_prefix).decode(errors="replace")
            for text_bytes in concat_segments(
                self._surfaces.take(ids), offsets
            ).to_pylist()
        ]
        return pc.if_else(lists.is_null(), None, pa.array(texts, pa.string()))


def _encode_batch(
    model: PieceModel, decoder: _Decoder | None, texts: pa.Array
) -> Columns:
    distinct_words, word_indices, offsets = model.marked_words(texts)
    ids_by_word = segment_sorted(model, distinct_words).take(word_indices)
    text_offsets = ids_by_word.offsets.take(offsets)
    ids = pa.ListArray.from_arrays(
        text_offsets, ids_by_word.values, mask=texts.is_null()
    )
    if decoder is None:
        return {"ids": ids}
    return {"ids": ids, "round_trip": pc.equal(decoder(ids), texts).fill_null(True)}
