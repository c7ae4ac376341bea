"""Token counting by dynamic programming over a pre-token trie, without generating token ids."""

from collections import deque
from collections.abc import Iterable
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termwise.llm.arrays import segment_sums
from termwise.llm.batches import Columns, add_computed_columns, text
from termwise.llm.pieces import COUNT, NOTHING, TRIE_DEPTH, PieceModel

_SHARED_BYTES = 16 << 20


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``n_pretokens`` and ``n_tokens`` columns computed from ``text``, without a shuffle.

    A pre-token is a word with its leading spaces, or punctuation that no piece joins to a word.
    Null and empty texts have 0 tokens, long texts are not truncated, and duplicate rows get the
    same counts. Ties between segmentations go to the one with the longer last piece. Other columns
    pass through, including nulls, unless they share a name with an output column.
    """
    schema = "n_pretokens long, n_tokens long"
    return add_computed_columns(
        docs, partial(_count_batch_tokens, model), schema, text(), size=_SHARED_BYTES
    )


def terminal_counts(model: PieceModel, pretokens: Iterable[str]) -> list[int]:
    """Insert pre-tokens into a trie and return the token count at each one's terminal node.

    A node's forward score and count are computed on creation, so each prefix is evaluated once
    regardless of how many pre-tokens share it.
    """
    root: dict[str, tuple] = {}
    counts = []
    for pretoken in pretokens:
        children, path = root, [NOTHING]
        for character in pretoken[:TRIE_DEPTH]:
            if character not in children:
                children[character] = model.extend(path, character), {}
            state, children = children[character]
            path.append(state)
        if len(pretoken) > TRIE_DEPTH:
            path += deque(model.run_on(path, pretoken[TRIE_DEPTH:]), maxlen=1)
        counts.append(path[-1][COUNT])
    return counts


def _count_batch_tokens(model: PieceModel, texts: pa.Array) -> Columns:
    unique_pretokens, codes, offsets = model.marked_words(texts)
    # Subtries below the first letter are independent, so only one is kept in memory at a time.
    branches = groupby(unique_pretokens, lambda pretoken: pretoken[:2])
    counts = [
        count for _, branch in branches for count in terminal_counts(model, branch)
    ]
    return {
        "n_pretokens": np.diff(offsets),
        "n_tokens": segment_sums(np.array(counts, np.int64)[codes], offsets),
    }
