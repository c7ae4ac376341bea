"""SentencePiece vocabulary loading and the forward step of Viterbi segmentation."""

from collections import deque
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from termwise.llm.arrays import lengths_to_offsets
from termwise.llm.batches import split_batches
from termwise.llm.words import split_at, to_byte_buffer

SPACE_MARKER = "\u2581"

# Fields of a Viterbi state tuple, which describes the best segmentation of a prefix: forward score,
# token count, last piece, that piece's lattice edge, and the longest suffix that is also a prefix
# of a vocabulary piece.
SCORE, COUNT, PIECE, EDGE, TAIL = range(5)
NOTHING = (0.0, 0, "", None, "")
# Leading fields of a lattice edge tuple: length in characters and token IDs.
LENGTH, IDS = range(2)

# Maximum trie depth. Words rarely share longer prefixes, so the remainder is segmented per word.
TRIE_DEPTH = 64

_UNKNOWN_PENALTY = 10.0


class PieceModel:
    """A SentencePiece model, loaded on the driver and serialized to executors with each task.

    Unigram models score pieces by log probability and allow any transition between pieces. BPE
    models score pieces by merge rank and allow a transition only if applying the merges yields
    the same two pieces. In both cases the best path matches SentencePiece's own segmentation.
    User-defined symbols are treated as ordinary pieces.
    """

    def __init__(self, path: str):
        self.processor = processor = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self.ids = {
            processor.id_to_piece(token_id): token_id
            for token_id in range(len(processor))
            if not any(is_special(token_id) for is_special in special_checks)
        }
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.ids):
            raise ValueError(f"{path} has pieces that span words")
        self.scores = {
            piece: processor.get_score(token_id) for piece, token_id in self.ids.items()
        }
        self.is_ranked = all(score.is_integer() for score in self.scores.values())
        self._beginnings = {
            piece[:end] for piece in self.ids for end in range(len(piece) + 1)
        }
        self._longest_piece = max(map(len, self.ids))
        self._unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        self._has_bytes = processor.is_byte(processor.piece_to_id("<0x00>"))
        self._never_joined = np.zeros((256, 256), bool)
        known_ascii = [
            code for code in range(128) if self._has_bytes or chr(code) in self.ids
        ]
        self._never_joined[np.ix_(known_ascii, known_ascii)] = True
        for pair in {pair for piece in self.ids for pair in pairwise(piece.encode())}:
            self._never_joined[pair] = False
        self._moves: dict[str, tuple] = {}
        self._edges: dict[str, tuple] = {}

    def marked_words(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Normalize texts and pre-tokenize them into words at boundaries that no piece spans.

        Each word includes its leading space markers. Punctuation becomes a separate word unless a
        piece joins it to the adjacent word. Returns the sorted distinct words, each word's index
        into that list, and the word offsets of each text.
        """
        parts = [
            self._split(batch["text"])
            for batch in split_batches([pa.record_batch({"text": texts})])
        ]
        words = pa.chunked_array([words for words, _ in parts], pa.large_binary())
        words = pc.dictionary_encode(words.combine_chunks())
        order = pc.sort_indices(words.dictionary).to_numpy()
        distinct_words = (
            words.dictionary.take(order)
            .cast(pa.large_string())
            .to_numpy(False)
            .tolist()
        )
        word_indices = pa.array(np.argsort(order)).take(words.indices).to_numpy()
        return (
            distinct_words,
            word_indices,
            lengths_to_offsets([n for _, offsets in parts for n in np.diff(offsets)]),
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        normalized = [
            self.processor.normalize(text) if text else "" for text in texts.to_pylist()
        ]
        data, byte_offsets = to_byte_buffer(pa.array(normalized, pa.large_string()))
        marker = SPACE_MARKER.encode()
        marker_starts = np.flatnonzero(data == marker[0])
        marker_starts = marker_starts[
            (data[marker_starts + 1] == marker[1])
            & (data[marker_starts + 2] == marker[2])
        ]
        word_starts = marker_starts[
            np.diff(marker_starts, prepend=-2 * len(marker)) > len(marker)
        ]
        split_points = np.flatnonzero(
            self._never_joined.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        )
        return split_at(data, byte_offsets, np.append(word_starts, split_points + 1))

    def extend(self, path: Sequence[tuple], character: str) -> tuple:
        """Return the best Viterbi state after ``character``, given the prior states in ``path``."""
        context = path[-1][TAIL] + character
        tail, edges = self._moves.get(context) or self._move(context)
        best_state = None
        for edge in edges:
            length, ids, piece, score, transition_cache = edge
            prev_state = path[-length]
            prev_piece = prev_state[PIECE]
            if transition_cache is not None:
                if prev_piece not in transition_cache:
                    transition_cache[prev_piece] = self._stay_apart(prev_piece, piece)
                if transition_cache[prev_piece]:
                    # BPE allows at most one valid edge, so return early.
                    return (
                        prev_state[SCORE] + score,
                        prev_state[COUNT] + 1,
                        piece,
                        edge,
                        tail,
                    )
            elif best_state is None or prev_state[SCORE] + score > best_state[SCORE]:
                if not (
                    piece or prev_piece or self._has_bytes or prev_state is NOTHING
                ):
                    ids, edge = (), (length, ())
                best_state = (
                    prev_state[SCORE] + score,
                    prev_state[COUNT] + len(ids),
                    piece,
                    edge,
                    tail,
                )
        return best_state

    def run_on(self, path: Sequence[tuple], characters: str) -> Iterator[tuple]:
        """Yield the state after each character, limiting history to the maximum piece length."""
        recent_states = deque(path, self._longest_piece)
        for character in characters:
            recent_states.append(self.extend(recent_states, character))
            yield recent_states[-1]

    def _move(self, context: str) -> tuple:
        """Compute and cache the next ``TAIL`` and the incoming lattice edges, longest first."""
        suffixes = [context[start:] for start in range(len(context) + 1)]
        edges = [self._edge(suffix) for suffix in suffixes if suffix in self.ids]
        if context[-1] not in self.ids:
            # Use byte fallback if available; otherwise consecutive unknown characters share one ID.
            ids = [
                self.processor.piece_to_id(f"<0x{byte:02X}>")
                for byte in context[-1].encode()
            ]
            ids = ids if self._has_bytes else [self.processor.unk_id()]
            edges.append((1, ids, "", self._unknown_score, None))
        tail = next(suffix for suffix in suffixes if suffix in self._beginnings)
        return self._moves.setdefault(context, (tail, edges))

    def _edge(self, piece: str) -> tuple:
        transition_cache = {} if self.is_ranked else None
        edge = (
            len(piece),
            (self.ids[piece],),
            piece,
            self.scores[piece],
            transition_cache,
        )
        return self._edges.setdefault(piece, edge)

    def _stay_apart(self, prev_piece: str, piece: str) -> bool:
        symbols = list(prev_piece + piece)
        scores = self.scores
        while merges := [
            (-scores[pair], index)
            for index, (left, right) in enumerate(pairwise(symbols))
            if (pair := left + right) in scores
        ]:
            _, index = min(merges)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([prev_piece, piece] if prev_piece else [piece])
