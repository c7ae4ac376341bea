"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from termwise.llm.arrays import extend_hash, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a byte buffer as an Arrow binary array. Zero-copy inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_segments(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each segment of ``parts`` into a single byte string."""
    data, bounds = to_byte_buffer(parts)
    return from_byte_buffer(data, bounds[offsets])


def split_at(
    data: np.ndarray, bounds: np.ndarray, positions: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before the given byte positions. Return the parts and their per-text offsets."""
    is_split = np.zeros(len(data) + 1, bool)
    is_split[positions] = is_split[bounds] = True
    split_points = np.flatnonzero(is_split)
    return from_byte_buffer(data, split_points), np.searchsorted(split_points, bounds)


def is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``byte_set``."""
    table = bytes(byte in byte_set for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


class Words:
    """The separator-delimited words of a batch of texts, backed by one contiguous byte buffer.

    Text ``i`` has the words ``offsets[i]:offsets[i + 1]`` and the bytes
    ``bounds[i]:bounds[i + 1]`` of ``data``. Word ``j`` is ``data[starts[j]:ends[j]]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        self.data, self.bounds = to_byte_buffer(texts)
        in_word = np.concatenate(
            [[False], ~is_in_byte_set(self.data, separators), [False]]
        )
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.bounds] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    def encode(
        self, selection: np.ndarray | slice = slice(None)
    ) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode words, returning the vocabulary and each word's index into it.

        ``selection`` defaults to all words and must be in ascending order.
        """
        starts = self.starts[selection]
        boundaries = np.full(2 * len(starts) + 1, len(self.data))
        boundaries[:-1:2], boundaries[1::2] = starts, self.ends[selection]
        words = from_byte_buffer(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )
        encoded = pc.dictionary_encode(words)
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocab, codes = self.encode()
        return hash_strings(vocab)[codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(False)), np.uint64
    )


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and first word index of each ``width``-word window within a text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(
        offsets[:-1], counts
    )


def window_hashes(symbols: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of the window of ``width`` symbols at each start index."""
    hashes = symbols
    for shift in range(1, width):
        hashes = extend_hash(hashes[:-1], symbols[shift:])
    return hashes[starts]
