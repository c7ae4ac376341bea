"""Encode text as token ids using a ``tokenizers`` definition file."""

import json
from collections.abc import Callable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from termwise.llm.words import (
    from_byte_buffer,
    concat_segments,
    split_at,
    is_in_byte_set,
    to_byte_buffer,
)

ID_TYPE = np.dtype("<u4")

# The pattern a byte-level pre-tokenizer uses to split text before applying merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that identify a non-whitespace character: visible ASCII and two-byte UTF-8 lead bytes.
_VISIBLE = bytes(range(0x21, 0x7F))
_LETTER_LEADS = bytes(range(0xC3, 0xE0))
# Delimits words when a batch is encoded in one call.
_SEPARATOR, _SEPARATOR_ID = "\x00", 2**31 - 1
_MAX_PLAIN_BYTES = 100_000


class Vocabulary:
    """A tokenizer definition, loaded on the driver and serialized with the tasks."""

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        self.added_tokens = [
            token["content"] for token in config.get("added_tokens", [])
        ]
        self.ranks = _get_merge_ranks(config)

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function encoding texts as little-endian uint32 ids, adding no special tokens.

        In plain byte-level BPE no token crosses a word boundary, so each distinct word is encoded
        once with tiktoken, which gives the same ids about eight times faster. Other definitions,
        added tokens and oversized words fall back to ``tokenizers``.
        """

        @cache
        def get_tokenizer() -> Tokenizer:
            tokenizer = Tokenizer.from_str(self.definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return tokenizer

        def encode_with_tokenizer(texts: pa.Array) -> pa.Array:
            texts = texts.cast(pa.large_string()).fill_null("").to_pylist()
            ids = (
                get_tokenizer().encode(text, add_special_tokens=False).ids
                for text in texts
            )
            return pa.array(
                [np.array(row, ID_TYPE).tobytes() for row in ids], pa.large_binary()
            )

        if self.ranks is None:
            return encode_with_tokenizer
        encoding = tiktoken.Encoding(
            "plain",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={_SEPARATOR: _SEPARATOR_ID},
        )

        def encode_by_words(texts: pa.Array) -> pa.Array:
            data, bounds = to_byte_buffer(texts)
            segments, offsets = split_at(data, bounds, _find_word_ends(data))
            dict_encoded = pc.dictionary_encode(segments)
            words = dict_encoded.dictionary
            needs_fallback = pc.greater(pc.binary_length(words), _MAX_PLAIN_BYTES)
            for token in (*self.added_tokens, _SEPARATOR):
                needs_fallback = pc.or_(
                    needs_fallback, pc.match_substring(words, token)
                )
            ids = _encode_batch(encoding, pc.if_else(needs_fallback, b"", words))
            ids = pc.replace_with_mask(
                ids, needs_fallback, encode_with_tokenizer(words.filter(needs_fallback))
            )
            return concat_segments(ids.take(dict_encoded.indices), offsets)

        return encode_by_words


def _encode_batch(encoding: tiktoken.Encoding, words: pa.Array) -> pa.Array:
    data, bounds = to_byte_buffer(words)
    delimited = (
        np.insert(data, bounds[:-1], ord(_SEPARATOR)).tobytes().decode() + _SEPARATOR
    )
    ids = encoding.encode_to_numpy(delimited, allowed_special="all")
    separators = np.flatnonzero(ids == _SEPARATOR_ID)
    offsets = (separators - np.arange(len(separators))) * ID_TYPE.itemsize
    return from_byte_buffer(np.delete(ids, separators).astype(ID_TYPE), offsets)


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    return spaces[
        is_in_byte_set(data[spaces - 1], _VISIBLE)
        | is_in_byte_set(data[spaces - 2], _LETTER_LEADS)
    ]


def _get_merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map tokens to ids for plain byte-level BPE with ids in merge order; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or "merges" not in model
        or any(model.get(option) for option in unsupported_options)
        or any(
            token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    ):
        return None

    # The vocabulary stores visible Latin-1 bytes as is and maps the rest to U+0100 and above.
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    char_to_byte = {
        chr(byte): byte for byte in range(256) if byte not in remapped_bytes
    }
    char_to_byte |= {
        chr(code): byte for code, byte in enumerate(remapped_bytes, start=256)
    }
    merged = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= model["vocab"].keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged]
    }
