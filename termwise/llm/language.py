"""Language identification with span-level labels for mixed-language texts.

A word's script restricts its candidate languages, which are scored by character n-grams.
Viterbi decoding with a switch penalty then converts the per-word scores into language spans.
A second pass marks spans as undetermined when even their best language is a poor fit.
"""

import string
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, pmod, xxhash64

from termwise.llm.arrays import (
    extend_hash,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
    mix64,
    segment_sums,
)
from termwise.llm.batches import (
    Batches,
    Columns,
    add_computed_columns,
    map_batches,
    build_struct_lists,
    split_batches,
    text,
)
from termwise.llm.viterbi import viterbi_decode
from termwise.llm.words import Words, to_byte_buffer
from termwise.operators.shapes import create_local_table

UNDETERMINED = "und"

# Maps the first code point of each Unicode range to the script of its letters.
SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0700: "Other",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "Other",
    0x1780: "Khmer",
    0x1800: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "Other",
    0x3040: "Kana",
    0x3100: "Other",
    0x3400: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xF900: "Han",
    0xFB00: "Other",
    0x20000: "Han",
}
SCRIPTS = sorted(set(SCRIPT_RANGES.values()))

MAX_GRAM = 4
MIN_SCRIPT_SHARE = 0.01
# Unknown-text threshold, on a scale from random n-grams (0) to a language's mean log prob (1).
MIN_FIT = 1 / 3

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_UNSEEN_SHARE = 0.01
_WRONG_SCRIPT_SCORE = -1e6
_SEPARATORS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters
)

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, n_letters long, "
    "spans array<struct<start: long, end: long, lang: string>>"
)


class LanguageModel(NamedTuple):
    """N-gram log probabilities and script usage, one row per language, most frequent first."""

    languages: list[str]
    log_chances: np.ndarray
    uses_script: np.ndarray


def fit_language_model(
    docs: DataFrame, docs_per_language: int = 5_000
) -> LanguageModel:
    """Fit a model from the hashed character n-gram and script counts of ``text`` per ``lang``.

    Each language is trained on about ``docs_per_language`` rows, sampled by a hash of ``doc_id``
    and the text. Languages with fewer rows use all of them. The model takes 256 KB per language.
    Rows with a null label or no letters contribute no features.
    """
    labelled = docs.select("doc_id", col("lang").cast("string"), text()).dropna(
        subset="lang"
    )
    row_counts = dict(
        labelled.groupBy("lang").count().orderBy(desc("count"), "lang").collect()
    )
    row_counts_df = create_local_table(
        docs.sparkSession, row_counts.items(), "lang string, n_rows long"
    )
    is_sampled = pmod(xxhash64("doc_id", "text"), col("n_rows")) < docs_per_language
    sample = (
        labelled.join(broadcast(row_counts_df), "lang")
        .filter(is_sampled)
        .select("lang", "text")
    )
    feature_counts = (
        map_batches(sample, _count_features, "lang string, slot int, n long")
        .groupBy("lang", "slot")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )

    seen_languages = set(feature_counts["lang"].unique().to_pylist())
    languages = [language for language in row_counts if language in seen_languages]
    counts = np.zeros((len(languages), _BUCKETS + len(SCRIPTS)))
    language_ids = pc.index_in(
        feature_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_ids, feature_counts["slot"].to_numpy()] = feature_counts[
        "n"
    ].to_numpy()
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True) for part in np.hsplit(counts, [_BUCKETS])
    )
    log_probs = np.log((1 - _UNSEEN_SHARE) * ngram_freqs + _UNSEEN_SHARE / _BUCKETS)
    return LanguageModel(
        languages, log_probs.astype(np.float32), script_freqs >= MIN_SCRIPT_SHARE
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add language prediction columns, computed from ``text`` alone and without a shuffle.

    - ``spans``: single-language spans as zero-based, end-exclusive code point offsets. A span
      that scores two switch penalties below ``MIN_FIT``, such as gibberish, is labelled ``und``.
    - ``lang_pred``: the language whose spans contain the most letters, with ties going to the more
      frequent language. If all spans are ``und``, it is the closest language, with a score of 0.
    - ``score``: the fraction of ``n_letters`` in that language's spans. Letters in a script that no
      trained language uses count towards no language, so a text written entirely in such a script
      gets the most frequent language and a score of 0.

    Null texts and texts without letters get ``und``, a score of 0 and no spans, as do all texts if
    the model has no languages. Texts are never truncated, and duplicate rows get the same result.
    Other columns pass through, including nulls, unless their names collide with an output column.
    """
    batch_size = (8 << 20) // max(len(model.languages), 4)
    return add_computed_columns(
        docs,
        partial(_identify_batch, model, switch_penalty),
        _PREDICTION_SCHEMA,
        text(),
        size=batch_size,
    )


class _WordFeatures:
    """Letter count, script and n-gram hash buckets for each distinct word in a batch."""

    def __init__(self, vocabulary: pa.Array):
        lowered = pc.utf8_lower(vocabulary.cast(pa.string()))
        padded = pc.binary_join_element_wise(" ", lowered, " ", "")
        decoded = to_byte_buffer(padded)[0].tobytes().decode()
        self.points = np.frombuffer(decoded.encode("utf-32-le"), "<u4")
        self.offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())

        is_letter = np.char.isalpha(self.points.view("<U1"))
        self.letters = segment_sums(is_letter, self.offsets)
        max_code_points = np.maximum.reduceat(
            self.points * is_letter, self.offsets[:-1]
        )
        script_ids = np.array([SCRIPTS.index(name) for name in SCRIPT_RANGES.values()])
        self.script = script_ids[
            np.searchsorted(list(SCRIPT_RANGES), max_code_points, "right") - 1
        ]

    def buckets(self) -> Iterator[np.ndarray]:
        """For each n, yield the n-gram bucket per position, or ``_BUCKETS`` if no n-gram fits."""
        remaining = np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.points)
        )
        char_hashes = mix64(self.points)
        ngram_hashes = np.zeros_like(char_hashes)
        for shift in range(MAX_GRAM):
            ngram_hashes = extend_hash(ngram_hashes, np.roll(char_hashes, -shift))
            bucket = (ngram_hashes >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)
            yield np.where(remaining > shift, bucket, _BUCKETS)


def _count_features(batches: Batches) -> Iterator[Columns]:
    counts_by_language = defaultdict(lambda: np.zeros(_BUCKETS + len(SCRIPTS)))
    for batch in split_batches(batches):
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            vocabulary, word_ids = Words(texts, _SEPARATORS).encode()
            features = _WordFeatures(vocabulary)
            word_counts = np.bincount(word_ids) * (features.letters > 0)
            weights = np.repeat(word_counts, np.diff(features.offsets))
            counts = counts_by_language[language.as_py()]
            for buckets in features.buckets():
                counts[:_BUCKETS] += np.bincount(buckets, weights, _BUCKETS + 1)[
                    :_BUCKETS
                ]
            np.add.at(
                counts, _BUCKETS + features.script, word_counts * features.letters
            )
    for language, counts in counts_by_language.items():
        slots = np.flatnonzero(counts)
        yield {
            "lang": [language] * len(slots),
            "slot": slots,
            "n": counts[slots].astype(np.int64),
        }


def _score_words(model: LanguageModel, features: _WordFeatures) -> np.ndarray:
    log_probs = np.pad(model.log_chances.T, ((0, 1), (0, 0)))
    position_scores = sum(
        log_probs.take(buckets, axis=0) for buckets in features.buckets()
    )
    scores = segment_sums(position_scores, features.offsets) / MAX_GRAM
    return np.where(model.uses_script.T[features.script], scores, _WRONG_SCRIPT_SCORE)


def label_words(
    scores: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return Viterbi labels for word sequences, where word ``i`` scores ``scores[word_ids[i]]``.

    If one label scores highest for every word in a run, with a total margin of at least two
    penalties, the best path assigns it to the whole run. Such runs are collapsed into a single
    decoding step, which makes most sequences several times shorter.
    """
    top_two = np.sort(scores, axis=1)[:, -2:]
    margins = top_two[:, -1] - top_two[:, 0]
    run_offsets = find_run_offsets(
        scores.argmax(axis=1)[word_ids], offsets_to_segment_ids(offsets)
    )
    is_step_start = np.repeat(
        segment_sums(margins[word_ids], run_offsets) < 2 * penalty, np.diff(run_offsets)
    )
    is_step_start[run_offsets[:-1]] = True
    step_offsets = np.append(np.flatnonzero(is_step_start), len(word_ids))
    step_scores = segment_sums(scores.take(word_ids, axis=0), step_offsets)
    labels = viterbi_decode(
        step_scores, np.searchsorted(step_offsets, offsets), penalty
    )
    return np.repeat(labels, np.diff(step_offsets))


def _unknown_thresholds(model: LanguageModel, features: _WordFeatures) -> np.ndarray:
    """Return the score, per word and language, below which a word is evidence of unknown text."""
    mean_log_probs = (np.exp(model.log_chances) * model.log_chances).sum(axis=1)
    thresholds = MIN_FIT * mean_log_probs - (1 - MIN_FIT) * np.log(_BUCKETS)
    ngram_counts = sum(
        np.maximum(np.diff(features.offsets) - shift, 0) for shift in range(MAX_GRAM)
    )
    return np.outer(ngram_counts / MAX_GRAM, thresholds)


def _is_unknown(
    score_deficits: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return a mask of the words in spans whose total score deficit exceeds two switch penalties."""
    scores = np.column_stack([np.zeros(len(score_deficits)), score_deficits])
    # Apply the penalty at text boundaries too, or one rare word could make a short text unknown.
    is_nonempty = np.diff(offsets) > 0
    scores[offsets[:-1][is_nonempty], 1] -= penalty
    scores[offsets[1:][is_nonempty] - 1, 1] -= penalty
    return label_words(scores, np.arange(len(scores)), offsets, penalty) == 1


def _identify_batch(model: LanguageModel, penalty: float, texts: pa.Array) -> Columns:
    words = Words(texts, _SEPARATORS)
    vocabulary, word_ids = words.encode()
    features = _WordFeatures(vocabulary)
    n_letters = segment_sums(features.letters[word_ids], words.offsets)
    if not model.languages:
        defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "spans": []}
        return {"n_letters": n_letters} | {
            name: [v] * len(texts) for name, v in defaults.items()
        }

    is_scorable = (features.letters > 0) & model.uses_script.any(axis=0)[
        features.script
    ]
    scorable_indices = np.flatnonzero(is_scorable[word_ids])
    word_ids = word_ids[scorable_indices]
    offsets = np.searchsorted(scorable_indices, words.offsets)
    scores = _score_words(model, features)
    language_ids = label_words(scores, word_ids, offsets, penalty)
    score_deficits = (_unknown_thresholds(model, features) - scores)[
        word_ids, language_ids
    ]
    is_unknown = _is_unknown(score_deficits, offsets, penalty)
    labels = np.where(is_unknown, len(model.languages), language_ids)

    text_ids = offsets_to_segment_ids(offsets)
    span_offsets = find_run_offsets(labels, text_ids)
    first_word = span_offsets[:-1]
    last_word = span_offsets[1:] - 1
    known_counts, unknown_counts = letter_counts = np.zeros(
        (2, len(texts), len(model.languages))
    )
    run_offsets = find_run_offsets(is_unknown, language_ids, text_ids)
    count_indices = tuple(
        values[run_offsets[:-1]].astype(int)
        for values in (is_unknown, text_ids, language_ids)
    )
    np.add.at(
        letter_counts,
        count_indices,
        segment_sums(features.letters[word_ids], run_offsets),
    )
    predicted_ids = np.where(
        known_counts.any(axis=1),
        known_counts.argmax(axis=1),
        unknown_counts.argmax(axis=1),
    )

    continuation_offsets = np.flatnonzero(words.data >> 6 == 2)
    text_starts, span_starts, span_ends = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        for byte_offsets in (
            words.bounds[text_ids[first_word]],
            words.starts[scorable_indices[first_word]],
            words.ends[scorable_indices[last_word]],
        )
    )
    label_names = pa.array([*model.languages, UNDETERMINED])
    return {
        "lang_pred": label_names.take(
            np.where(n_letters > 0, predicted_ids, len(label_names) - 1)
        ),
        "score": known_counts.max(axis=1) / np.maximum(n_letters, 1),
        "n_letters": n_letters,
        "spans": build_struct_lists(
            np.searchsorted(first_word, offsets),
            start=span_starts - text_starts,
            end=span_ends - text_starts,
            lang=label_names.take(labels[first_word]),
        ),
    }
