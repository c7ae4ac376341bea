"""Document quality filtering with a linear-chain conditional random field (CRF).

The CRF labels each line as content or boilerplate. A label sequence is scored as the weighted sum
of its content lines' features, minus a penalty for each label switch. Viterbi decoding finds the
best sequence, and the fraction of text in content lines determines whether the document is kept.
"""

import string
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from termwise.llm.arrays import (
    coverage_mask,
    extend_hash,
    offsets_to_segment_ids,
    find_run_offsets,
    mix64,
    segment_sums,
)
from termwise.llm.batches import (
    Batches,
    Columns,
    add_computed_columns,
    doc_id,
    map_batches,
    split_batches,
    text,
)
from termwise.llm.viterbi import viterbi_decode
from termwise.llm.words import (
    WHITE_SPACE,
    Words,
    is_in_byte_set,
    window_hashes,
    window_starts,
)

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

# Prior weight of each line feature. Positive weights favor the content label.
PRIOR_WEIGHTS = {
    "bias": -1.0,
    "log_words": 1.0,
    "ends_sentence": 2.0,
    "symbol_share": -40.0,
    "exclamation_share": -20.0,
    "capital_share": -6.0,
    "digit_share": -6.0,
    "repeated_word_share": -4.0,
    "duplicate": -4.0,
    "first_or_last": 0.0,
}
PRIOR_SWITCH_PENALTY = 1.0

_PRIOR_PRECISION = 0.5
_FIT_STEPS = 60
_MEAN_RUN_LINES = 4
_SEQUENCE_LINES = 16
_NOT_A_WORD_CHARACTER = WHITE_SPACE + bytes(range(0x80, 0xC0))

_ASSESSMENT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_share double, boilerplate_lines array<int>"
)


class LineModel(NamedTuple):
    """CRF parameters: one weight per feature in ``PRIOR_WEIGHTS`` and the label switch penalty."""

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())
    switch_penalty: float = PRIOR_SWITCH_PENALTY


def assess_quality(
    docs_df: DataFrame, model: LineModel = LineModel(), min_content_share: float = 0.5
) -> DataFrame:
    """Add quality metrics and filter flags for ``text`` to each row without a shuffle.

    - ``n_words`` and ``word_chars``: counts of words (split on ASCII whitespace) and their code
      points.
    - ``n_symbols``: number of characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by word 5-grams that repeat within the text.
    - ``base_failed``: true if there are fewer than 10 words or over 20% are in repeated 5-grams.
    - ``boilerplate_lines``: zero-based indices of boilerplate lines, excluding blank lines.
    - ``content_share``: fraction of ``word_chars`` in content lines.
    - ``kept``: true if not ``base_failed`` and ``content_share >= min_content_share``.

    Null or empty text has zero counts and is not kept. Texts are never truncated, and duplicate
    rows get identical results. Other columns are preserved, including nulls, unless an output
    column has the same name.
    """
    return add_computed_columns(
        docs_df,
        partial(_assess_batch, model, min_content_share),
        _ASSESSMENT_SCHEMA,
        text(),
    )


def fit_line_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_documents: int = 4_000,
    max_lines: int = 40_000,
) -> LineModel:
    """Fit the CRF on documents labeled good (1) or bad (0) in ``labels_df`` (doc_id, quality).

    Lines inherit their document's label, except that duplicate lines are always boilerplate. Short
    runs of lines from all documents are concatenated so that training sequences contain label
    switches. Hash-based sampling selects up to ``max_documents`` documents, then up to
    ``max_lines`` of their lines.

    Null IDs and labels are ignored, and a document with conflicting labels is treated as bad.
    Weights are regularized toward the prior, which is returned unless both classes are present.
    """
    sampled_labels_df = (
        labels_df.select(doc_id(), (col("quality").cast("int") > 0).alias("good"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("good").alias("good"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    training_df = docs_df.select(doc_id(), text()).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    schema = "run long, line long, content boolean, features array<double>"
    lines_df = map_batches(training_df, _extract_training_lines, schema)
    table = lines_df.orderBy(*lines_df.columns).limit(max_lines).toArrow()

    table = table.slice(0, len(table) - len(table) % _SEQUENCE_LINES)
    is_content = table["content"].to_numpy().reshape(-1, _SEQUENCE_LINES)
    if is_content.all() or not is_content.any():
        return LineModel()
    features = pc.list_flatten(table["features"]).to_numpy()
    return fit_sequences(features.reshape(*is_content.shape, -1), is_content)


def fit_sequences(features: np.ndarray, is_content: np.ndarray) -> LineModel:
    """Maximize the conditional likelihood of equal-length sequences under a Gaussian prior.

    ``features`` has shape (sequences, lines, features) and ``is_content`` has shape (sequences,
    lines). Uses damped Newton steps with a Hessian approximation that treats lines as independent.
    """
    prior = np.array([*PRIOR_WEIGHTS.values(), PRIOR_SWITCH_PENALTY])
    flat_features = features.reshape(is_content.size, -1)
    n_switches = np.count_nonzero(is_content[:, 1:] != is_content[:, :-1])
    params = prior.copy()
    for _ in range(_FIT_STEPS):
        p_content, p_switch = compute_marginals(features @ params[:-1], params[-1])
        gradient = np.append(
            (is_content - p_content).ravel() @ flat_features,
            p_switch.sum() - n_switches,
        )
        hessian = _PRIOR_PRECISION * np.eye(len(prior))
        hessian[:-1, :-1] += (
            flat_features.T * (p_content * (1 - p_content)).ravel()
        ) @ flat_features
        hessian[-1, -1] += (p_switch * (1 - p_switch)).sum()
        step = np.linalg.solve(hessian, gradient - _PRIOR_PRECISION * (params - prior))
        params += step / max(2.0, np.abs(step).max())
        params[-1] = max(params[-1], 0.0)
    return LineModel(tuple(params[:-1].tolist()), float(params[-1]))


def compute_marginals(
    scores: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(line is content) and P(label switches after line) using forward-backward."""

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds, -penalty) - np.logaddexp(log_odds - penalty, 0)

    def sigmoid(log_odds: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(log_odds / 2)

    forward, backward = scores.copy(), scores.copy()
    for line in range(1, scores.shape[1]):
        forward[:, line] += compute_message(forward[:, line - 1])
        backward[:, -line - 1] += compute_message(backward[:, -line])
    left, right = forward[:, :-1], backward[:, 1:]
    switch_log_odds = (
        np.logaddexp(left, right) - penalty - np.logaddexp(0, left + right)
    )
    return sigmoid(forward + backward - scores), sigmoid(switch_log_odds)


class _LineFeatures:
    """Counts and features for each non-blank line, flattened across a batch of texts."""

    def __init__(self, texts: pa.Array):
        lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
        all_lines = lines_by_text.flatten()
        all_offsets = lines_by_text.offsets.to_numpy()
        nonblank_indices = np.flatnonzero(
            pc.binary_length(pc.ascii_trim_whitespace(all_lines)).to_numpy()
        )
        lines = all_lines.take(nonblank_indices)
        words = Words(lines)

        def count_bytes(byte_set: bytes) -> np.ndarray:
            positions = np.flatnonzero(is_in_byte_set(words.data, byte_set))
            return np.diff(np.searchsorted(positions, words.bounds))

        self.offsets = np.searchsorted(nonblank_indices, all_offsets)
        self.text = offsets_to_segment_ids(self.offsets)
        self.number = nonblank_indices - all_offsets[self.text]
        self.words = words.counts
        self.characters = np.diff(words.bounds) - count_bytes(_NOT_A_WORD_CHARACTER)
        self.symbols = count_bytes(SYMBOLS)
        self.repeated_words = segment_sums(
            _in_repeated_window(words, words.offsets[self.offsets]), words.offsets
        )
        line_keys = (
            self.text * len(lines) + pc.dictionary_encode(lines).indices.to_numpy()
        )
        self.duplicate = np.ones(len(lines), bool)
        self.duplicate[np.unique(line_keys, return_index=True)[1]] = False

        line_index = np.arange(len(lines)) - self.offsets[self.text]
        last_byte = words.data[words.ends[words.offsets[1:] - 1] - 1]
        features = {
            "bias": np.ones(len(lines)),
            "log_words": np.log(np.minimum(self.words, 32)),
            "ends_sentence": is_in_byte_set(last_byte, b'.?!"'),
            "symbol_share": self.symbols / self.characters,
            "exclamation_share": count_bytes(b"!") / self.characters,
            "capital_share": count_bytes(string.ascii_uppercase.encode())
            / self.characters,
            "digit_share": count_bytes(string.digits.encode()) / self.characters,
            "repeated_word_share": self.repeated_words / self.words,
            "duplicate": self.duplicate,
            "first_or_last": (line_index == 0)
            | (line_index == np.diff(self.offsets)[self.text] - 1),
        }
        self.features = np.column_stack([features[name] for name in PRIOR_WEIGHTS])


def _in_repeated_window(words: Words, text_offsets: np.ndarray) -> np.ndarray:
    _, codes = words.encode()
    text_indices, starts = window_starts(text_offsets, REPEAT_WINDOW)
    keys = extend_hash(
        window_hashes(mix64(codes), starts, REPEAT_WINDOW), mix64(text_indices)
    )
    order = np.argsort(keys)
    occurrences = np.diff(find_run_offsets(keys[order]))
    repeated_starts = np.sort(starts[order[np.repeat(occurrences > 1, occurrences)]])
    return coverage_mask(repeated_starts, repeated_starts + REPEAT_WINDOW, len(codes))


def _assess_batch(
    model: LineModel, min_content_share: float, texts: pa.Array
) -> Columns:
    lines = _LineFeatures(texts)
    scores = np.column_stack(
        [np.zeros(len(lines.text)), lines.features @ model.weights]
    )
    is_content = viterbi_decode(scores, lines.offsets, model.switch_penalty) == 1
    boilerplate_indices = np.flatnonzero(~is_content)

    sum_per_doc = partial(segment_sums, offsets=lines.offsets)
    n_words = sum_per_doc(lines.words)
    n_repeat_words = sum_per_doc(lines.repeated_words)
    word_chars = sum_per_doc(lines.characters)
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    content_share = sum_per_doc(lines.characters * is_content) / np.maximum(
        word_chars, 1
    )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": sum_per_doc(lines.symbols),
        "n_dup_lines": sum_per_doc(lines.duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= min_content_share),
        "content_share": content_share,
        "boilerplate_lines": pa.ListArray.from_arrays(
            np.searchsorted(boilerplate_indices, lines.offsets),
            lines.number[boilerplate_indices],
        ),
    }


def _extract_training_lines(batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches):
        lines = _LineFeatures(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()[lines.text]
        line_hashes = mix64(extend_hash(mix64(doc_ids), mix64(lines.number))).view(
            np.int64
        )
        is_run_start = line_hashes % _MEAN_RUN_LINES == 0
        is_run_start[find_run_offsets(lines.text)[:-1]] = True
        yield {
            "run": line_hashes[is_run_start][np.cumsum(is_run_start) - 1],
            "line": lines.number,
            "content": batch["good"].to_numpy(False)[lines.text] & ~lines.duplicate,
            "features": list(lines.features),
        }
