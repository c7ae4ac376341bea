"""Batched Viterbi decoding with a constant penalty for switching labels."""

import numpy as np


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the labels that maximize each sequence's score, minus ``penalty`` per label switch.

    ``scores`` has one row per position and one column per label; ``offsets`` splits the rows into
    sequences. Ties prefer keeping the same label, then the lower label.
    """
    lengths = np.diff(offsets)
    starts = offsets[np.argsort(-lengths, kind="stable")]
    n_active = (len(lengths) - np.cumsum(np.bincount(lengths))).tolist()
    steps = range(1, lengths.max(initial=0))

    forward = scores.astype(np.float64)
    for step in steps:
        rows = starts[: n_active[step]] + step
        prev_scores = forward[rows - 1]
        forward[rows] += np.maximum(
            prev_scores - prev_scores.max(axis=1, keepdims=True), -penalty
        )

    labels = forward.argmax(axis=1)
    keep_label = forward >= forward.max(axis=1, keepdims=True) - penalty
    for step in reversed(steps):
        rows = starts[: n_active[step]] + (step - 1)
        next_labels = labels[rows + 1]
        labels[rows] = np.where(
            keep_label[rows, next_labels], next_labels, labels[rows]
        )
    return labels
