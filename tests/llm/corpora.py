"""Small test corpora. All texts, including malformed ones, are synthetic."""

import random
import re

from termwise.operators.shapes import create_local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "One  TWO\tthree\n",
    "no\u00a0break\u2003space \x1c\x85 \x00nul",
    "\u0130stanbul \u212a \u00c9t\u00e9 \u00df \U0001f393\U0001f393 \u4e2d\u6587 e\u0301",
    "12 345 !!! ###",
    "it's <|endoftext|> over  ",
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def random_words(rng: random.Random, n_words, alphabet="abcdefghijklmnop"):
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)]


def random_prose(rng: random.Random, n_lines, alphabet="abcdefghijklmnop"):
    sentences = (
        " ".join(random_words(rng, rng.randint(8, 30), alphabet))
        for _ in range(n_lines)
    )
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_random_words(rng: random.Random, words, n_changes):
    """Return a copy of ``words`` with ``n_changes`` entries replaced at random."""
    result = list(words)
    for index, word in zip(
        rng.sample(range(len(result)), n_changes), random_words(rng, n_changes)
    ):
        result[index] = word
    return result


def make_documents_df(spark, rows):
    """Create a (doc_id, text) DataFrame with at most three partitions."""
    return create_local_table(spark, rows, "doc_id long, text string").coalesce(3)


def make_edge_case_rows():
    """Return rows with null, empty, unusual and very long texts.

    Also includes a duplicate row, a duplicate ID and a null ID.
    """
    rng = random.Random(3)
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, random_prose(rng, 3), random_prose(rng, 2_000)])
    )
    return [
        *rows,
        rows[-2],
        (rows[-2][0], random_prose(rng, 2)),
        (None, random_prose(rng, 2)),
    ]
