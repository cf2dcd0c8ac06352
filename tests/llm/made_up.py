"""Synthetic text data for the tests."""

import random
import string

_rng = random.Random(0)
VOCABULARY = [
    "".join(_rng.choices(string.ascii_lowercase, k=_rng.randint(2, 9)))
    for _ in range(4_000)
]

# Null, empty and blank texts, unusual whitespace, non-BMP characters and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two\xa0Words ÉCOLE İstanbul\u2028ß",
    "🙂 naïve 漢字 \x00 \x1c end\n",
    "x" * 70_000,
]


def generate_text(seed, num_words=60):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def add_typos(text, *word_indices):
    """Return the text with a typo in each of the words at the given indices."""
    words = text.split(" ")
    for index in word_indices:
        words[index] += "q"
    return " ".join(words)
