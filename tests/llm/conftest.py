"""Small tables of documents, made up for these tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, value string"


def sentence(seed: int, words: int) -> str:
    """Made-up words, the same for the same seed."""
    letters = random.Random(seed)
    return " ".join("".join(letters.choice("abcdeklmnorstu") for _ in range(letters.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table from (doc_id, text); two extra columns have names that the operators use themselves."""

    def build(rows, lang="en", source="a"):
        return spark.createDataFrame([(key, text, lang, source, None, "x", "y") for key, text in rows], SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Copies, near copies, repeated rows, nulls, empty and very long texts."""
    base = sentence(1, 120)
    near = base.split()
    near[60] = "changed"
    long = sentence(2, 20_000)
    return [
        (1, base),
        (2, base.replace(" ", "  \n")),
        (3, " ".join(near)),
        (4, " ".join(near[:118])),
        (5, None),
        (6, ""),
        (7, " \t\n"),
        (8, "Two words"),
        (9, "two WORDS"),
        (10, long),
        (11, long + " end"),
        (12, "É " + sentence(3, 80)),
        (12, "É " + sentence(3, 80)),
        (None, sentence(4, 30)),
        (13, sentence(5, 60) + " " + base[:300]),
    ]
