"""Small documents with the oddities that large corpora have. All texts are made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, id string, score string, row int, doc int"
PLAIN = "the quick brown fox jumps over the lazy dog while seven wizards mix a potion of old herbs"
ROWS = [
    (1, PLAIN, "en", "src0"),
    (2, PLAIN.replace(" ", "  ") + "\n", "en", "src0"),
    (3, PLAIN.title(), "en", "src1"),
    (4, None, None, None),
    (5, "", "en", "src1"),
    (6, " \t\n", "de", "src0"),
    (7, "über größe  İstanbul 😀 ½ x<|endoftext|>y", "de", "src1"),
    (8, "Released under the MIT License. " + "wort " * 30_000, "de", "src1"),
    (8, "Released under the MIT License. " + "wort " * 30_000, "de", "src1"),
    (9, "one", "fr", "src0"),
    (None, "two words", "fr", "src0"),
]


@pytest.fixture(scope="session")
def docs(spark):
    """Documents whose further columns have names that operators use themselves."""
    rows = [(*r, len(r[1] or ""), "x", "y", 1, 2) for r in ROWS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
