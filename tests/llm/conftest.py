"""Small tables for the corpus operators. All texts and ids are made up for the tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, id string, text2 string"


@pytest.fixture()
def documents(spark):
    """Make a documents table from (doc_id, text) pairs, with extra columns of clashing names."""

    def make(rows):
        full = [(i, t, None, "s", None if t is None else len(t), "other", None) for i, t in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return make


ODD_ROWS = [
    (1, None), (2, ""), (3, "  \n\t"), (4, "one"), (5, "one two three"), (6, "one two  three"), (7, "é" * 3000),
    (8, "word " * 60_000), (None, "one two three"), (9, None), (10, "same text here"), (10, "same text here"),
    (11, "x" * 50_000), (12, "'s 're <|endoftext|> 1 2  3 　!"),
]


@pytest.fixture()
def odd_documents(documents):
    """Nulls, empty and very long texts, ties and repeated rows."""
    return documents(ODD_ROWS)
