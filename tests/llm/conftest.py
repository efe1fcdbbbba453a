"""Small made-up documents with the odd rows that every text operator must handle."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, id long, component_id string, kept string, length int"


def made_up_text(seed: int, words: int, vocabulary: str = "alder birch cedar elm fir hazel larch maple oak pine") -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(vocabulary.split()) + str(rng.randrange(40)) for _ in range(words))


def document_rows() -> list[tuple]:
    long_text = made_up_text(1, 30_000)
    near = made_up_text(2, 200).split()
    texts = [None, "", "  \n\t ", "one", "One", "one two", long_text, long_text + " end", " ".join(near),
             " ".join(near[:-1] + ["changed"]), " ".join(near), made_up_text(3, 50), "naïve café 字 😀", "12 34 !!"]
    rows = [(i, t, "en" if i % 3 else None, "a" if i % 2 else None, 7, "x", None, 1) for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="session")
def odd_documents(spark):
    """NULL, empty, blank, very long, equal and nearly equal texts, with extra columns whose names clash."""
    return spark.createDataFrame(document_rows(), SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
