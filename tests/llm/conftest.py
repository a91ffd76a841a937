"""Small tables of odd documents, and the folder of tokenizer files."""

from __future__ import annotations

import os

import pytest

SCHEMA = (
    "doc_id long, text string, source string, lang string, n_chars long, "
    "id long, row string, bits long, key string, hash string, line string, spans string, component_id string"
)
TEXTS = [
    (1, "Alpha beta gamma.\nAll rights reserved."),
    (1, "Alpha beta gamma.\nAll rights reserved."),
    (None, "Alpha beta gamma.\nAll rights reserved."),
    (2, None),
    (3, ""),
    (4, " \t\n\n"),
    (5, "x" * 150_000),
    (6, "alpha BETA gamma.  " * 9_000),
    (7, "é☃𝒳 ▁ \x00 \r\n 12"),
    (None, None),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, repeated rows, blank and very long texts, and columns named like those the operators use."""
    return spark.createDataFrame([(i, t, None, None, None, *[None] * 8) for i, t in TEXTS], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


def made_up_texts(count: int, seed: int, pieces: str | list[str], longest: int = 80) -> list[str]:
    """Random texts invented for a test."""
    import random

    pick = random.Random(seed)
    return ["".join(pick.choice(pieces) for _ in range(pick.randrange(longest))) for _ in range(count)]
