"""Small document tables with odd rows, and the tokenizer folder."""

from __future__ import annotations

import os

import pytest

DOCS = "doc_id long, text string, size int, count int, node string"


@pytest.fixture
def make_docs(spark):
    """Documents from ``(id, text)`` pairs, with extra columns named like the operators' own."""
    return lambda rows: spark.createDataFrame([(i, t, 1, 2, "x") for i, t in rows], DOCS)


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
