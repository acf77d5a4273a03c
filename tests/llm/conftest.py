from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def documents(spark, data_root):
    """Documents of the smallest tables."""
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: null, empty, blank and symbol-only texts, copies, and a very long text."""
    long_text = " ".join(f"word{i % 997}" for i in range(30_000))
    texts = [None, "", " \n\t ", "!!! 123", "a", "same text here", "same text here", long_text]
    return spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, score string")
