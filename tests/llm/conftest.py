from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Small documents made up for the tests: nulls, empty and long texts,
    repeated rows, and columns whose names clash with the operators' own."""

    def build(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, "x", 1.0, "y") for i, t in zip(ids, texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, ids string, score double, piece string")

    return build
