"""Small tables for the tests of the training-data operators."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Makes a documents table of (doc_id, text) pairs, with a column whose name clashes with internal ones."""
    def make(rows):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string")
    return make
