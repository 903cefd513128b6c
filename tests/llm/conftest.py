"""Helpers shared by the tests of the text operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs; the other columns are filled in."""
    def build(rows):
        return spark.createDataFrame(
            [(i, text, "en", "made-up", None if text is None else len(text)) for i, text in rows],
            "doc_id long, text string, lang string, source string, n_chars long")
    return build
