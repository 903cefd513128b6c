"""The audit of sources against reference SQL, and its joint tables against counting."""

import os

import numpy as np
import pytest
from helpers import assert_matches_sql

from kestrel.llm import divergence
from kestrel.llm.divergence import SOURCE_DIVERGENCE_SQL, audit_sources, indicator_product, source_divergence


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_against_sql(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    assert_matches_sql(source_divergence(spark, folder), SOURCE_DIVERGENCE_SQL, folder)


def test_many_blocks_of_terms_and_sources(spark, data_root, monkeypatch):
    monkeypatch.setattr(divergence, "TERMS", 100)
    monkeypatch.setattr(divergence, "SOURCES", 7)
    folder = os.path.join(data_root, "sf0.01")
    assert_matches_sql(source_divergence(spark, folder), SOURCE_DIVERGENCE_SQL, folder)


def test_indicator_product_counts_joint_levels():
    draw = np.random.default_rng(5)
    left, right = draw.integers(0, 4, (50, 3)), draw.integers(0, 6, (50, 2))
    joint, a, b, a_starts, b_starts = indicator_product(left, right)
    assert joint.sum() == 50 * 3 * 2
    for i, place in enumerate(a):
        for j, other in enumerate(b):
            s, t = place // 50, other // 50
            both = (left[:, s] == left[place % 50, s]) & (right[:, t] == right[other % 50, t])
            assert joint[i, j] == both.sum()
    assert [a[k] // 50 for k in a_starts] == [0, 1, 2] and [b[k] // 50 for k in b_starts] == [0, 1]


def test_odd_rows(spark):
    schema = "text string, lang string, source string, term string, count int"
    assert audit_sources(spark.createDataFrame([], schema)).count() == 0
    rows = [("Apple apple pear", "en", "a", "x", 1), ("APPLE", "en", "b", "x", 1), (None, "en", None, None, None),
            ("été", None, "a", None, 2), ("", "fr", "a", None, 2)]
    found = {tuple(r) for r in audit_sources(spark.createDataFrame(rows, schema), least_documents=2).collect()}
    # only "apple" is common: a has 2 of 2 uses, b 1 of 1, the third source none, so all shares are one
    assert found == {("en", s, "pair", t, 0, rank) for s, others in (("a", ("", "b")), ("b", ("", "a")), ("", ("a", "b")))
                     for rank, t in enumerate(others, 1)}
