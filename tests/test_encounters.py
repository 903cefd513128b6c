"""Encounter profiles, recodes, features and balanced sampling against reference SQL."""

from __future__ import annotations

import os

import pytest

from kestrel.operators.sampling import assign_folds, balance_classes, split_random


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_balanced_classes_hot_class(spark):
    rows = [(i, "big" if i % 10 else "small") for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, label string")
    out = balance_classes(df, "label", "id", seed=7).groupBy("label").count().collect()
    assert {r["label"]: r["count"] for r in out} == {"big": 200, "small": 200}


def test_split_random_exact_size(spark):
    df = spark.createDataFrame([(i,) for i in range(101)], "id long")
    counts = {r["split"]: r["count"] for r in split_random(df, 0.3, ["id"], seed=1).groupBy("split").count().collect()}
    assert counts == {"test": 31, "train": 70}


def test_folds_are_stratified(spark):
    rows = [(i, i % 3 == 0) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, label boolean")
    folds = assign_folds(df, "label", 5, ["id"]).groupBy("label", "fold").count().collect()
    assert sorted((r["label"], r["fold"], r["count"]) for r in folds) == sorted(
        [(True, f, 20) for f in range(5)] + [(False, f, 40) for f in range(5)])
