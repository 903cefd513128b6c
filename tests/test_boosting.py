"""Softmax boosting on small made-up tables with a planted rule."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql.types import IntegerType, StructField, StructType

from kestrel.operators import boosting
from kestrel.operators.boosting import boost_softmax, weighted_f1

SCHEMA = StructType([StructField("features", VectorUDT()), StructField("label", IntegerType()), StructField("fold", IntegerType())])


def planted(spark, rows):
    """Class 0 has a large second feature; which of the others a row has, the second and third decide together."""
    draw = np.random.default_rng(6)
    values = np.stack([draw.normal(size=rows), draw.uniform(0, 3, rows), draw.integers(0, 2, rows)], 1)
    label = np.where(values[:, 1] > 2, 0, 1 + ((values[:, 1] > 1) ^ (values[:, 2] == 1)))
    return spark.createDataFrame([(Vectors.dense(v), int(k), i % 3) for i, (v, k) in enumerate(zip(values, label))], SCHEMA)


def test_learns_an_interaction_of_two_features(spark, monkeypatch):
    monkeypatch.setattr(boosting, "STORED_ROUNDS", 4)
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 200)
    data = planted(spark, 600)
    found = boost_softmax(data, 3, depths=(1, 3), rounds=10, step=0.3, folds=3)
    assert {depth: counts.sum() for depth, (_, counts) in found.items()} == {1: 600, 3: 600}
    assert weighted_f1(found[3][1]) > 0.95 > weighted_f1(found[1][1])
    scored = found[3][0].transform(data).select("label", "prediction").collect()
    assert np.mean([r.label == r.prediction for r in scored]) > 0.95


def test_storing_margins_changes_nothing(spark, monkeypatch):
    data = planted(spark, 150)
    plain = boost_softmax(data, 3, depths=(2,), rounds=5, folds=2)[2]
    monkeypatch.setattr(boosting, "STORED_ROUNDS", 2)
    stored = boost_softmax(data, 3, depths=(2,), rounds=5, folds=2)[2]
    assert (plain[1] == stored[1]).all()
    assert all(np.allclose(a, b) for a, b in zip(plain[0].trees.leaves, stored[0].trees.leaves))


def test_empty_table_and_one_class(spark):
    empty = boost_softmax(planted(spark, 3).where("label > 5"), 3, rounds=2)[3]
    assert empty[1].sum() == 0 and {r.prediction for r in empty[0].transform(planted(spark, 3)).collect()} == {0}
    same = boost_softmax(planted(spark, 60).where("label = 0"), 3, rounds=3)[3][0]
    assert {r.prediction for r in same.transform(planted(spark, 60)).collect()} == {0}


@pytest.mark.parametrize("confusion, expected", [([[2, 0], [0, 2]], 1.0), ([[0, 0], [0, 0]], 0.0), ([[1, 1], [0, 2]], 0.5 * 2 / 3 + 0.5 * 0.8)])
def test_weighted_f1(confusion, expected):
    assert abs(weighted_f1(np.array(confusion)) - expected) < 1e-12
