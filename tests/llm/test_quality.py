"""Quality scores: held-out accuracy, and defined results for odd input."""

import os

import numpy as np
from pyspark.sql import functions as F

from kestrel.llm.quality import FEATURES, QualityModel, document_quality, fit_margin, score_quality, train_quality


def test_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    scores = document_quality(spark, tables)
    assert scores.count() == spark.read.parquet(f"{tables}/documents.parquet").count()
    labelled = scores.join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out").collect()
    assert len(labelled) > 500
    assert np.mean([row.predicted == row.quality for row in labelled]) > 0.97
    good = np.array([row.score for row in labelled if row.quality == 1])
    bad = np.array([row.score for row in labelled if row.quality == 0])
    assert (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2 > 0.98


def test_odd_rows(spark, documents):
    docs = documents([(i, "fine words here" if i % 2 else "BAD!! BAD!!") for i in range(40)] + [(90, None), (91, ""), (90, "twin")])
    labels = spark.range(40).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("quality"))
    model = train_quality(docs, labels.unionAll(spark.sql("select 3L, null").selectExpr("*")))
    scores = {(r.doc_id, r.text): r.score for r in score_quality(docs.withColumn("score", F.lit("old")), model).collect()}
    assert len(scores) == 43 and all(0 <= s <= 1 for s in scores.values())
    assert scores[1, "fine words here"] > 0.7 > 0.3 > scores[0, "BAD!! BAD!!"]
    assert scores[90, None] == scores[91, ""]


def test_one_class_and_no_rows(documents):
    model = QualityModel.fit([np.array([1, 2])] * 9, np.ones(9))
    assert round(float(model.scores(np.array([1]), np.array([0, 1]))[0]), 3) == round(10 / 11, 3)
    assert score_quality(documents([]), model).count() == 0


def test_descent_separates():
    rows = [np.array([0, i % 5 + 2]) if i % 2 else np.array([1, i % 5 + 2]) for i in range(60)]
    signs = np.array([1 if i % 2 else -1 for i in range(60)])
    weights, bias = fit_margin(rows, signs, np.ones(8), cost=10, passes=40)
    assert all((weights[row].sum() + bias) * sign > 0.9 for row, sign in zip(rows, signs)) and FEATURES > 8
