"""Small cases for the general operators and column transforms."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from kestrel.functions import columns
from kestrel.operators import relational as rel


def test_shape_filter_drop(spark):
    df = spark.createDataFrame([(2009, "a", 1), (2010, "b", None), (None, "c", 3)], "season int, t string, v int")
    shaped = rel.shape_columns(df, drop=["v"], rename={"t": "team"}, first=["team"])
    assert shaped.columns == ["team", "season"]
    kept = rel.drop_where(df, F.col("season") < 2010)
    assert sorted(r["t"] for r in kept.collect()) == ["b", "c"]
    assert rel.drop_missing(df, ["v"]).count() == 2
    assert rel.filter_values(df, "t", ["a", "c"]).count() == 2


def test_joins_and_sets(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "k int, v string")
    b = spark.createDataFrame([(1,), (3,), (3,)], "k int")
    assert sorted(r["k"] for r in rel.keep_matching(a, b, "k").collect()) == [1, 3]
    assert [r["k"] for r in rel.drop_matching(a, b, "k").collect()] == [2]
    assert rel.join_labels(a, b, ["k"]).count() == 3
    dim = spark.createDataFrame([(1, "one"), (3, "three")], "k int, name string")
    assert rel.join_dimensions(a, [(dim, "k")]).count() == 2
    assert rel.stack_tables(a, b).where(F.col("v").isNull()).count() == 3
    assert rel.common_rows(a.select("k"), b).count() == 2
    hub = spark.createDataFrame([("HUB", 1.0, 2.0), ("PARK", 3.0, 4.0)], "name string, lat double, lon double")
    attached = rel.attach_lookup(a, hub, F.col("name") == "HUB", ["name"], ["lat", "lon"]).first()
    assert (attached["lat"], attached["lon"]) == (1.0, 2.0)


def test_aggregates(spark):
    df = spark.createDataFrame([("Wrist", "Goal"), ("Wrist", "Shot"), ("Wrist", "Shot"), ("Wrist", "Shot"),
                                ("Wrist", "Shot"), ("Slap", "Shot"), (None, "Goal")], "t string, e string")
    rate = rel.conversion_rate(df, "t", F.col("e") == "Goal", F.col("e") == "Shot").collect()
    assert [(r["t"], r["pct"]) for r in rate] == [("Wrist", 25.0)]
    assert [tuple(r) for r in rel.frequency(df, ["t"]).collect()] == [("Wrist", 5), ("Slap", 1)]
    totals = rel.group_totals(spark.createDataFrame([(1, None), (1, None)], "g int, m int"), ["g"], ["m"]).first()
    assert totals["m"] == 0
    lead = rel.ratio_leaders(spark.createDataFrame([(1, 3, 1), (2, 5, 0), (3, 1, 1)], "p int, t int, g int"),
                             ["p"], "t", "g", 5).collect()
    assert [r["p"] for r in lead] == [1, 3]


def test_column_transforms(spark):
    df = spark.createDataFrame([("250.01", " ab ", "44.1,-76.5", float("inf")), ("1250", "x", "bad", 1.0),
                                (None, None, None, None)], "d string, s string, p string, x double")
    flags = [r[0] for r in df.select(columns.prefix_flag(F.col("d"), "250")).collect()]
    assert flags == [1, 0, 0]
    norm = [r["s"] for r in columns.normalize_text(df, ["s"]).collect()]
    assert norm == ["AB", "X", None]
    pts = [(r["lat"], r["lon"]) for r in columns.split_coordinates(df, "p").collect()]
    assert pts == [(44.1, -76.5), (None, None), (None, None)]
    assert [r["x"] for r in columns.nullify(df).collect()] == [None, 1.0, None]
    hot = columns.one_hot(spark.createDataFrame([("b",), ("a",), (None,), ("C",)], "c string"), ["c"])
    assert hot.columns == ["c", "c_a", "c_b"]
    assert [(r["c_a"], r["c_b"]) for r in hot.collect()] == [(0, 1), (1, 0), (0, 0), (0, 0)]
    mean, total = columns.row_stats(["a", "b", "c"])
    r = spark.createDataFrame([(1.0, None, 3.0)], "a double, b double, c double").select(mean, total).first()
    assert tuple(r) == (2.0, 4.0)
    feature = spark.createDataFrame([(7, -76.5, 44.2, None)], "id long, lon double, lat double, bus string")
    doc = json.loads(feature.select(columns.point_features(feature, "lon", "lat", "id", ["bus"])).first()[0])
    assert doc["geometry"]["coordinates"] == [-76.5, 44.2] and doc["properties"] == {"bus": None}
