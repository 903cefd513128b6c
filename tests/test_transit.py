"""Boardings counts, density and route overlap against reference SQL."""

from __future__ import annotations

import os

import pytest
from helpers import assert_matches_sql
from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.functions.timeparse import clock_hour
from kestrel.operators.windows import positions_within
from kestrel.plans import transit


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", ["daily_riders", "route_frequency", "hourly_demand", "boarding_density",
                                  "route_redundancy", "route_daily_peaks"])
def test_transit_queries_match_sql(spark, tables, name):
    assert_matches_sql(getattr(transit, name)(spark, tables), getattr(transit, name.upper() + "_SQL"), tables,
                       tol=1e-7)


def test_positions_equal_window_positions(spark):
    # One hot group holding most rows, small groups, null keys and null order values.
    rows = [(None if i % 97 == 0 else i * 7919 % 100003, i, None if i % 11 == 0 else "hot" if i % 4 else f"g{i % 5}")
            for i in range(4000)]
    df = spark.createDataFrame(rows, "v long, id long, grp string")
    expected = df.withColumn("position", F.row_number().over(Window.partitionBy("grp").orderBy("v", "id")).cast("long"))
    found = positions_within(df, ["grp"], ["v", "id"], buckets=16)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    assert positions_within(df.limit(0), ["grp"], "id").count() == 0


def test_clock_text_ends_where_it_ends(spark):
    rows = spark.createDataFrame([("08:15:00",), ("08:15:00\n",), ("24:00:00",), (None,)], "t string")
    assert [r[0] for r in rows.select(clock_hour(F.col("t"))).collect()] == [8, None, None, None]
