"""Zone parsing, point-in-zone assignment and the commute model against reference SQL."""

from __future__ import annotations

import json
import os

import pytest
from helpers import assert_matches_sql

from kestrel.functions.geo import haversine_km
from kestrel.operators.spatial import contains_expr, parse_geometry
from kestrel.plans import geography


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name, sql", [
    ("driveway_hub_distance", geography.DRIVEWAY_HUB_DISTANCE_SQL),
    ("driveway_zones", geography.DRIVEWAY_ZONES_SQL),
    ("zone_centroids", geography.ZONE_CENTROIDS_SQL),
    ("zone_commute_totals", geography.ZONE_COMMUTE_TOTALS_SQL),
    ("fleet_plan", geography.FLEET_PLAN_SQL),
    ("commute_emissions", geography.COMMUTE_EMISSIONS_SQL),
    ("neighbourhood_features", geography.NEIGHBOURHOOD_FEATURES_SQL),
])
def test_geography_matches_sql(spark, tables, name, sql):
    assert_matches_sql(getattr(geography, name)(spark, tables), sql, tables, tol=1e-7)


def test_containment_boundary_and_holes(spark):
    square = [[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [2, 1], [2, 2], [1, 2], [1, 1]]]
    island = [[[10, 10], [11, 10], [11, 11], [10, 10]]]
    geometry = json.dumps({"type": "MultiPolygon", "coordinates": [square, island]})
    points = [(3.0, 3.0, True), (0.0, 2.0, True), (4.0, 4.0, True), (1.5, 1.5, False), (1.0, 1.5, True),
              (5.0, 1.0, False), (10.5, 10.2, True), (10.2, 10.5, False), (None, 1.0, False)]
    df = spark.createDataFrame([(geometry, x, y, want) for x, y, want in points],
                               "geometry string, px double, py double, want boolean")
    _, parts = parse_geometry(df["geometry"])
    got = df.withColumn("parts", parts).select("want", contains_expr().alias("got")).collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]


def test_haversine_one_degree(spark):
    row = spark.range(1).select(haversine_km(*[__import__("pyspark.sql.functions", fromlist=["lit"]).lit(v)
                                               for v in (0.0, 0.0, 0.0, 1.0)]).alias("d")).first()
    assert abs(row["d"] - 111.195) < 1e-3


def test_neighbourhood_geojson_round_trip(spark, tables, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("zones") / "geojson")
    geography.write_neighbourhood_geojson(spark, tables, out)
    features = geography.read_geojson_features(spark, out).orderBy("feature_index").collect()
    expected = geography.neighbourhood_features(spark, tables).orderBy("zone_id").collect()
    assert [f["id"] for f in features] == [e["zone_id"] for e in expected]
    for f, e in zip(features, expected):
        coords = f["geometry"]["coordinates"] if f["geometry"] is not None else None
        assert coords == e["coordinates"]


def test_commute_emissions_written_as_zone_and_total_tables(spark, tables, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("emissions"))
    geography.write_commute_emissions(spark, tables, out)
    zones = spark.read.parquet(os.path.join(out, "zones"))
    totals = spark.read.parquet(os.path.join(out, "totals")).collect()
    assert len(totals) == 1
    assert totals[0]["driveways"] == zones.agg({"driveways": "sum"}).first()[0]
