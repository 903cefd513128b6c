"""Neighbourhood zones, driveways and the hub: commute distances, zone assignment, bus fleet and CO2.

A driveway is a commuter origin when its status is exactly 'ACTIVE' and its point text is two finite
decimals "lat,lon". Each point belongs to the first zone (by zone_id) containing it; points in no zone
are ignored by the zone totals. Distances are haversine kilometres times a road-detour factor.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.geo import haversine_km, inside_box, parse_lat_lon
from kestrel.operators.spatial import outer_vertex_centroid, parse_geometry, points_in_zones
from kestrel.sources.tables import read_table


@dataclass(frozen=True)
class CommuteModel:
    """Constants of the commute comparison; every one is a parameter."""
    hub_lat: float = 44.39
    hub_lon: float = -76.60
    detour: float = 1.3
    bus_capacity: int = 76
    car_km_per_litre: float = 11.286
    bus_km_per_litre: float = 1.4878
    car_kg_co2_per_litre: float = 2.29
    bus_kg_co2_per_litre: float = 2.66


DEFAULT_MODEL = CommuteModel()


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone rows with typed MultiPolygon ``parts`` parsed from the geometry text."""
    table = read_table(spark, tables_dir, "neighbourhoods")
    kind, parts = parse_geometry(F.col("geometry"))
    return table.select("zone_id", "name", kind.alias("geometry_type"), parts.alias("parts"))


def active_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active driveways with a well-formed point: driveway_id, lat, lon."""
    lat, lon = parse_lat_lon(F.col("geo_point_2d"))
    return (read_table(spark, tables_dir, "driveways")
            .where(F.col("status") == "ACTIVE")
            .select("driveway_id", lat.alias("lat"), lon.alias("lon"))
            .where(F.col("lat").isNotNull() & F.col("lon").isNotNull()))


def _hub_km(lat, lon, model: CommuteModel):
    return haversine_km(lat, lon, F.lit(model.hub_lat), F.lit(model.hub_lon)) * F.lit(model.detour)


def driveway_hub_distance(spark: SparkSession, tables_dir: str, model: CommuteModel = DEFAULT_MODEL) -> DataFrame:
    """Detour-adjusted kilometres from every active driveway to the hub."""
    return active_points(spark, tables_dir).select(
        "driveway_id", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
        _hub_km(F.col("lat"), F.col("lon"), model).alias("km"))


def driveway_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First containing zone of each active driveway and how many zones contain it."""
    hits = points_in_zones(active_points(spark, tables_dir), zones(spark, tables_dir))
    return hits.groupBy("driveway_id").agg(F.min("zone_id").alias("zone_id"),
                                           F.count(F.lit(1)).cast("int").alias("zones_containing"))


def zone_ridership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boardings and routes per zone, and boardings per resident; zones without boardings are in it.

    Taps are counted by coordinates and route first, so a busy stop is tested against the zones once.
    """
    taps = read_table(spark, tables_dir, "boardings").select("tap_id", "route", "latitude", "longitude")
    stops = (taps.where(inside_box(F.col("latitude"), F.col("longitude"))).dropDuplicates(["tap_id"])
             .groupBy("latitude", "longitude", "route").agg(F.count(F.lit(1)).alias("taps")))
    known = zones(spark, tables_dir).where(F.col("parts").isNotNull())
    first = (points_in_zones(stops, known, "longitude", "latitude").groupBy("latitude", "longitude", "route", "taps")
             .agg(F.min("zone_id").alias("zone_id")))
    totals = first.groupBy("zone_id").agg(F.sum("taps").alias("taps"), F.count_distinct("route").alias("routes"))
    people = read_table(spark, tables_dir, "neighbourhoods").select("zone_id", "population")
    found = known.select("zone_id", "name").join(people, "zone_id").join(totals, "zone_id", "left").fillna(0, ["taps", "routes"])
    return found.select("zone_id", "name", "population", "taps", "routes",
                        F.when(F.col("population") != 0, F.col("taps") / F.col("population")).alias("taps_per_resident"))


def zone_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex-mean centre of each zone with geometry."""
    z = zones(spark, tables_dir).where(F.col("parts").isNotNull())
    lon, lat = outer_vertex_centroid(F.col("parts"))
    return z.select("zone_id", "name", lon.alias("centroid_lon"), lat.alias("centroid_lat"))


def zone_commute_totals(spark: SparkSession, tables_dir: str, model: CommuteModel = DEFAULT_MODEL) -> DataFrame:
    """Per zone with geometry: assigned active driveways and their round-trip car kilometres."""
    assigned = (driveway_zones(spark, tables_dir)
                .join(active_points(spark, tables_dir), "driveway_id")
                .groupBy("zone_id")
                .agg(F.count(F.lit(1)).alias("driveways"),
                     F.sum(F.lit(2.0) * _hub_km(F.col("lat"), F.col("lon"), model)).alias("car_km")))
    # Zones are a small dimension table; the left join keeps empty zones with zeros.
    return (zones(spark, tables_dir).where(F.col("parts").isNotNull()).select("zone_id", "name")
            .join(assigned, "zone_id", "left")
            .select("zone_id", "name", F.coalesce("driveways", F.lit(0)).cast("bigint").alias("driveways"),
                    F.coalesce("car_km", F.lit(0.0)).alias("car_km")))


def _fleet(spark: SparkSession, tables_dir: str, model: CommuteModel) -> DataFrame:
    totals = zone_commute_totals(spark, tables_dir, model)
    centres = zone_centroids(spark, tables_dir).select("zone_id", "centroid_lon", "centroid_lat")
    buses = F.ceil(F.col("driveways") * 2 / F.lit(model.bus_capacity)).cast("bigint")
    return (totals.join(centres, "zone_id")
            .withColumn("buses", buses)
            .withColumn("bus_km", F.col("buses") * _hub_km(F.col("centroid_lat"), F.col("centroid_lon"), model)))


def fleet_plan(spark: SparkSession, tables_dir: str, model: CommuteModel = DEFAULT_MODEL) -> DataFrame:
    """Per zone: buses for twice the driveways at the bus capacity, their kilometres and route line."""
    route = F.array(F.array("centroid_lon", "centroid_lat"), F.array(F.lit(model.hub_lon), F.lit(model.hub_lat)))
    return _fleet(spark, tables_dir, model).select("zone_id", "driveways", "buses", "bus_km", route.alias("route"))


def commute_emissions(spark: SparkSession, tables_dir: str, model: CommuteModel = DEFAULT_MODEL) -> DataFrame:
    """Fuel and CO2 of car commutes versus buses, per zone and a final all-zone row (zone_id null)."""
    per_zone = _fleet(spark, tables_dir, model).select(
        "zone_id", "driveways", "car_km", "buses", "bus_km",
        (F.lit(2.0) * F.col("car_km") / F.lit(model.car_km_per_litre)).alias("car_litres"),
        (F.lit(2.0) * F.col("bus_km") / F.lit(model.bus_km_per_litre)).alias("bus_litres"))
    per_zone = per_zone.select(
        "*", (F.col("car_litres") * F.lit(model.car_kg_co2_per_litre)).alias("car_kg_co2"),
        (F.col("bus_litres") * F.lit(model.bus_kg_co2_per_litre)).alias("bus_kg_co2"))
    measures = ["driveways", "car_km", "buses", "bus_km", "car_litres", "bus_litres", "car_kg_co2", "bus_kg_co2"]
    total = per_zone.agg(*[F.sum(c).alias(c) for c in measures]).select(
        F.lit(None).cast("int").alias("zone_id"), *measures)
    return per_zone.unionByName(total)


def write_commute_emissions(spark: SparkSession, tables_dir: str, output_dir: str,
                            model: CommuteModel = DEFAULT_MODEL) -> None:
    """Save the per-zone table and the all-zone totals as two Parquet tables."""
    result = commute_emissions(spark, tables_dir, model).cache()
    result.where(F.col("zone_id").isNotNull()).write.mode("overwrite").parquet(os.path.join(output_dir, "zones"))
    result.where(F.col("zone_id").isNull()).write.mode("overwrite").parquet(os.path.join(output_dir, "totals"))
    result.unpersist()


def neighbourhood_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone row with its geometry as a typed MultiPolygon (Polygon lifted to one part)."""
    return zones(spark, tables_dir).select("zone_id", "name", "geometry_type",
                                           F.col("parts").alias("coordinates"))


def write_neighbourhood_geojson(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write one GeoJSON FeatureCollection with a feature per zone, in zone_id order.

    Zones are a small dimension table, so the collection is assembled in a single task.
    """
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"), F.col("zone_id").alias("id"),
        F.when(F.col("coordinates").isNotNull(),
               F.struct(F.col("geometry_type").alias("type"), F.col("coordinates"))).alias("geometry"),
        F.struct("zone_id", "name").alias("properties")), {"ignoreNullFields": "false"})
    features = neighbourhood_features(spark, tables_dir).select("zone_id", feature.alias("feature"))
    collection = features.agg(F.concat(
        F.lit('{"type":"FeatureCollection","features":['),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("zone_id", "feature"))),
                                 lambda s: s["feature"]), ","),
        F.lit("]}")).alias("value"))
    collection.coalesce(1).write.mode("overwrite").text(path)


def read_geojson_features(spark: SparkSession, path: str) -> DataFrame:
    """FeatureCollection files to one row per feature, keeping feature order within each file."""
    doc = spark.read.option("multiLine", True).json(path)
    return doc.select(F.posexplode("features").alias("feature_index", "feature")).select("feature_index", "feature.*")


_POINTS_SQL = """
pts AS (
  SELECT driveway_id, CAST(split_part(geo_point_2d, ',', 1) AS DOUBLE) AS lat,
         CAST(split_part(geo_point_2d, ',', 2) AS DOUBLE) AS lon
  FROM driveways
  WHERE status = 'ACTIVE' AND regexp_full_match(geo_point_2d, '[+-]?[0-9]+(\\.[0-9]+)?,[+-]?[0-9]+(\\.[0-9]+)?')
)"""

_ZONES_SQL = """
z AS (
  SELECT zone_id, name,
    CASE json_extract_string(geometry, '$.type')
      WHEN 'Polygon' THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
      WHEN 'MultiPolygon' THEN CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][])
    END AS parts
  FROM neighbourhoods
), zp AS (SELECT zone_id, name, parts FROM z WHERE parts IS NOT NULL),
rings AS (
  SELECT zone_id, p.pi, r.ri, r.ring FROM zp,
    LATERAL (SELECT unnest(generate_series(1, len(parts))) AS pi) p,
    LATERAL (SELECT unnest(generate_series(1, len(parts[p.pi]))) AS ri, parts[p.pi][ri] AS ring) r
), edges AS (
  SELECT zone_id, pi, ri, ring[k - 1][1] AS x1, ring[k - 1][2] AS y1, ring[k][1] AS x2, ring[k][2] AS y2
  FROM rings, LATERAL (SELECT unnest(generate_series(2, len(ring))) AS k)
), ring_tests AS (
  SELECT p.driveway_id, e.zone_id, e.pi, e.ri,
         sum(CASE WHEN (e.y1 > p.lat) <> (e.y2 > p.lat)
                   AND p.lon < (e.x2 - e.x1) * (p.lat - e.y1) / (e.y2 - e.y1) + e.x1 THEN 1 ELSE 0 END) AS crossings,
         bool_or((e.x2 - e.x1) * (p.lat - e.y1) = (e.y2 - e.y1) * (p.lon - e.x1)
                 AND p.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND p.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
  FROM pts p, edges e GROUP BY ALL
), part_tests AS (
  SELECT driveway_id, zone_id, pi,
         bool_or(ri = 1 AND (on_edge OR crossings % 2 = 1)) AS in_outer,
         bool_or(ri > 1 AND NOT on_edge AND crossings % 2 = 1) AS in_hole
  FROM ring_tests GROUP BY ALL
), hits AS (
  SELECT DISTINCT driveway_id, zone_id FROM part_tests WHERE in_outer AND NOT in_hole
), assigned AS (
  SELECT driveway_id, min(zone_id) AS zone_id, count(*)::INT AS zones_containing FROM hits GROUP BY driveway_id
), centres AS (
  SELECT zone_id, avg(v[1]) AS centroid_lon, avg(v[2]) AS centroid_lat
  FROM (SELECT zone_id, unnest(flatten(list_transform(parts, lambda p: p[1][1:len(p[1]) - 1]))) AS v FROM zp)
  GROUP BY zone_id
)"""


def _hub_km_sql(lat: str, lon: str) -> str:
    return (f"2 * 6371.0088 * asin(sqrt(pow(sin(radians(44.39 - {lat}) / 2), 2) + cos(radians({lat})) "
            f"* cos(radians(44.39)) * pow(sin(radians(-76.6 - {lon}) / 2), 2))) * 1.3")


DRIVEWAY_HUB_DISTANCE_SQL = f"""WITH {_POINTS_SQL}
SELECT driveway_id, lat AS latitude, lon AS longitude, {_hub_km_sql('lat', 'lon')} AS km FROM pts"""

DRIVEWAY_ZONES_SQL = f"WITH {_POINTS_SQL}, {_ZONES_SQL} SELECT driveway_id, zone_id, zones_containing FROM assigned"

ZONE_RIDERSHIP_SQL = f"""WITH taps AS (
  SELECT DISTINCT ON (tap_id) tap_id, route, latitude, longitude FROM boardings
  WHERE latitude > 44 AND latitude < 45 AND longitude > -77 AND longitude < -76
), pts AS (SELECT tap_id AS driveway_id, latitude AS lat, longitude AS lon FROM taps), {_ZONES_SQL},
totals AS (SELECT zone_id, count(*) AS taps, count(DISTINCT route) AS routes
           FROM assigned JOIN taps ON tap_id = driveway_id GROUP BY zone_id)
SELECT zone_id, name, n.population, coalesce(taps, 0) AS taps, coalesce(routes, 0) AS routes,
       CASE WHEN n.population <> 0 THEN coalesce(taps, 0) / n.population END AS taps_per_resident
FROM zp JOIN (SELECT zone_id, population FROM neighbourhoods) n USING (zone_id) LEFT JOIN totals USING (zone_id)"""

ZONE_CENTROIDS_SQL = f"""WITH {_POINTS_SQL}, {_ZONES_SQL}
SELECT zp.zone_id, zp.name, centroid_lon, centroid_lat FROM zp JOIN centres USING (zone_id)"""

ZONE_COMMUTE_TOTALS_SQL = f"""WITH {_POINTS_SQL}, {_ZONES_SQL},
per_zone AS (SELECT a.zone_id, count(*) AS driveways, sum(2 * {_hub_km_sql('p.lat', 'p.lon')}) AS car_km
             FROM assigned a JOIN pts p USING (driveway_id) GROUP BY a.zone_id)
SELECT zp.zone_id, zp.name, coalesce(driveways, 0)::BIGINT AS driveways, coalesce(car_km, 0.0) AS car_km
FROM zp LEFT JOIN per_zone USING (zone_id)"""

FLEET_PLAN_SQL = f"""WITH t AS ({ZONE_COMMUTE_TOTALS_SQL}),
c AS ({ZONE_CENTROIDS_SQL})
SELECT t.zone_id, t.driveways, ceil(t.driveways * 2 / 76)::BIGINT AS buses,
       ceil(t.driveways * 2 / 76) * {_hub_km_sql('c.centroid_lat', 'c.centroid_lon')} AS bus_km,
       [[c.centroid_lon, c.centroid_lat], [-76.6, 44.39]] AS route
FROM t JOIN c USING (zone_id)"""

COMMUTE_EMISSIONS_SQL = f"""WITH t AS ({ZONE_COMMUTE_TOTALS_SQL}), c AS ({ZONE_CENTROIDS_SQL}),
f AS (SELECT t.zone_id, t.driveways, t.car_km, ceil(t.driveways * 2 / 76)::BIGINT AS buses,
             ceil(t.driveways * 2 / 76) * {_hub_km_sql('c.centroid_lat', 'c.centroid_lon')} AS bus_km
      FROM t JOIN c USING (zone_id)),
g AS (SELECT *, 2 * car_km / 11.286 AS car_litres, 2 * bus_km / 1.4878 AS bus_litres FROM f),
h AS (SELECT *, car_litres * 2.29 AS car_kg_co2, bus_litres * 2.66 AS bus_kg_co2 FROM g)
SELECT zone_id, driveways, car_km, buses, bus_km, car_litres, bus_litres, car_kg_co2, bus_kg_co2 FROM h
UNION ALL
SELECT NULL, sum(driveways)::BIGINT, sum(car_km), sum(buses)::BIGINT, sum(bus_km), sum(car_litres),
       sum(bus_litres), sum(car_kg_co2), sum(bus_kg_co2) FROM h"""

NEIGHBOURHOOD_FEATURES_SQL = f"""WITH {_POINTS_SQL}, {_ZONES_SQL}
SELECT zone_id, name, CASE WHEN parts IS NOT NULL THEN 'MultiPolygon' END AS geometry_type, parts AS coordinates
FROM z"""
