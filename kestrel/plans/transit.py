"""Bus boardings (fare-card taps): ridership counts, demand by hour, heat-map density, route overlap.

"Cleaned" taps lie strictly inside the city box; failed GPS reads (0, 0), far-away points and null
coordinates fail. Daily and per-route counts deliberately use the raw rows, before any cleaning.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.geo import CITY_BOX, Box, inside_box
from kestrel.functions.timeparse import clock_hour
from kestrel.operators.correlation import pairwise_correlation
from kestrel.operators.windows import positions_within
from kestrel.session import materialize
from kestrel.sources.tables import read_table

MAX_ROUTES = 2000


def cleaned_taps(taps: DataFrame, box: Box = CITY_BOX) -> DataFrame:
    """Taps strictly inside the box; repeats are kept."""
    return taps.where(inside_box(F.col("latitude"), F.col("longitude"), box))


def daily_riders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service day, the number of raw tap records with a value in each column."""
    taps = read_table(spark, tables_dir, "boardings")
    others = [c for c in taps.columns if c != "service_date"]
    return (taps.where(F.col("service_date").isNotNull()).groupBy("service_date")
            .agg(*[F.count(c).alias(c) for c in others]))


def route_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tap records per route, busiest first (rank 1), ties by route number."""
    taps = read_table(spark, tables_dir, "boardings").where(F.col("route").isNotNull())
    per_route = taps.groupBy("route").agg(F.count(F.lit(1)).alias("num_passengers"))
    # One row per route: the ranking window runs over the small aggregated table only.
    rank = F.row_number().over(Window.orderBy(F.desc("num_passengers"), F.asc("route")))
    return per_route.withColumn("rank", rank.cast("int"))


def hourly_demand(spark: SparkSession, tables_dir: str, routes: Sequence[int] = (13, 8)) -> DataFrame:
    """Cleaned taps per hour of day on the chosen routes together; malformed clock text is left out."""
    taps = cleaned_taps(read_table(spark, tables_dir, "boardings").where(F.col("route").isin(list(routes))))
    hours = taps.select(clock_hour(F.col("tap_time")).alias("hour")).where(F.col("hour").isNotNull())
    return hours.groupBy("hour").agg(F.count(F.lit(1)).alias("num_passengers"))


def route_daily_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest hour of every route on every service day, the earliest on ties, with its taps and the day's."""
    taps = cleaned_taps(read_table(spark, tables_dir, "boardings")).dropDuplicates(["tap_id"])
    hours = (taps.select("route", "service_date", clock_hour(F.col("tap_time")).alias("hour")).where("route is not null and hour is not null")
             .groupBy("route", "service_date", "hour").agg(F.count(F.lit(1)).alias("n")))
    busiest = F.max(F.struct("n", (-F.col("hour")).alias("earlier"))).alias("top")
    return hours.groupBy("route", "service_date").agg(busiest, F.sum("n").alias("taps")).select(
        "route", "service_date", (-F.col("top.earlier")).alias("peak_hour"), F.col("top.n").alias("peak_taps"), "taps")


ROUTE_DAILY_PEAKS_SQL = """
WITH taps AS (SELECT DISTINCT ON (tap_id) * FROM boardings WHERE latitude > 44 AND latitude < 45 AND longitude > -77
    AND longitude < -76),
hours AS (SELECT route, service_date, CAST(substr(tap_time, 1, 2) AS INT) AS hour, count(*) AS n FROM taps
    WHERE route IS NOT NULL AND regexp_full_match(tap_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') GROUP BY ALL)
SELECT route, service_date, first(hour ORDER BY n DESC, hour) AS peak_hour, max(n) AS peak_taps,
  CAST(sum(n) AS BIGINT) AS taps FROM hours GROUP BY route, service_date"""


def boarding_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned taps per exact (latitude, longitude): the table behind a boarding heat map."""
    taps = cleaned_taps(read_table(spark, tables_dir, "boardings"))
    return taps.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("taps"))


def route_redundancy(spark: SparkSession, tables_dir: str, max_positions: int | None = None) -> DataFrame:
    """Pearson r between the i-th cleaned coordinates of every pair of route series.

    A route's i-th observation is its i-th distinct cleaned tap by tap_id. Positions are ranked within
    tap_id ranges (a busy route is not one task), the series are pivoted to one row per position, and
    all pair statistics are aggregates over that table, so no pair of rows is ever materialised.
    ``max_positions`` optionally cuts every series at a common length.
    """
    taps = (cleaned_taps(read_table(spark, tables_dir, "boardings")).where(F.col("route").isNotNull())
            .select("tap_id", "route", "latitude", "longitude").dropDuplicates(["tap_id"]))
    positioned = positions_within(taps, ["route"], "tap_id")
    if max_positions:
        positioned = positioned.where(F.col("position") <= max_positions)
    routes = sorted(r["route"] for r in positioned.select("route").distinct().limit(MAX_ROUTES + 1).collect())
    if len(routes) > MAX_ROUTES:
        raise ValueError(f"more than {MAX_ROUTES} routes")
    series = [f"{r}_{axis}" for r in routes for axis in ("lat", "lon")]
    wide = (positioned.groupBy("position").pivot("route", routes)
            .agg(F.first("latitude").alias("lat"), F.first("longitude").alias("lon")))
    return pairwise_correlation(materialize(wide).select(*series), series, "series_a", "series_b",
                                count_name="positions")


def tap_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One GeoJSON Point feature (JSON text) per distinct cleaned tap, keyed by tap_id."""
    taps = cleaned_taps(read_table(spark, tables_dir, "boardings")).dropDuplicates(["tap_id"])
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"), F.col("tap_id").alias("id"),
        F.struct(F.lit("Point").alias("type"), F.array("longitude", "latitude").alias("coordinates")).alias("geometry"),
        F.struct("route", "bus", F.date_format("service_date", "yyyy-MM-dd").alias("service_date"), "tap_time")
        .alias("properties")), {"ignoreNullFields": "false"})
    return taps.select("tap_id", "route", feature.alias("feature"))


def boardings_geojson_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned taps as GeoJSON Point features: tap_id and feature text."""
    return tap_features(spark, tables_dir).select("tap_id", "feature")


def write_tap_geojson(spark: SparkSession, tables_dir: str, output_dir: str) -> None:
    """Write newline-delimited features (fully parallel) and one FeatureCollection file per route.

    A route's collection is one file, so one task writes it, streaming its features in tap_id order
    with the separating commas; no route's features are gathered in memory.
    """
    features = tap_features(spark, tables_dir)
    features.select(F.col("feature").alias("value")).write.mode("overwrite").text(os.path.join(output_dir, "features"))
    first = F.row_number().over(Window.partitionBy("route").orderBy("tap_id")) == 1
    body = features.select("route", F.lit(1).alias("part"), "tap_id",
                           F.concat(F.when(first, F.lit("")).otherwise(F.lit(",")), "feature").alias("value"))
    routes = features.select("route").distinct()
    head = routes.select("route", F.lit(0).alias("part"), F.lit(None).cast("long").alias("tap_id"),
                         F.lit('{"type":"FeatureCollection","features":[').alias("value"))
    tail = routes.select("route", F.lit(2).alias("part"), F.lit(None).cast("long").alias("tap_id"),
                         F.lit("]}").alias("value"))
    lines = body.unionByName(head).unionByName(tail).repartition("route").sortWithinPartitions("route", "part", "tap_id")
    lines.select("route", "value").write.mode("overwrite").partitionBy("route").text(
        os.path.join(output_dir, "by_route"))


_CLEAN = "latitude > 44 AND latitude < 45 AND longitude > -77 AND longitude < -76"

DAILY_RIDERS_SQL = """
SELECT service_date, count(tap_id)::BIGINT AS tap_id, count(tap_time)::BIGINT AS tap_time,
       count(route)::BIGINT AS route, count(bus)::BIGINT AS bus, count(latitude)::BIGINT AS latitude,
       count(longitude)::BIGINT AS longitude, count(received_at)::BIGINT AS received_at
FROM boardings WHERE service_date IS NOT NULL GROUP BY service_date"""

ROUTE_FREQUENCY_SQL = """
SELECT route, count(*)::BIGINT AS num_passengers,
       CAST(row_number() OVER (ORDER BY count(*) DESC, route ASC) AS INT) AS rank
FROM boardings WHERE route IS NOT NULL GROUP BY route"""

HOURLY_DEMAND_SQL = f"""
SELECT CAST(substr(tap_time, 1, 2) AS INT) AS hour, count(*)::BIGINT AS num_passengers
FROM boardings WHERE {_CLEAN} AND route IN (13, 8)
  AND regexp_full_match(tap_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
GROUP BY 1"""

BOARDING_DENSITY_SQL = f"""
SELECT latitude, longitude, count(*)::BIGINT AS taps FROM boardings WHERE {_CLEAN} GROUP BY 1, 2"""

ROUTE_REDUNDANCY_SQL = f"""
WITH t AS (SELECT DISTINCT tap_id, route, latitude, longitude FROM boardings
           WHERE {_CLEAN} AND route IS NOT NULL),
p AS (SELECT route, row_number() OVER (PARTITION BY route ORDER BY tap_id) AS pos, latitude, longitude FROM t),
s AS (SELECT route, 0 AS axis, route || '_lat' AS name, pos, latitude AS v FROM p
      UNION ALL SELECT route, 1, route || '_lon', pos, longitude FROM p),
names AS (SELECT DISTINCT route, axis, name FROM s)
SELECT a.name AS series_a, b.name AS series_b, count(*)::BIGINT AS positions,
       CASE WHEN count(*) >= 2 AND var_pop(x.v) > 0 AND var_pop(y.v) > 0 THEN corr(x.v, y.v) END AS r
FROM names a JOIN names b ON a.route < b.route OR (a.route = b.route AND a.axis < b.axis)
JOIN s x ON x.name = a.name
JOIN s y ON y.name = b.name AND y.pos = x.pos
GROUP BY a.name, b.name"""

BOARDINGS_GEOJSON_EXPORT_SQL = f"""
SELECT DISTINCT ON (tap_id) tap_id,
  json_object('type', 'Feature', 'id', tap_id,
              'geometry', json_object('type', 'Point', 'coordinates', [longitude, latitude]),
              'properties', json_object('route', route, 'bus', bus, 'service_date', strftime(service_date, '%Y-%m-%d'),
                                        'tap_time', tap_time))::VARCHAR AS feature
FROM boardings WHERE {_CLEAN} ORDER BY tap_id"""

ROUTE_HOUR_STREAM_SQL = """
SELECT route, service_date, CAST(substr(tap_time, 1, 2) AS INT) AS hour, count(DISTINCT tap_id)::BIGINT AS taps
FROM boardings WHERE route IS NOT NULL AND regexp_full_match(tap_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
GROUP BY ALL"""
