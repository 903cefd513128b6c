"""Spatial operators over typed zone geometry: parsing, centroids and the point-in-zone join.

Zone geometry is a MultiPolygon ``array<array<array<array<double>>>>`` (part, ring, vertex, [lon, lat]);
ring 0 of a part is its outer boundary and later rings are holes. Containment includes the boundary
and excludes holes (a point on a hole's edge is on the boundary, hence inside).

The point-in-zone join never compares every point with every zone: each zone's bounding box is cut into
grid cells, points are equi-joined to zones on their cell, and only those candidates run the exact
ray-casting test, written with Spark's higher-order array functions so it stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MULTIPOLYGON = "array<array<array<array<double>>>>"
POLYGON = "array<array<array<double>>>"

# Largest zone-cell table broadcast to the point side; larger ones are shuffled on the cell key.
BROADCAST_CELL_LIMIT = 2_000_000


def parse_geometry(text: Column) -> tuple[Column, Column]:
    """(geometry_type, coordinates) from GeoJSON text; a Polygon becomes a one-part MultiPolygon."""
    kind = F.get_json_object(text, "$.type")
    coords = F.get_json_object(text, "$.coordinates")
    multipolygon = (F.when(kind == "Polygon", F.array(F.from_json(coords, POLYGON)))
                    .when(kind == "MultiPolygon", F.from_json(coords, MULTIPOLYGON)))
    return F.when(multipolygon.isNotNull(), F.lit("MultiPolygon")), multipolygon


def outer_vertex_centroid(parts: Column) -> tuple[Column, Column]:
    """(lon, lat) mean of the outer-ring vertices of all parts, each ring's closing vertex counted once."""
    vertices = F.flatten(F.transform(parts, lambda p: F.slice(p[0], 1, F.size(p[0]) - 1)))
    n = F.size(vertices)
    lon = F.aggregate(vertices, F.lit(0.0), lambda acc, v: acc + v[0]) / n
    lat = F.aggregate(vertices, F.lit(0.0), lambda acc, v: acc + v[1]) / n
    return lon, lat


def bounding_box(parts: Column) -> list[Column]:
    """[min lon, max lon, min lat, max lat] over the outer rings."""
    vertices = F.flatten(F.transform(parts, lambda p: p[0]))
    lons = F.transform(vertices, lambda v: v[0])
    lats = F.transform(vertices, lambda v: v[1])
    return [F.array_min(lons), F.array_max(lons), F.array_min(lats), F.array_max(lats)]


# Ray casting for one ring, as SQL over a ring ``r`` and point (px, py). An edge from vertex k-1 to k
# crosses the ray to +x when it straddles py and the crossing lies right of px; the point is on the
# boundary when it is collinear with an edge and within its extent.
_CROSSINGS = ("aggregate(sequence(2, size({r})), 0, (acc, k) -> acc + CASE WHEN "
              "(element_at({r}, k - 1)[1] > py) <> (element_at({r}, k)[1] > py) AND "
              "px < try_divide((element_at({r}, k)[0] - element_at({r}, k - 1)[0]) * (py - element_at({r}, k - 1)[1]), "
              "element_at({r}, k)[1] - element_at({r}, k - 1)[1]) + element_at({r}, k - 1)[0] "
              "THEN 1 ELSE 0 END)")
_ON_EDGE = ("exists(sequence(2, size({r})), k -> "
            "(element_at({r}, k)[0] - element_at({r}, k - 1)[0]) * (py - element_at({r}, k - 1)[1]) "
            "= (element_at({r}, k)[1] - element_at({r}, k - 1)[1]) * (px - element_at({r}, k - 1)[0]) "
            "AND px BETWEEN least(element_at({r}, k - 1)[0], element_at({r}, k)[0]) "
            "AND greatest(element_at({r}, k - 1)[0], element_at({r}, k)[0]) "
            "AND py BETWEEN least(element_at({r}, k - 1)[1], element_at({r}, k)[1]) "
            "AND greatest(element_at({r}, k - 1)[1], element_at({r}, k)[1]))")


def _in_ring(r: str) -> str:
    return f"({_ON_EDGE.format(r=r)} OR {_CROSSINGS.format(r=r)} % 2 = 1)"


def _strictly_in_ring(r: str) -> str:
    return f"(NOT {_ON_EDGE.format(r=r)} AND {_CROSSINGS.format(r=r)} % 2 = 1)"


def contains_expr() -> Column:
    """True when point (``px``, ``py``) lies in any of ``parts``: inside or on its outer ring and not
    strictly inside one of its holes."""
    part_test = (f"{_in_ring('p[0]')} AND NOT exists(slice(p, 2, greatest(size(p) - 1, 0)), h -> "
                 f"{_strictly_in_ring('h')})")
    return F.expr(f"coalesce(exists(parts, p -> {part_test}), false)")


def zone_cells(zones: DataFrame, cell: float) -> DataFrame:
    """(zone_id, cx, cy) for every grid cell touched by a zone's bounding box."""
    lon_min, lon_max, lat_min, lat_max = bounding_box(F.col("parts"))
    return (zones.where(F.col("parts").isNotNull())
            .select("zone_id",
                    F.explode(F.sequence(F.floor(lon_min / cell), F.floor(lon_max / cell))).alias("cx"),
                    F.floor(lat_min / cell).alias("cy_min"), F.floor(lat_max / cell).alias("cy_max"))
            .select("zone_id", "cx", F.explode(F.sequence("cy_min", "cy_max")).alias("cy")))


def points_in_zones(points: DataFrame, zones: DataFrame, lon: str = "lon", lat: str = "lat",
                    cell: float = 0.01) -> DataFrame:
    """Every (point row, zone_id) where the zone contains the point.

    ``zones`` needs ``zone_id`` and ``parts``. The zone-cell table is broadcast when a count proves it
    small, otherwise both sides shuffle on the cell key (adaptive execution splits a hot cell).
    """
    cells = zone_cells(zones, cell)
    if cells.limit(BROADCAST_CELL_LIMIT + 1).count() <= BROADCAST_CELL_LIMIT:
        cells = F.broadcast(cells)
    keyed = points.withColumn("cx", F.floor(F.col(lon) / cell)).withColumn("cy", F.floor(F.col(lat) / cell))
    candidates = keyed.join(cells, ["cx", "cy"]).drop("cx", "cy")
    shapes = zones.select("zone_id", "parts")
    if zones.limit(BROADCAST_CELL_LIMIT + 1).count() <= BROADCAST_CELL_LIMIT:
        shapes = F.broadcast(shapes)
    tested = (candidates.join(shapes, "zone_id")
              .withColumn("px", F.col(lon)).withColumn("py", F.col(lat)))
    return tested.where(contains_expr()).drop("parts", "px", "py")
