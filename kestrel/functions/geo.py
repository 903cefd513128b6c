"""Geographic column expressions: bounding boxes, point parsing and great-circle distance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used for haversine distances.
EARTH_RADIUS_KM = 6371.0088


@dataclass(frozen=True)
class Box:
    """Open latitude/longitude bounds; a side left as None is unbounded."""
    lat_min: float | None = None
    lat_max: float | None = None
    lon_min: float | None = None
    lon_max: float | None = None


# The city service area: 44 < latitude < 45 and -77 < longitude < -76.
CITY_BOX = Box(44.0, 45.0, -77.0, -76.0)


def inside_box(lat: Column, lon: Column, box: Box = CITY_BOX) -> Column:
    """Strictly inside the bounds. Null coordinates give null, which a filter treats as outside; the
    plain comparisons push down into Parquet scans. Use ``inside_box_flag`` for a never-null value."""
    cond = lat.isNotNull() & lon.isNotNull()
    if box.lat_min is not None:
        cond = cond & (lat > F.lit(box.lat_min))
    if box.lat_max is not None:
        cond = cond & (lat < F.lit(box.lat_max))
    if box.lon_min is not None:
        cond = cond & (lon > F.lit(box.lon_min))
    if box.lon_max is not None:
        cond = cond & (lon < F.lit(box.lon_max))
    return cond


def inside_box_flag(lat: Column, lon: Column, box: Box = CITY_BOX) -> Column:
    """``inside_box`` as a never-null boolean."""
    return F.coalesce(inside_box(lat, lon, box), F.lit(False))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in kilometres between two points given in degrees."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    return F.lit(2 * radius_km) * F.asin(F.sqrt(a))


# Two finite decimals separated by one comma, latitude first, e.g. "44.2312,-76.4860".
LAT_LON_TEXT = r"^([+-]?[0-9]+(\.[0-9]+)?),([+-]?[0-9]+(\.[0-9]+)?)\z"


def parse_lat_lon(text: Column) -> tuple[Column, Column]:
    """(latitude, longitude) from "lat,lon" text; anything else gives nulls."""
    ok = F.coalesce(text.rlike(LAT_LON_TEXT), F.lit(False))
    lat = F.when(ok, F.regexp_extract(text, LAT_LON_TEXT, 1).cast("double"))
    lon = F.when(ok, F.regexp_extract(text, LAT_LON_TEXT, 3).cast("double"))
    return lat, lon
