"""Scalar column transforms used across the jobs, all built-in expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.geo import parse_lat_lon
from kestrel.functions.timeparse import clock_hour


def normalize_text(df: DataFrame, cols: Sequence[str], upper: bool = True, trim: bool = True) -> DataFrame:
    """Upper-case and trim string columns."""
    out = {}
    for c in cols:
        e = F.col(c)
        e = F.upper(e) if upper else e
        out[c] = F.trim(e) if trim else e
    return df.withColumns(out)


def prefix_flag(col: Column, prefix: str) -> Column:
    """1 when the text starts with the prefix, else 0 (null gives 0)."""
    return F.when(F.coalesce(col.startswith(prefix), F.lit(False)), 1).otherwise(0)


def split_coordinates(df: DataFrame, col: str, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """"lat,lon" text to two doubles; malformed text gives nulls."""
    la, lo = parse_lat_lon(F.col(col))
    return df.withColumns({lat: la, lon: lo})


def time_parts(df: DataFrame, date_col: str, time_col: str) -> DataFrame:
    """Calendar date and hour of day from date and clock text."""
    return df.withColumns({"date": F.to_date(F.col(date_col)), "hour": clock_hour(F.col(time_col))})


def days_before(ts: Column, latest: Column) -> Column:
    """Whole elapsed 24-hour days from ``ts`` to ``latest`` (not calendar-boundary days)."""
    return F.extract(F.lit("DAY"), latest - ts).cast("int")


def row_stats(cols: Sequence[str]) -> tuple[Column, Column]:
    """(mean, sum) across columns, skipping nulls."""
    values = F.array_compact(F.array(*[F.col(c).cast("double") for c in cols]))
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    return F.try_divide(total, F.size(values).cast("double")), total


def indicator(condition: Column) -> Column:
    """0/1 flag; an unknown condition gives 0."""
    return F.when(F.coalesce(condition, F.lit(False)), 1).otherwise(0)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast named columns to Spark type names (string, int, double, ...)."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def nullify(df: DataFrame, sentinels: Sequence[str] = ("?",), infinite: bool = True) -> DataFrame:
    """Sentinel text becomes null in string columns; ±infinity and NaN become null in double columns."""
    out = {}
    for f in df.schema:
        t = f.dataType.simpleString()
        if t == "string":
            out[f.name] = F.when(F.col(f.name).isin(list(sentinels)), F.lit(None)).otherwise(F.col(f.name))
        elif infinite and t in ("double", "float"):
            c = F.col(f.name)
            out[f.name] = F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None)).otherwise(c)
    return df.withColumns(out)


def fill_missing(df: DataFrame, cols: Sequence[str], value) -> DataFrame:
    """Fill nulls of the named columns with a constant."""
    return df.na.fill(value, subset=list(cols))


def collapse_rare(df: DataFrame, col: str, keep: Sequence[str] | None = None, min_count: int | None = None,
                  other: str = "Other") -> DataFrame:
    """Values outside a keep list, or with no more than ``min_count`` rows, become ``other``."""
    if keep is None:
        frequent = [r[0] for r in df.groupBy(col).count().where(F.col("count") > min_count).select(col).collect()]
        keep = frequent
    return df.withColumn(col, F.when(F.col(col).isin(list(keep)), F.col(col)).otherwise(F.lit(other)))


def one_hot(df: DataFrame, cols: Sequence[str], drop_first: bool = True, max_levels: int = 1000) -> DataFrame:
    """A 0/1 column ``<col>_<level>`` per sorted level (first dropped); null gives all zeros."""
    flags = {}
    for c in cols:
        levels = sorted((r[0] for r in df.select(c).where(F.col(c).isNotNull()).distinct()
                         .limit(max_levels + 1).collect()), key=lambda v: str(v).encode("utf-8"))
        if len(levels) > max_levels:
            raise ValueError(f"{c} has more than {max_levels} levels")
        for v in levels[1:] if drop_first else levels:
            flags[f"{c}_{v}"] = F.when(F.col(c) == F.lit(v), 1).otherwise(0)
    return df.withColumns(flags)


def point_features(df: DataFrame, lon: str, lat: str, id_col: str, props: Sequence[str]) -> Column:
    """GeoJSON Point feature text per row, nulls kept as JSON null."""
    return F.to_json(F.struct(
        F.lit("Feature").alias("type"), F.col(id_col).alias("id"),
        F.struct(F.lit("Point").alias("type"), F.array(lon, lat).alias("coordinates")).alias("geometry"),
        F.struct(*props).alias("properties")), {"ignoreNullFields": "false"})
