"""Order-dependent operators that stay distributed: positions within groups and trailing means.

A window partitioned only by a group key puts a whole group in one task, which fails when one key
holds a large share of the rows. ``positions_within`` ranks rows inside fixed ranges of the order
column instead and adds each range's starting offset, so no task sees more than one range of one group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ranges(df: DataFrame, order: Column, name: str, buckets: int) -> DataFrame:
    """Add ``name``: the approximately equal range of ``order`` (as a double) that a row is in, -1 for null."""
    keyed = df.withColumn("__order", order.cast("double"))
    cuts = keyed.agg(F.percentile_approx("__order", [i / buckets for i in range(1, buckets)], 4 * buckets)).first()[0]
    if not cuts:
        return keyed.withColumn(name, F.lit(-1.0)).drop("__order")
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    found = Bucketizer(splits=splits, inputCol="__order", outputCol=name, handleInvalid="keep").transform(keyed)
    return found.withColumn(name, F.when(F.col("__order").isNull(), -1.0).otherwise(F.col(name))).drop("__order")


def positions_within(df: DataFrame, by: Sequence[str], order_by: str | Sequence[str], name: str = "position",
                     range_col: str | None = None, buckets: int = 64) -> DataFrame:
    """Add 1-based ``name`` = rank (a long) of each row within ``by`` by ascending ``order_by``, nulls first.

    Rows are ranked inside approximately equal ranges of ``range_col`` (a numeric column that never decreases
    along the order, by default the first order column) and shifted by each (group, range) starting offset, from a
    table with one row per group and range. Rows with null keys form a group; every row is kept.
    """
    by = list(by)
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    ranged = _ranges(df, F.col(range_col or order[0]), "__range", buckets)
    sizes = ranged.groupBy(*by, "__range").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    keys = [*by, "__range"]
    offsets = sizes.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
                           F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)])
    return local.join(offsets, same).select(*df.columns, (F.col("__offset") + F.col("__local")).alias(name))


def trailing_mean(col: Column | str, n: int, by: Sequence[str], order_by: Sequence[str]) -> Column:
    """Mean of the previous ``n`` rows in the group, current row excluded; null unless all n exist."""
    c = F.col(col) if isinstance(col, str) else col
    w = Window.partitionBy(*by).orderBy(*order_by).rowsBetween(-n, -1)
    return F.when(F.count(c).over(w) == n, F.avg(c).over(w))


def cumulative_sums(df: DataFrame, order_col: str, cols: Sequence[str], descending: bool = False,
                    buckets: int = 64) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over rows up to and including this one in ``order_col`` order.

    ``order_col`` must be unique (for example the keys of a grouped table). Rows are summed within ranges of the
    order column, and each range's starting offset is added.
    """
    cols = list(cols)
    key = F.col(order_col).cast("double")
    key = -key if descending else key
    bucketed = _ranges(df.withColumn("__key", key), F.col("__key"), "__range", buckets)
    totals = bucketed.groupBy("__range").agg(*[F.sum(c).alias(f"__t_{c}") for c in cols])
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__range", *[F.coalesce(F.sum(f"__t_{c}").over(before), F.lit(0)).alias(f"__o_{c}")
                                         for c in cols])
    within = Window.partitionBy("__range").orderBy("__key").rowsBetween(Window.unboundedPreceding, 0)
    return (bucketed.select("*", *[F.sum(c).over(within).alias(f"__w_{c}") for c in cols])
            .join(F.broadcast(offsets), "__range")
            .select(*df.columns, *[(F.col(f"__o_{c}") + F.col(f"__w_{c}")).alias(f"cum_{c}") for c in cols]))


def align_sequences(df: DataFrame, key: str, order_col: str, cols: Sequence[str], max_keys: int = 2000) -> DataFrame:
    """Put each key's i-th observation (by ``order_col``) on row i, one column per key and measure.

    Columns are named ``<key>_<measure>``; shorter sequences are padded with nulls and no sequence
    is cut. Positions come from ``positions_within``, so a long sequence is never ranked in one task.
    """
    keys = sorted(r[0] for r in df.select(key).where(F.col(key).isNotNull()).distinct().limit(max_keys + 1).collect())
    if len(keys) > max_keys:
        raise ValueError(f"more than {max_keys} values of {key}")
    positioned = positions_within(df.where(F.col(key).isNotNull()), [key], order_col)
    wide = positioned.groupBy("position").pivot(key, keys).agg(*[F.first(c).alias(c) for c in cols])
    if len(cols) == 1:
        wide = wide.select("position", *[F.col(f"`{k}`").alias(f"{k}_{cols[0]}") for k in keys])
    return wide
