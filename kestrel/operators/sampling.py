"""Reproducible sampling, balancing, splits and folds, all exact in size and distributed.

Random choices use a seeded hash order, ``md5('<seed>:<id>')``, so a sample is uniform over ids,
repeatable for a seed, and reproducible in SQL. Ranks come from ``positions_within``, which never
puts a whole class or table into one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.windows import positions_within


def hash_order(seed: int | str, id_col: str) -> Column:
    """md5 hex digest of '<seed>:<id>'; sorting by it shuffles ids reproducibly."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def _hash_prefix(h: Column) -> Column:
    # The first 13 hex digits (52 bits) as an exact double never decrease along the hash order.
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double")


def hash_ranked(df: DataFrame, by: Sequence[str], id_col: str, seed: int | str, name: str = "hash_rank") -> DataFrame:
    """Add the 1-based rank of each row within ``by`` in seeded hash order of ``id_col``."""
    keyed = df.withColumn("__h", hash_order(seed, id_col)).withColumn("__hp", _hash_prefix(F.col("__h")))
    return positions_within(keyed, by, ["__h", id_col], name=name, range_col="__hp").drop("__h", "__hp")


def class_sizes(df: DataFrame, label: str, max_classes: int = 1000) -> dict:
    """Rows per class; the class list is bounded by ``max_classes``."""
    rows = df.groupBy(label).count().limit(max_classes + 1).collect()
    if len(rows) > max_classes:
        raise ValueError(f"more than {max_classes} classes in {label}")
    return {r[label]: r["count"] for r in rows}


def balance_classes(df: DataFrame, label: str, id_col: str, seed: int | str = 123) -> DataFrame:
    """Downsample every class to the smallest class size, keeping the smallest seeded hashes."""
    sizes = class_sizes(df.where(F.col(label).isNotNull()), label)
    if not sizes:
        return df.limit(0)
    m = min(sizes.values())
    ranked = hash_ranked(df.where(F.col(label).isNotNull()), [label], id_col, seed, "__rank")
    return ranked.where(F.col("__rank") <= m).drop("__rank")


def sample_exact(df: DataFrame, n: int, by: Sequence[str], id_col: str, seed: int | str = 0) -> DataFrame:
    """Exactly min(n, group size) rows per group, without replacement, uniform and repeatable."""
    ranked = hash_ranked(df, by, id_col, seed, "__rank")
    return ranked.where(F.col("__rank") <= n).drop("__rank")


def split_random(df: DataFrame, test_fraction: float, id_cols: Sequence[str], seed: int | str = 0,
                 name: str = "split") -> DataFrame:
    """Label ceil(fraction × rows) rows 'test' and the rest 'train', uniformly at random for a seed."""
    total = df.count()
    n_test = math.ceil(total * test_fraction)
    keyed = df.withColumn("__id", F.concat_ws("|", *[F.col(c).cast("string") for c in id_cols]))
    ranked = hash_ranked(keyed, [], "__id", seed, "__rank")
    return ranked.withColumn(name, F.when(F.col("__rank") <= n_test, "test").otherwise("train")).drop("__rank", "__id")


def split_by_period(df: DataFrame, col: str, test_period, name: str = "split") -> DataFrame:
    """'train' before the test period, 'test' in it; later periods are left out."""
    return (df.withColumn(name, F.when(F.col(col) < test_period, "train").when(F.col(col) == test_period, "test"))
            .where(F.col(name).isNotNull()))


def assign_folds(df: DataFrame, label: str, k: int, order_by: Sequence[str], name: str = "fold") -> DataFrame:
    """Stratified, unshuffled folds: within each class, fold = floor((rank − 1) × k / class size)."""
    sizes = class_sizes(df, label)
    if not sizes:
        return df.withColumn(name, F.lit(None).cast("int"))
    size_of = F.create_map(*[x for key, n in sizes.items() for x in (F.lit(key), F.lit(n))])
    ranked = positions_within(df, [label], list(order_by), name="__rank")
    return ranked.withColumn(name, F.floor((F.col("__rank") - 1) * k / size_of[F.col(label)]).cast("int")).drop("__rank")
