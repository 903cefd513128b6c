"""Pairwise Pearson correlation of many columns with pairwise deletion, computed as Gram sums.

Each task turns its rows into per-pair partial sums (count, Σx, Σy, Σx², Σy², Σxy over rows where both
members are present) with matrix products, so its output size depends on the number of pairs, never on
the number of rows. Spark then adds the partials per pair in a shuffle with map-side combining, and r is
a column expression. Values are centred on each column's overall mean first, which keeps the sums well
conditioned for data such as coordinates that vary little around a large offset.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTIAL_SCHEMA = ("i INT, j INT, n DOUBLE, sx DOUBLE, sy DOUBLE, sxx DOUBLE, syy DOUBLE, sxy DOUBLE")


def pairwise_correlation(df: DataFrame, cols: Sequence[str], name_a: str = "col_a", name_b: str = "col_b",
                         count_name: str | None = None, min_rows: int = 2,
                         relative_tolerance: float = 1e-12) -> DataFrame:
    """One row per pair (a before b in ``cols`` order) with r over rows where both are non-null.

    r is null with fewer than ``min_rows`` paired rows or when either side is constant on them.
    ``count_name``, when given, adds the number of paired rows.
    """
    cols = list(cols)
    spark = df.sparkSession
    k = len(cols)
    out_schema = f"{name_a} STRING, {name_b} STRING" + (f", {count_name} BIGINT" if count_name else "") + ", r DOUBLE"
    if k < 2:
        return spark.createDataFrame([], out_schema)
    values = df.select(*[F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    means_row = values.agg(*[F.avg(f"c{i}").alias(f"c{i}") for i in range(k)]).first()
    means = np.array([means_row[f"c{i}"] if means_row[f"c{i}"] is not None else 0.0 for i in range(k)])
    iu, ju = np.triu_indices(k, 1)

    def partial_sums(batches):
        n = np.zeros((k, k))
        sx = np.zeros((k, k))
        sxx = np.zeros((k, k))
        sxy = np.zeros((k, k))
        for pdf in batches:
            x = pdf.to_numpy(dtype=float, na_value=np.nan)
            present = ~np.isnan(x)
            centred = np.where(present, x - means, 0.0)
            mask = present.astype(float)
            n += mask.T @ mask
            sx += centred.T @ mask
            sxx += (centred * centred).T @ mask
            sxy += centred.T @ centred
        yield pd.DataFrame({"i": iu.astype("int32"), "j": ju.astype("int32"), "n": n[iu, ju],
                            "sx": sx[iu, ju], "sy": sx[ju, iu], "sxx": sxx[iu, ju], "syy": sxx[ju, iu],
                            "sxy": sxy[iu, ju]})

    sums = (values.mapInPandas(partial_sums, _PARTIAL_SCHEMA)
            .groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")]))
    var_x = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    var_y = F.col("n") * F.col("syy") - F.col("sy") * F.col("sy")
    cov = F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")
    usable = ((F.col("n") >= min_rows)
              & (var_x > F.lit(relative_tolerance) * F.col("n") * F.col("sxx"))
              & (var_y > F.lit(relative_tolerance) * F.col("n") * F.col("syy")))
    names = spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "idx INT, name STRING")
    result = (sums.join(F.broadcast(names.withColumnRenamed("idx", "i").withColumnRenamed("name", name_a)), "i")
              .join(F.broadcast(names.withColumnRenamed("idx", "j").withColumnRenamed("name", name_b)), "j"))
    selected = [name_a, name_b]
    if count_name:
        selected.append(F.col("n").cast("bigint").alias(count_name))
    r = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(var_x * var_y)))
    return result.select(*selected, F.when(usable, r).alias("r"))
