"""An append-only changelog sink that makes streaming output exactly-once and readable at any time.

Every micro-batch writes its updated rows into its own ``batch_id=<n>`` folder, replacing that folder if
the batch is replayed after a failure, so a restart never duplicates output. The current table is the
latest version of each key across batches, which readers compute with one aggregate.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import path_status


def changelog_writer(path: str):
    """``foreachBatch`` function writing each batch's rows to ``<path>/batch_id=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))
    return write


def current_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """Latest row per key over all written batches (an empty table before the first batch)."""
    if path_status(spark, path) is None:
        return spark.createDataFrame([], schema)
    log = spark.read.schema(f"{schema}, batch_id BIGINT").parquet(path)
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, "v.*")
