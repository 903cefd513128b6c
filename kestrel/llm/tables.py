"""Reading the input tables and keeping intermediate ones where every executor finds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import work_dir

#: Whether a query's shuffle files go when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Most rows that a Python task gets at once.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The table ``<tables_dir>/<name>.parquet``, with only the named columns."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").select(*(columns or "*"))


def staged(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    The result has no lineage: it is computed once, and losing an executor later costs none of it. So Spark
    can delete the shuffle files behind it at once, instead of keeping those of all steps to the end of the job.

    Python tasks get at most ``batch_rows`` rows at once: with whole texts, few rows fill much of an executor's memory.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    settings = {SHUFFLE_CLEANUP: "true"} | ({BATCH_ROWS: str(batch_rows)} if batch_rows else {})
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)
