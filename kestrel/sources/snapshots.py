"""Tables that are replaced as a whole: each write is a new snapshot, and a pointer file names the current one.

The pointer moves when a snapshot is complete, in one step, so readers see the old table or the new one and never half of
either. Earlier snapshots stay for readers that began with them; deleting them is up to whoever owns the folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import path_status

POINTER = "_current"


def _pointer(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{POINTER}")
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def snapshot_path(spark: SparkSession, path: str) -> str | None:
    """Folder of the current snapshot, or None if the table was never written."""
    if path_status(spark, f"{path}/{POINTER}") is None:
        return None
    pointer, system = _pointer(spark, path)
    stream = system.open(pointer)
    try:
        return f"{path}/{bytes(stream.readAllBytes()).decode()}"
    finally:
        stream.close()


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` by ``df``, which may read from it. Returns the new table."""
    spark = df.sparkSession
    name = f"snapshot-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{name}")
    pointer, system = _pointer(spark, path)
    fresh = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_next-{name}")
    stream = system.create(fresh, False)
    try:
        stream.write(bytearray(name.encode()))
    finally:
        stream.close()
    rename = spark._jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(system.getUri(), spark._jsc.hadoopConfiguration())
    context.rename(fresh, pointer, options)
    return spark.read.schema(df.schema).parquet(f"{path}/{name}")


def read_snapshot(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The current table; empty if it was never written."""
    current = snapshot_path(spark, path)
    return spark.read.schema(schema).parquet(current) if current else spark.createDataFrame([], schema)
