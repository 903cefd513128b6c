"""Spark session and lineage helpers shared by every job."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "kestrel", master: str | None = None,
                  shuffle_partitions: int | None = None, extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and a UTC clock.

    On a cluster leave ``master`` unset so that spark-submit decides; set ``shuffle_partitions``
    to roughly ``input bytes / 128 MB`` and let adaptive execution coalesce small stages.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for repeated use.

    With a shared checkpoint folder configured the result is written there and its lineage cut, so
    later stages survive the loss of executors without recomputing upstream work. Without one the
    result is persisted to memory and local disk; lost blocks are then recomputed from lineage.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def path_status(spark: SparkSession, path: str):
    """Hadoop's status of ``path`` in whatever store it names, or None if nothing is there."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.getFileStatus(hadoop_path) if system.exists(hadoop_path) else None


def shared_dir(spark: SparkSession, name: str) -> str:
    """The folder ``name`` under the shared checkpoint folder: the same one in every run.

    Without ``spark.checkpoint.dir`` a local session uses a new temporary folder; a cluster session
    refuses, since a machine-local folder is not visible to every executor.
    """
    import os
    import tempfile

    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder for job output")
        base = tempfile.mkdtemp(prefix="kestrel-work-")
    return os.path.join(base, name)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's intermediate output, in the place of ``shared_dir``."""
    import uuid

    return shared_dir(spark, f"{name}-{uuid.uuid4().hex}")
