"""Restartable ingest of raw tap files into a clean, de-duplicated boardings table.

New files are picked up by a file stream with a checkpoint, so each file is processed once even across
restarts. Each micro-batch keeps one row per tap_id, validates coordinates, sends unusable taps to a
quarantine table with the rule they failed, and appends only tap_ids not already in the clean table
(checked within the batch's service dates, which prunes the table's date partitions). A replayed batch
therefore adds nothing twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.geo import CITY_BOX, inside_box_flag
from kestrel.functions.timeparse import clock_hour
from kestrel.sources.schemas import TABLE_DDL
from kestrel.session import path_status, work_dir
from kestrel.sources.tables import table_path
from kestrel.streaming.jobs import _file_stream

CLEAN_COLUMNS = ["tap_id", "service_date", "tap_time", "tap_hour", "route", "bus", "latitude", "longitude",
                 "received_at"]
CLEAN_DDL = ("tap_id BIGINT, service_date DATE, tap_time STRING, tap_hour INT, route INT, bus STRING, "
             "latitude DOUBLE, longitude DOUBLE, received_at TIMESTAMP_NTZ")


def coordinate_rule(lat, lon):
    """Name of the first coordinate rule a tap fails, or null when its point is usable."""
    return (F.when(lat.isNull() | lon.isNull(), "missing_coordinates")
            .when((lat == 0) & (lon == 0), "zero_coordinates")
            .when(~inside_box_flag(lat, lon, CITY_BOX), "outside_city"))


def validate_taps(taps: DataFrame) -> DataFrame:
    """One row per tap_id with tap_hour, trimmed bus and the failed rule (null when valid)."""
    return (taps.dropDuplicates(["tap_id"])
            .withColumn("tap_hour", clock_hour(F.col("tap_time")))
            .withColumn("bus", F.trim(F.col("bus")))
            .withColumn("rule", coordinate_rule(F.col("latitude"), F.col("longitude"))))


def clean_boardings(taps: DataFrame) -> DataFrame:
    return validate_taps(taps).where(F.col("rule").isNull()).select(*CLEAN_COLUMNS)


def boardings_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest job over the raw taps and return the clean boardings table it keeps."""
    base = work_dir(spark, "boardings")
    start_ingest(spark, table_path(tables_dir, "boardings"), f"{base}/clean", f"{base}/quarantine",
                 f"{base}/checkpoint").awaitTermination()
    return read_clean_boardings(spark, f"{base}/clean")


def _merge_batch(clean_path: str, quarantine_path: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checked = validate_taps(batch).persist()
        valid = checked.where(F.col("rule").isNull()).select(*CLEAN_COLUMNS)
        if path_status(spark, clean_path) is not None:
            dates = [r[0] for r in valid.select("service_date").distinct().collect()]
            existing = (spark.read.schema(CLEAN_DDL).parquet(clean_path)
                        .where(F.col("service_date").isin(dates)).select("tap_id"))
            valid = valid.join(existing, "tap_id", "left_anti")
        valid = valid.hint("rebalance", "service_date")  # about one file for a day, several for a very large one
        valid.write.mode("append").partitionBy("service_date").parquet(clean_path)
        rejected = checked.where(F.col("rule").isNotNull()).select(*CLEAN_COLUMNS, "rule")
        rejected.write.mode("overwrite").parquet(os.path.join(quarantine_path, f"batch_id={batch_id}"))
        checked.unpersist()
    return merge


def start_ingest(spark: SparkSession, source_path: str, clean_path: str, quarantine_path: str, checkpoint: str,
                 files_per_batch: int = 100, available_now: bool = True):
    """Start ingesting tap files from ``source_path``; returns the running streaming query."""
    taps = _file_stream(spark, source_path, TABLE_DDL["boardings"], files_per_batch)
    writer = (taps.writeStream.foreachBatch(_merge_batch(clean_path, quarantine_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_clean_boardings(spark: SparkSession, clean_path: str) -> DataFrame:
    return spark.read.schema(CLEAN_DDL).parquet(clean_path).select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Quarantined taps, once each even when a batch was replayed."""
    log = spark.read.schema(f"{CLEAN_DDL}, rule STRING, batch_id BIGINT").parquet(quarantine_path)
    return log.dropDuplicates(["tap_id"]).drop("batch_id")


BOARDINGS_INGEST_SQL = """
SELECT DISTINCT ON (tap_id) tap_id, service_date, tap_time,
  CASE WHEN regexp_full_match(tap_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
       THEN CAST(substr(tap_time, 1, 2) AS INT) END AS tap_hour,
  route, trim(bus, ' ') AS bus, latitude, longitude, received_at
FROM boardings WHERE latitude > 44 AND latitude < 45 AND longitude > -77 AND longitude < -76
ORDER BY tap_id"""
