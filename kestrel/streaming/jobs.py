"""Streaming versions of the review-verdict and route-hour jobs.

Both read files as they arrive (declared schemas, ``maxFilesPerTrigger`` bounding each micro-batch),
keep their de-duplication and aggregation state in the checkpoint, and write through the changelog sink,
so a restart resumes from the last committed batch without losing or double counting rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.timeparse import clock_hour
from kestrel.operators import text
from kestrel.sources.schemas import TABLE_DDL
from kestrel.sources.tables import read_table, table_path
from kestrel.session import path_status, work_dir
from kestrel.streaming.changelog import changelog_writer, current_rows

def _file_stream(spark: SparkSession, path: str, ddl: str, files_per_batch: int) -> DataFrame:
    """Stream the files of a dataset folder, or a single file through a name filter on its folder.

    State goes to RocksDB, which spills to disk, since the ids already seen outgrow an executor's memory.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    reader = spark.readStream.schema(ddl).option("maxFilesPerTrigger", files_per_batch)
    status = path_status(spark, path)
    if status is not None and status.isFile():
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


PRODUCT_SCHEMA = "product_id STRING, num_reviews BIGINT, review_score BIGINT"
ROUTE_HOUR_SCHEMA = "route INT, service_date DATE, hour INT, taps BIGINT"


def start_product_sentiment(spark: SparkSession, reviews_path: str, lexicon: DataFrame, output_path: str,
                            checkpoint: str, files_per_batch: int = 100, available_now: bool = True):
    """Start the product-verdict stream; returns the running query.

    Each review_id counts once: the stream drops repeated ids (kept in state) before the per-product
    running counts, which are emitted as updates to the changelog.
    """
    reviews = (_file_stream(spark, reviews_path, TABLE_DDL["reviews"], files_per_batch)
               .where(F.col("product_id").isNotNull() & F.col("body").isNotNull())
               .select("review_id", "product_id", "body"))
    scored = text.score_reviews(reviews.dropDuplicates(["review_id"]), lexicon)
    counts = scored.groupBy("product_id").agg(F.count(F.lit(1)).alias("num_reviews"),
                                              F.sum("classification").cast("bigint").alias("review_score"))
    writer = (counts.writeStream.outputMode("update").foreachBatch(changelog_writer(output_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def product_verdicts_table(spark: SparkSession, output_path: str) -> DataFrame:
    """The current product table of the stream, with percentage and verdict."""
    current = current_rows(spark, output_path, ["product_id"], PRODUCT_SCHEMA)
    return current.select(
        "product_id", "num_reviews", "review_score",
        (F.col("review_score") * F.lit(100.0) / F.col("num_reviews")).alias("percentage_positive"),
        F.when(F.col("review_score") > F.col("num_reviews") / 2, "positive").otherwise("negative").alias("sentiment"))


def product_sentiment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the verdict stream over the reviews table to completion and return the final product table."""
    base = work_dir(spark, "product-sentiment")
    lexicon = text.lexicon_from_lines(read_table(spark, tables_dir, "lexicon_lines"))
    query = start_product_sentiment(spark, table_path(tables_dir, "reviews"), lexicon,
                                    os.path.join(base, "table"), os.path.join(base, "checkpoint"))
    query.awaitTermination()
    return product_verdicts_table(spark, os.path.join(base, "table"))


def start_route_hours(spark: SparkSession, taps_path: str, output_path: str, checkpoint: str,
                      lateness: str = "15 days", files_per_batch: int = 100, available_now: bool = True):
    """Start the route × day × hour tap-count stream; returns the running query.

    Event time is the service date. Re-sent taps (same tap_id) are dropped with state kept until the
    watermark passes their day, so rows less than ``lateness`` after their service date still count once: with
    15 days, those that arrive up to 14 days late. Counts are kept as long as their day can still change.
    """
    taps = (_file_stream(spark, taps_path, TABLE_DDL["boardings"], files_per_batch)
            .withColumn("event_time", F.col("service_date").cast("timestamp"))
            .withWatermark("event_time", lateness)
            .dropDuplicates(["tap_id", "event_time"])
            .select("route", "service_date", clock_hour(F.col("tap_time")).alias("hour"), "event_time")
            .where(F.col("route").isNotNull() & F.col("hour").isNotNull()))
    counts = taps.groupBy("event_time", "route", "service_date", "hour").agg(F.count(F.lit(1)).alias("taps")).drop("event_time")
    writer = (counts.writeStream.outputMode("update").foreachBatch(changelog_writer(output_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def route_hour_table(spark: SparkSession, output_path: str) -> DataFrame:
    return current_rows(spark, output_path, ["route", "service_date", "hour"], ROUTE_HOUR_SCHEMA)


def route_hour_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the tap stream over the boardings table to completion and return the final counts."""
    base = work_dir(spark, "route-hours")
    query = start_route_hours(spark, table_path(tables_dir, "boardings"), os.path.join(base, "table"),
                              os.path.join(base, "checkpoint"))
    query.awaitTermination()
    return route_hour_table(spark, os.path.join(base, "table"))
