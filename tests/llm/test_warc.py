"""WARC archives: round trips, revisits, header predicates that skip payloads."""

import hashlib
import io
import os

from pyspark.sql import functions as F

from kestrel.llm.warc import archived_pages, format_record, read_records, register, with_revisits
from kestrel.session import work_dir


def expected(pages):
    bodies = {i: (html or "").encode() for i, html in pages}
    last = {}
    for i, body in bodies.items():
        last[body] = max(i, last.get(body, i))
    return {i: (len(body), hashlib.sha1(body).hexdigest(),
                *(("revisit", last[body]) if len(body) >= 1000 and last[body] != i else ("response", None)))
            for i, body in bodies.items()}


def test_archived_pages(spark, data_root, scratch):
    pages = [(1, "é" * 600), (2, "é" * 600), (3, "é" * 600), (4, "short"), (5, "short"), (6, None), (7, ""),
             (8, "WARC/1.1\r\n\r\n" * 100), (-9, "x" * 1000), (10, "x" * 1000), (11, "x" * 999), (12, "x" * 999)]
    folder = os.path.join(scratch, "odd-pages")
    spark.createDataFrame([(i, "http://x.example/\r\na" if i % 2 else None, html) for i, html in pages],
                          "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    for tables in (folder, os.path.join(data_root, "sf0.001")):
        pages = [(r.page_id, r.html) for r in spark.read.parquet(f"{tables}/pages.parquet").collect()]
        assert {r[0]: tuple(r[1:]) for r in archived_pages(spark, tables).collect()} == expected(pages)


def test_predicates_and_compression(spark):
    register(spark)
    rows = spark.range(20).select(
        F.concat(F.lit("urn:x:"), "id").alias("record_id"), F.col("id").alias("n"),
        F.when(F.col("id") < 10, F.lit(b"a" * 2000)).otherwise(F.encode(F.col("id").cast("string"), "utf-8")).alias("payload"))
    records = with_revisits(rows, "n").select(
        "record_id", "record_type", F.lit(None).cast("string").alias("target_uri"), F.lit("2020-01-01").alias("date"),
        F.lit(None).cast("string").alias("content_type"), "refers_to", "payload_digest", "payload_length", "payload")
    for compression in ("none", "gzip"):
        folder = work_dir(spark, "warc")
        records.write.format("warc").option("compression", compression).mode("append").save(folder)
        found = spark.read.format("warc").load(folder)
        assert found.count() == 20
        assert found.where("record_type = 'revisit'").count() == 9
        assert found.where("record_id in ('urn:x:9', 'urn:x:12')").agg(F.sum(F.length("payload"))).first()[0] == 2002
        light = spark.read.format("warc").schema("record_id string, payload_length long").load(folder)
        assert light.agg(F.sum("payload_length")).first()[0] == 20_020


def test_unwanted_blocks_are_not_read():
    row = {"record_id": "urn:1", "record_type": "response", "target_uri": "http://a", "date": None,
           "content_type": "text/html", "refers_to": None, "payload_digest": None, "payload_length": 9,
           "payload": b"some text"}

    class Watched(io.BytesIO):
        taken = 0

        def read(self, size=-1):
            self.taken += size
            return super().read(size)

    source = Watched(format_record(row) + format_record(row | {"record_type": "resource"}))
    assert [r["payload"] for r in read_records(source, {"record_type": {"resource"}}, ["payload"])] == [b"some text"]
    assert source.taken == 9


def test_no_records(spark, scratch):
    folder = os.path.join(scratch, "no-pages")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    assert archived_pages(spark, folder).count() == 0
