"""WARC archives as a Spark data source, and archiving web pages with revisit records for repeated payloads."""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, WriterCommitMessage)
from pyspark.sql.types import StructType

from kestrel.llm.tables import read_table
from kestrel.session import work_dir

SCHEMA = ("record_id string, record_type string, target_uri string, date string, content_type string, "
          "refers_to string, payload_digest string, payload_length long, payload binary")
#: Columns that a WARC header line holds as it is.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "date": "WARC-Date", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20


def _line(value: str) -> bytes:
    """A header value on one line: control characters are percent-encoded."""
    return re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", value).encode()


def format_record(row: dict) -> bytes:
    """One WARC/1.1 record. A revisit has the HTTP headers of its payload but not the payload."""
    http = b"HTTP/1.1 200 OK\r\n"
    if row["content_type"]:
        http += b"Content-Type: " + _line(row["content_type"]) + b"\r\n"
    http += b"Content-Length: %d\r\n\r\n" % row["payload_length"]
    revisit = row["record_type"] == "revisit"
    block = http if revisit else http + (row["payload"] or b"")
    lines = [b"WARC/1.1"]
    for column, header in HEADERS.items():
        if row[column] is not None:
            value = _line(row[column])
            lines.append(header.encode() + b": " + (b"<" + value + b">" if column in ("record_id", "refers_to") else value))
    if revisit:
        lines.append(b"WARC-Profile: " + REVISIT_PROFILE.encode())
    lines += [b"Content-Type: application/http; msgtype=response", b"Content-Length: %d" % len(block)]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def _header_lines(source: BinaryIO) -> dict[str, str]:
    """Header fields up to the empty line, by lower-case name."""
    found = {}
    while (line := source.readline().rstrip(b"\r\n")):
        name, _, value = line.partition(b":")
        found[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    return found


def read_records(source: BinaryIO, wanted: dict[str, set], columns: list[str]) -> Iterator[dict]:
    """Records whose header columns have wanted values; blocks of all others are skipped, not read.

    Payloads are read only if ``columns`` ask for them.
    """
    while (line := source.readline()):
        if not line.startswith(b"WARC/"):
            continue  # the empty lines between records
        headers = _header_lines(source)
        size = int(headers.get("content-length", 0))
        row = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
        for column in ("record_id", "refers_to"):
            row[column] = row[column] and row[column].strip("<>")
        if any(row[column] not in values for column, values in wanted.items()):
            source.seek(size, io.SEEK_CUR)
            continue
        row |= {"content_type": headers.get("content-type"), "payload_length": size, "payload": None}
        if "application/http" in (row["content_type"] or ""):
            start = source.tell()
            source.readline()
            http = _header_lines(source)
            size -= source.tell() - start
            row["content_type"] = http.get("content-type")
            row["payload_length"] = int(http.get("content-length", size))
        if "payload" in columns and row["record_type"] != "revisit":
            row["payload"] = source.read(size)
        else:
            source.seek(size, io.SEEK_CUR)
        yield row


@dataclass
class ArchiveFile(InputPartition):
    """One archive file, read by one task."""

    path: str


@dataclass
class Written(WriterCommitMessage):
    path: str | None


@dataclass
class WarcReader(DataSourceReader):
    """Plans a partition per archive file and applies header predicates while reading."""

    folder: str
    schema: StructType
    wanted: dict[str, set] = field(default_factory=dict)

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for condition in filters:
            column = condition.attribute[0] if isinstance(condition, (EqualTo, In)) else None
            if column not in HEADERS or len(condition.attribute) > 1:
                yield condition
                continue
            values = {condition.value} if isinstance(condition, EqualTo) else set(condition.value)
            self.wanted[column] = self.wanted.get(column, values) & values

    def partitions(self) -> list[ArchiveFile]:
        system, root = fs.FileSystem.from_uri(self.folder)
        names = sorted(info.path for info in system.get_file_info(fs.FileSelector(root, recursive=True))
                       if re.search(r"\.warc(\.gz)?$", info.path))
        return [ArchiveFile(name) for name in names]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if partition is None:  # a folder without archives
            return
        system, _ = fs.FileSystem.from_uri(self.folder)
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(self.schema)
        rows, held = [], 0
        with system.open_input_file(partition.path) as raw:
            source = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else io.BufferedReader(raw, 1 << 18)
            for row in read_records(source, self.wanted, schema.names):
                rows.append(row)
                held += 500 + len(row["payload"] or b"")
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class WarcWriter(DataSourceArrowWriter):
    """Writes a file per task; files of failed or repeated attempts are taken away."""

    folder: str
    compress: bool

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, root = fs.FileSystem.from_uri(self.folder)
        path, sink = f"{root}/{uuid.uuid4().hex}.warc{'.gz' * self.compress}.part", None
        for batch in iterator:
            for row in batch.to_pylist():
                if sink is None:
                    system.create_dir(root, recursive=True)
                    sink = system.open_output_stream(path)
                record = format_record(row)
                sink.write(gzip.compress(record, 6) if self.compress else record)
        if sink is None:
            return Written(None)
        sink.close()
        return Written(path)

    def commit(self, messages: list[Written | None]) -> None:
        system, root = fs.FileSystem.from_uri(self.folder)
        system.create_dir(root, recursive=True)  # also without a record
        for message in messages:
            if message and message.path:
                system.move(message.path, message.path.removesuffix(".part"))

    def abort(self, messages: list[Written | None]) -> None:
        system, _ = fs.FileSystem.from_uri(self.folder)
        for message in messages:
            if message and message.path:
                system.delete_file(message.path)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc").mode("append").save(folder)``.

    Reads ``.warc`` and ``.warc.gz`` files. Comparisons of header columns with values are tested on the headers
    (if ``spark.sql.python.filterPushdown.enabled`` is on), before a payload is touched; a schema without
    ``payload`` skips all payloads. Writing takes the option ``compression=gzip``, a member per record.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are added to a folder; use mode('append')")
        return WarcWriter(self.options["path"], self.options.get("compression") == "gzip")


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session, with predicates tested on headers."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def with_revisits(records: DataFrame, order: str, least_bytes: int = 1000) -> DataFrame:
    """Turn repeated payloads into revisits.

    ``records`` has ``record_id`` and ``payload``. Of records with equal payloads of at least ``least_bytes``, the
    one with the largest ``order`` value stays a response and the others refer to it; rows that share that value
    all stay. Adds or replaces ``record_type``, ``refers_to``, ``payload_digest`` and ``payload_length``. A null
    payload is empty. Only digests are grouped, so a payload repeated any number of times is no burden.
    """
    sized = records.withColumns({"payload": F.coalesce("payload", F.lit(b""))}).withColumns({
        "payload_length": F.octet_length("payload").cast("long"),
        "payload_digest": F.concat(F.lit("sha1:"), F.sha1("payload"))})
    latest = (sized.where(F.col("payload_length") >= least_bytes).groupBy("payload_digest")
              .agg(F.max(F.struct(F.col(order).alias("last"), F.col("record_id").alias("last_id"))).alias("kept"),
                   F.count("*").alias("copies")).where("copies > 1").select("payload_digest", "kept.*"))
    revisit = F.col("last").isNotNull() & ~F.col(order).eqNullSafe(F.col("last")) & (F.col("payload_length") >= least_bytes)
    return sized.join(latest, "payload_digest", "left").withColumns({
        "record_type": F.when(revisit, "revisit").otherwise("response"),
        "refers_to": F.when(revisit, F.col("last_id")),
        "payload": F.when(~revisit, F.col("payload"))}).drop("last", "last_id")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page as WARC and list the records read back."""
    register(spark)
    pages = read_table(spark, tables_dir, "pages", "page_id", "url", "html")
    folder = work_dir(spark, "archive")
    records = with_revisits(pages.select(
        "page_id", F.concat(F.lit("urn:page:"), F.col("page_id").cast("string")).alias("record_id"),
        F.col("url").alias("target_uri"), F.encode("html", "utf-8").alias("payload")), order="page_id")
    records.select("record_id", "record_type", "target_uri",
                   F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
                   F.lit("text/html; charset=utf-8").alias("content_type"), "refers_to", "payload_digest",
                   "payload_length", "payload").write.format("warc").option("compression", "gzip").mode("append").save(folder)
    found = spark.read.format("warc").load(folder).where(F.col("record_type").isin("response", "revisit"))
    return found.select(
        F.regexp_extract("record_id", r"-?\d+$", 0).cast("long").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_length").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", F.regexp_extract("refers_to", r"-?\d+$", 0).cast("long").alias("refers_to"))
