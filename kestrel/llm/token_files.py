"""Token ids in Arrow files of equal-length sequences, for random access without copying."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.encoding import TextEncoder, tokenizer_path
from kestrel.llm.tables import read_table, staged
from kestrel.llm.words import text_slices
from kestrel.session import work_dir

#: Sequences in each record batch of a file but the last, so that sequence k is row k % 256 of batch k // 256.
ROWS_PER_BATCH = 256


def file_schema(sequence_length: int, id_type: pa.DataType, wide: bool) -> pa.Schema:
    """Columns of a token file.

    ``tokens`` and ``mask`` (true for a token, false for padding; a bit each) are fixed-size lists: any sequence is
    read in place, without copying, and NumPy views all tokens as a matrix. ``documents`` lists the documents that begin in the sequence and where. Ids take 16 bits
    unless the vocabulary is ``wide``.
    """
    begins = pa.list_(pa.struct([("id", id_type), ("at", pa.int32())]))
    return pa.schema([("tokens", pa.list_(pa.uint32() if wide else pa.uint16(), sequence_length)),
                      ("mask", pa.list_(pa.bool_(), sequence_length)), ("documents", begins)])


def _batch(schema: pa.Schema, ids: np.ndarray, begins: np.ndarray, names: pa.Array) -> pa.RecordBatch:
    """One record batch of whole sequences; the last one is padded with zeros."""
    length = schema.field("tokens").type.list_size
    rows = -(-len(ids) // length)
    tokens = np.zeros(rows * length, schema.field("tokens").type.value_type.to_pandas_dtype())
    tokens[:len(ids)] = ids
    mask = np.arange(rows * length) < len(ids)
    entries = pa.StructArray.from_arrays([names, pa.array(begins % length, pa.int32())],
                                         fields=list(schema.field("documents").type.value_type))
    offsets = np.searchsorted(begins, np.arange(rows + 1) * length)
    return pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(tokens), length),
                            pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
                            pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), entries)], schema=schema)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text", sequence_length: int = 2048) -> DataFrame:
    """Write the ids of all documents, ``end_id`` after each, to Arrow files under ``folder``, in ascending id order.

    Each task writes the file of one id range; files in name order, and documents in each, follow the id
    column (null first, rows of one id by their text). Sequences run on across documents; only the last of a file
    is padded. Null and empty texts are their end token alone; an empty table gives no file. ``folder`` is a URI
    that all executors reach.

    Returns one row per file: ``path``, ``n_tokens``, ``n_documents`` and ``first_token``, the tokens in all files
    before it. A file of a task that was run again is not in the result.
    """
    id_arrow = {"bigint": pa.int64(), "int": pa.int32()}.get(docs.schema[id_column].dataType.simpleString(), pa.string())
    rows = docs.select(F.col(id_column).cast("string" if id_arrow == pa.string() else docs.schema[id_column].dataType)
                       .alias("id"), F.col(text_column).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.load(tokenizer)
        schema = file_schema(sequence_length, id_arrow, max(encoder.vocabulary_size, end_id + 1) > 1 << 16)
        system, root = fs.FileSystem.from_uri(folder)
        number, step = TaskContext.get().partitionId(), ROWS_PER_BATCH * sequence_length
        path = f"part-{number:08d}-{uuid.uuid4().hex}.arrow"
        ids, begins, names = np.zeros(0, np.uint32), np.zeros(0, np.int64), pa.array([], id_arrow)
        writer, n_tokens, n_documents = None, 0, 0
        for batch, data, offsets in text_slices(batches, "text"):
            if writer is None:
                system.create_dir(root, recursive=True)
                sink = system.open_output_stream(f"{root}/{path}")
                writer = pa.ipc.new_file(sink, schema)
            new, bounds = encoder.encode(data, offsets, end_id)
            begins = np.concatenate([begins, bounds[:-1] + len(ids)])
            names = pa.concat_arrays([names, batch.column("id")])
            ids = np.concatenate([ids, new])
            n_tokens, n_documents = n_tokens + len(new), n_documents + batch.num_rows
            while len(ids) >= step:
                count = int(np.searchsorted(begins, step))
                writer.write_batch(_batch(schema, ids[:step], begins[:count], names[:count]))
                ids, begins, names = ids[step:], begins[count:] - step, names[count:]
        if writer is not None:
            if len(ids):
                writer.write_batch(_batch(schema, ids, begins, names))
            writer.close()
            sink.close()
            yield pa.record_batch({"number": pa.array([number], pa.int32()), "path": [f"{folder.rstrip('/')}/{path}"],
                                   "n_tokens": [n_tokens], "n_documents": [n_documents]})

    files = staged(rows.repartitionByRange("id").sortWithinPartitions("id", "text")
                   .mapInArrow(write, "number int, path string, n_tokens long, n_documents long"), "token-files")
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)  # one row per file, not per document
    return files.select("path", "n_tokens", "n_documents",
                        F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first_token"))


def read_token_files(files: DataFrame, id_type: str = "long") -> DataFrame:
    """Read token files back, given their ``path`` and ``first_token``; one row per document.

    Returns ``doc_id``, ``start`` (tokens in all documents before it), ``n_tokens`` and ``ids_crc32`` (of the ids as
    little-endian 32-bit integers). A document may be longer than a sequence or a record batch; a task holds one
    record batch at a time.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("first_token").to_pylist()):
                yield from documents(path, first)

    def documents(path: str, first: int) -> Iterator[pa.RecordBatch]:
        system, name = fs.FileSystem.from_uri(path)
        names: list = []
        starts: list[int] = []
        sums: list[int] = []
        at = first
        with system.open_input_file(name) as source:
            reader = pa.ipc.open_file(source)
            for k in range(reader.num_record_batches):
                part = reader.get_batch(k)
                length = part.schema.field("tokens").type.list_size
                real = part.column("mask").flatten().true_count
                ids = part.column("tokens").flatten().to_numpy()[:real].astype("<u4")
                view = memoryview(ids).cast("B")
                lists = part.column("documents")
                entries = lists.flatten()
                rows = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
                begins = (rows * length + entries.field("at").to_numpy()).tolist()
                names += entries.field("id").to_pylist()
                if sums:  # the document that runs on from the batch before
                    sums[-1] = zlib.crc32(view[:4 * (begins[0] if begins else real)], sums[-1])
                for a, b in zip(begins, [*begins[1:], real]):
                    starts.append(at + a)
                    sums.append(zlib.crc32(view[4 * a:4 * b]))
                at += real
        for i in range(0, len(names), 50_000):
            ends = starts[i + 1:i + 50_001] + ([at] if i + 50_000 >= len(names) else [])
            own = starts[i:i + 50_000]
            yield pa.record_batch({"doc_id": pa.array(names[i:i + 50_000], arrow_id), "start": pa.array(own, pa.int64()),
                                   "n_tokens": pa.array([b - a for a, b in zip(own, ends)], pa.int64()),
                                   "ids_crc32": pa.array(sums[i:i + 50_000], pa.int64())})

    arrow_id = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type]
    return files.select("path", "first_token").repartition("path").mapInArrow(
        read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids of the lower-case word tokenizer to token files, and list the documents read back."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    files = write_token_files(docs, work_dir(spark, "tokens"), tokenizer_path("word_bpe_49k.json"), end_id=1)
    return read_token_files(files)
