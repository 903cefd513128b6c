"""Pack tokenized documents into fixed-length training sequences by hierarchical best fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.encoding import TextEncoder, tokenizer_path
from kestrel.llm.tables import read_table, staged
from kestrel.llm.words import repeat_ranges, text_slices

#: Sequences that one task repacks in a merge round; more are spread over more tasks.
SEQUENCES_PER_TASK = 40_000
#: A merge round over several tasks that saves less than this share of the open sequences is the last one.
LEAST_GAIN = 0.002


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and the offset in it of every item.

    Each item, longest first, goes where it leaves the least room; equal items keep their order.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0  # bit r of rooms: some bin has r places left
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, count = capacity, count, count + 1
        bins[i], offsets[i] = chosen, capacity - room
        if room > size:
            by_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins, offsets


def _places(sizes: np.ndarray, capacity: int, first_id: int) -> dict[str, np.ndarray]:
    bins, offsets = best_fit(sizes, capacity)
    fill = np.bincount(bins, sizes).astype(np.int64)
    return {"sequence_id": bins + first_id, "offset": offsets, "fill": fill[bins] if len(bins) else offsets}


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text",
                   capacity: int = 1024, nearly_full: float = 0.995) -> DataFrame:
    """Place every document's tokens in sequences of ``capacity`` tokens, using few sequences.

    Each partition cuts its documents into pieces and packs them by best fit. Sequences filled to
    ``nearly_full`` are done; the others are merged in rounds, each an item as long as its fill, by ever
    fewer tasks. Pieces in one task are bounded in every round, however many documents there are.

    Returns one row per piece: the id column, ``piece`` (from 0), ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers), ``sequence_id`` and ``offset``.
    A document no longer than ``capacity`` is one piece; of a longer one only the first piece may be short.
    A null or empty text is its end token alone. Rows with equal or null ids are packed as separate documents.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    schema = (f"id {id_type}, piece int, start long, length long, ids_crc32 long, "
              "sequence_id long, offset long, fill long")

    def cut_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.load(tokenizer)
        parts: list[pa.Table] = []
        for batch, data, offsets in text_slices(batches, "text"):
            ids, bounds = encoder.encode(data, offsets, end_id)
            sizes = np.diff(bounds)
            counts = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), counts)
            piece = repeat_ranges(np.zeros(len(counts), np.int64), counts)
            short = sizes - (counts - 1) * capacity
            starts = np.where(piece == 0, 0, short[row] + (piece - 1) * capacity)
            lengths = np.where(piece == 0, short[row], capacity)
            view = memoryview(ids.astype("<u4", copy=False)).cast("B")
            begins = (bounds[:-1][row] + starts) * 4
            sums = [zlib.crc32(view[a:b]) for a, b in zip(begins.tolist(), (begins + lengths * 4).tolist())]
            parts.append(pa.table({"id": batch.column("id").take(pa.array(row)), "piece": pa.array(piece, pa.int32()),
                                   "start": starts, "length": lengths, "ids_crc32": pa.array(sums, pa.int64())}))
        if parts:
            table = pa.concat_tables(parts)
            places = _places(table["length"].to_numpy(), capacity, TaskContext.get().partitionId() << 32)
            for name, values in places.items():
                table = table.append_column(name, pa.array(values))
            yield from table.to_batches(max_chunksize=50_000)

    def merge(table: pa.Table) -> pa.Table:
        sequences, row = np.unique(table["sequence_id"].to_numpy(), return_inverse=True)
        fills = np.bincount(row, table["length"].to_numpy()).astype(np.int64)
        first_id = (table["level"][0].as_py() << 56) + (table["part"][0].as_py() << 32)
        places = _places(fills, capacity, first_id)
        moved = {"sequence_id": places["sequence_id"][row], "fill": places["fill"][row],
                 "offset": table["offset"].to_numpy() + places["offset"][row]}
        return pa.table({name: moved[name] if name in moved else table[name]
                         for name in table.column_names if name not in ("level", "part")})

    pieces = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    current = staged(pieces.mapInArrow(cut_and_pack, schema), "packed")
    done, level, before = [], 0, None
    while True:
        is_open = F.col("fill") < int(capacity * nearly_full)
        done.append(current.where(~is_open))
        rest = current.where(is_open)
        count = rest.where("offset = 0").count()
        parts = -(-count // SEQUENCES_PER_TASK)
        if before is not None and (before[1] <= 1 or count > before[0] * (1 - LEAST_GAIN)):
            done.append(rest)
            break
        if not count:
            break
        before, level = (count, parts), level + 1
        current = staged(rest.withColumns({
            "level": F.lit(level), "part": F.pmod(F.xxhash64("sequence_id", F.lit(level)), F.lit(parts))})
            .groupBy("level", "part").applyInArrow(merge, schema), "packed")
    return reduce(DataFrame.unionAll, done).select(
        F.col("id").alias(id_column), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 1,024 tokens of the byte-level tokenizer."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=2)
