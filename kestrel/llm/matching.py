"""Meeting of rows that share a key, in compact arrays: the index behind the similarity joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One index entry: 32 bits of a key (its range tells more of it), the item that has it, and the item's size on a
#: logarithmic scale. Keys that agree by chance only cost a comparison.
ENTRY = np.dtype([("key", "<u4"), ("item", "<i8"), ("size", "<u2")])
SIZE_STEPS = 2000
BLOB_SCHEMA = "part int, entries binary"


def _blobs(keys: np.ndarray, sorted_rows: np.ndarray, parts: int) -> pa.RecordBatch:
    """Rows in ascending order of their 64-bit keys, cut into the ranges of the key that tasks deal with."""
    cuts = np.searchsorted(keys, np.array([(k << 64) // parts for k in range(1, parts)], np.uint64))
    blobs = [(k, own.tobytes()) for k, own in enumerate(np.split(sorted_rows, cuts)) if len(own)]
    return pa.record_batch([pa.array([k for k, _ in blobs], pa.int32()), pa.array([b for _, b in blobs], pa.binary())],
                           names=["part", "entries"])


def entry_blobs(keys: np.ndarray, items: np.ndarray, sizes: np.ndarray, parts: int) -> pa.RecordBatch:
    """Index entries by ranges of their key; equal ones are sent once."""
    order = np.lexsort((items, keys))
    keys, items, sizes = keys[order], items[order], sizes[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (items[1:] != items[:-1])
    entries = np.zeros(int(new.sum()), ENTRY)
    entries["key"] = keys[new] & np.uint64(0xFFFFFFFF)
    entries["item"], entries["size"] = items[new], np.rint(np.log(np.maximum(sizes[new], 1)) * SIZE_STEPS)
    return _blobs(keys[new], entries, parts)


def close_sizes(left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sizes of two entries differ so little that ``percent`` of similarity is possible."""
    return np.abs(left["size"].astype(int) - right["size"]) <= np.log(100 / percent) * SIZE_STEPS + 2


def runs(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries of one range whose key several items have, by key and item; the first of each run, and its length."""
    entries = np.concatenate([np.frombuffer(blob, ENTRY) for blob in table["entries"].to_pylist()])
    entries = entries[np.lexsort((entries["item"], entries["key"]))]
    same = np.concatenate([[False], (entries["key"][1:] == entries["key"][:-1]) & (entries["item"][1:] == entries["item"][:-1])])
    entries = entries[~same]
    starts = np.flatnonzero(np.concatenate([[True], entries["key"][1:] != entries["key"][:-1]]))
    lengths = np.diff(np.concatenate([starts, [len(entries)]]))
    shared = np.repeat(lengths > 1, lengths)
    lengths = lengths[lengths > 1]
    return entries[shared], np.cumsum(lengths) - lengths, lengths


def key_ranges(blobs: DataFrame, task, schema: str) -> DataFrame:
    """Run ``task`` on the entries of every key range."""
    return blobs.groupBy("part").applyInArrow(task, schema)


def without_hot_keys(blobs: DataFrame, most: int) -> tuple[DataFrame, DataFrame | None]:
    """Take keys of very many entries out of ``blobs``, so that every key range fits a task.

    Only ranges of over ``most`` entries are looked into; a key is hot if it has over an eighth of that. Returns the
    other entries, and those of hot keys as rows (``part``, ``key``, ``item``, ``size``), or None if there are none.
    """
    full = {row.part for row in blobs.groupBy("part").agg(F.sum(F.length("entries")).alias("bytes"))
            .where(F.col("bytes") > most * ENTRY.itemsize).select("part").collect()}
    if not full:
        return blobs, None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, blob in zip(batch.column("part").to_pylist(), batch.column("entries")):
                keys, number = np.unique(np.frombuffer(blob.as_buffer(), ENTRY)["key"], return_counts=True)
                yield pa.record_batch({"part": pa.array([part] * len(keys), pa.int32()), "key": keys.astype(np.int64), "number": number})

    hot: dict[int, list[int]] = {}
    for row in (blobs.where(F.col("part").isin(full)).mapInArrow(count, "part int, key long, number long").groupBy("part", "key")
                .agg(F.sum("number").alias("number")).where(F.col("number") > most // 8).collect()):
        hot.setdefault(row.part, []).append(row.key)
    if not hot:
        return blobs, None

    def split(batches: Iterator[pa.RecordBatch], taken: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, blob in zip(batch.column("part").to_pylist(), batch.column("entries")):
                entries = np.frombuffer(blob.as_buffer(), ENTRY)
                own = entries[np.isin(entries["key"], np.array(hot[part], np.uint32)) == taken]
                parts = pa.array([part] * (len(own) if taken else 1), pa.int32())
                yield (pa.record_batch({"part": parts, "key": own["key"].astype(np.int64), "item": own["item"].copy(),
                                        "size": own["size"].astype(np.int32)}) if taken
                       else pa.record_batch({"part": parts, "entries": pa.array([own.tobytes()], pa.binary())}))

    among = blobs.where(F.col("part").isin(set(hot)))
    rest = blobs.where(~F.col("part").isin(set(hot))).unionAll(among.mapInArrow(lambda batches: split(batches, False), BLOB_SCHEMA))
    return rest, among.mapInArrow(lambda batches: split(batches, True), "part int, key long, item long, size int").distinct()


def pairs_within(starts: np.ndarray, lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of entries in the same run, for runs of at most ``most`` entries."""
    ends = np.repeat(starts + lengths, lengths)
    at = np.flatnonzero(np.repeat(lengths, lengths) <= most)
    left, right = [], []
    for step in range(1, most):
        at = at[at + step < ends[at]]
        left.append(at)
        right.append(at + step)
    return np.concatenate(left), np.concatenate(right)


def parity_sketches(members: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """For each set of hashes: the parities of its members' numbers by hash, in 64-bit words.

    A sketch has as many bits as its set has members, rounded up to a power of two. Two sets differ in at least as many
    members as parities, so sketches rule out links between sets of any size.
    """
    sizes = np.maximum(64, 1 << np.ceil(np.log2(np.maximum(1, np.diff(offsets)))).astype(np.int64))
    begins = np.cumsum(sizes) - sizes
    own = np.repeat(np.arange(len(sizes)), np.diff(offsets))
    at = (members & (sizes[own] - 1).astype(np.uint64)).astype(np.int64) + begins[own]
    words = np.packbits((np.bincount(at, minlength=int(sizes.sum())) & 1).astype(np.uint8)).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes // 64)]), pa.int32()), pa.array(words))


def possible_link(size_a: str, size_b: str, sketch_a: str, sketch_b: str, percent: int) -> Column:
    """Whether sizes and sketches allow two sets a similarity of ``percent``; never false for sets that have it."""
    def folded(sketch: str, other: str) -> Column:
        half = F.size(other)  # sets of similar sizes have equally long sketches, or one is twice as long as the other
        return F.when(F.size(sketch) > half, F.zip_with(F.slice(sketch, 1, half), F.slice(sketch, half + 1, half),
                                                        lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(sketch))

    differing = F.aggregate(F.zip_with(folded(sketch_a, sketch_b), folded(sketch_b, sketch_a), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, x: total + x)
    return F.when(100 * F.least(size_a, size_b) >= percent * F.greatest(size_a, size_b),
                  differing * (100 + percent) <= (F.col(size_a) + F.col(size_b)) * (100 - percent)).otherwise(False)
