"""Exact Jaccard self-join of documents on word n-grams, indexed by pairs of n-grams that are neighbours in hash order."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import components
from kestrel.llm.matching import (BLOB_SCHEMA, SIZE_STEPS, close_sizes, entry_blobs, key_ranges, pairs_within, parity_sketches,
                                  possible_link, runs, without_hot_keys)
from kestrel.llm.tables import read_table, staged
from kestrel.llm.words import WHITE_SPACE, cut_words, distinct, mix, text_bytes, text_slices, window_hashes

#: Documents sharing a key are paired with each other up to this number; beyond, with the most typical ones first.
PAIRED = 3
#: Documents that one task compares by sketches; more that share a key are compared block by block.
BLOCK = 4096
ENTRIES_PER_PART = 1_000_000
#: Rows with whole texts that a task holds at once.
TEXT_ROWS = 500
#: Index entries that one task takes; keys that make more are met by rows.
MOST_ENTRIES = 4_000_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``size``-word sequences; of all its words if it has fewer."""
    words = cut_words(data, offsets, WHITE_SPACE, fold_case=True)
    grams = window_hashes(words.hashes, size)
    found = []
    for first, last in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if last - first >= size:
            found.append(distinct(grams[first:last - size + 1]))
        else:
            found.append(window_hashes(words.hashes[first:last], last - first) + np.uint64(last - first)
                         if last > first else np.zeros(0, np.uint64))
    return found


def index_keys(members: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set, given by its sorted hashes: two different sets with a similarity of ``percent`` have one in common.

    Such sets differ in at most ``slack`` members, which part the common ones, in hash order, into ``slack`` + 1 runs. So
    among the first ``run`` * (``slack`` + 1) members of either set, ``run`` common ones follow each other in both. Of the pairs of
    neighbours in every ``run`` members, the one with the least hash is a key: both sets choose the same one in a common run.
    Unlike sets that have single members in common by chance seldom have a key in common.
    """
    slack = len(members) * (100 - percent) // percent
    if not slack:
        return np.zeros(0, np.uint64)
    run = max(1, math.ceil(percent / (100 - percent)) // 2)
    width = min(2, run)
    hashes = window_hashes(members[:run * (slack + 1)], width)
    chosen = np.lib.stride_tricks.sliding_window_view(hashes, run - width + 1).min(1)
    return chosen[np.concatenate([[True], chosen[1:] != chosen[:-1]])]


def _describe(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: the size and hash of its set, the keys to index it by, and a parity sketch."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, "text"):
            sets = shingle_sets(data, offsets, size)
            marks = [int(mix(np.bitwise_xor.reduce(mix(s)) + np.uint64(len(s)) * np.uint64(0x9E3779B1)).view(np.int64))
                     if len(s) else 0 for s in sets]
            yield pa.record_batch({
                "id": batch.column("id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()), "item": marks,
                "keys": pa.array([index_keys(s, percent).tobytes() for s in sets], pa.binary()),
                "sketch": parity_sketches(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]))})

    return staged(docs.mapInArrow(describe, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, item long, "
                                            "keys binary, sketch array<long>"), "shingles", TEXT_ROWS)


def _meetings(described: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of items that share a key; for keys of many items, each ``a`` with its ``key`` and ``size``."""
    parts = (described.agg(F.sum(F.length("keys"))).first()[0] or 0) // 8 // ENTRIES_PER_PART + 1
    keyed = described.where(F.length("keys") > 0).select("item", "n_shingles", "keys")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blobs = batch.column("keys").to_pylist()
            owner = np.repeat(np.arange(len(blobs)), [len(blob) // 8 for blob in blobs])
            yield entry_blobs(np.frombuffer(b"".join(blobs), np.uint64), batch.column("item").to_numpy()[owner],
                              batch.column("n_shingles").to_numpy()[owner], parts)

    def meet(table: pa.Table) -> pa.Table:
        entries, starts, lengths = runs(table)
        left, right = (entries[at] for at in pairs_within(starts, lengths, PAIRED))
        close = close_sizes(left, right, percent)
        pairs = np.unique(np.stack([left["item"], right["item"]], 1)[close], axis=0)
        many = entries[np.repeat(lengths, lengths) > PAIRED]
        return pa.table({"a": np.concatenate([pairs[:, 0], many["item"]]),
                         "b": pa.array(np.concatenate([pairs[:, 1], many["item"]]),
                                       mask=np.arange(len(pairs) + len(many)) >= len(pairs)),
                         "key": np.concatenate([np.zeros(len(pairs), np.int64), (table["part"][0].as_py() << 32) + many["key"].astype(np.int64)]),
                         "size": np.concatenate([np.zeros(len(pairs), np.int32), many["size"].astype(np.int32)])})

    blobs, hot = without_hot_keys(keyed.mapInArrow(index, BLOB_SCHEMA), MOST_ENTRIES)
    met = key_ranges(blobs, meet, "a long, b long, key long, size int")
    if hot is not None:
        key = F.shiftleft(F.col("part").cast("long"), 32) + F.col("key")
        met = met.unionAll(hot.select(F.col("item").alias("a"), F.lit(None).cast("long").alias("b"), key.alias("key"), "size"))
    return staged(met, "meetings")


def _by_size(rows: DataFrame, percent: int, width: float) -> DataFrame:
    """Each row once in either of two layers of size classes (``class``; ``first`` in the first), half a class apart.

    A class is ``width`` times as wide as linked sets can differ in size. So copies of nearly the same size, and from a
    ``width`` of 2 on all linked sets, have a class in common.
    """
    step = width * (math.log(100 / percent) * SIZE_STEPS + 2)
    rows = rows.withColumn("first", 2 * F.floor(F.col("size") / step))
    return rows.withColumn("class", F.explode(F.array("first", 2 * F.floor(F.col("size") / step + 0.5) + 1)))


def _stars(many: DataFrame, percent: int) -> DataFrame:
    """Pairs of each item with the most typical one of about its size under every key that it shares with many."""
    shared = many.groupBy("a").agg(F.count("*").alias("shared"))
    classed = _by_size(many, percent, 1)
    hubs = classed.join(shared, "a").groupBy("key", "class").agg(F.max(F.struct("shared", "a"))["a"].alias("hub"))
    return classed.join(hubs, ["key", "class"]).where("a <> hub").select(
        F.least("a", "hub").alias("a"), F.greatest("a", "hub").alias("b")).distinct()


def _verified(pairs: DataFrame, items: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` whose whole sets are similar enough. Sizes and sketches rule out most others before texts are read."""
    described = items.select("item", "id", "n_shingles", "sketch")
    both = pairs.select("a", "b").distinct()
    for end in ("a", "b"):
        both = both.join(described.toDF(end, f"id_{end}", f"n_{end}", f"sketch_{end}"), end)
    both = staged(both.where(possible_link("n_a", "n_b", "sketch_a", "sketch_b", percent))
                  .select("a", "b", "id_a", "id_b"), "pairs")
    asked = both.select(F.col("id_a").alias("id")).unionAll(both.select("id_b")).distinct()
    texts = staged(docs.join(asked, "id", "left_semi"), "texts")  # the other texts are moved once at most
    for end in ("a", "b"):
        both = both.join(texts.toDF(f"id_{end}", f"text_{end}"), f"id_{end}")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                left, right = (shingle_sets(*text_bytes(part.column(name)), size) for name in ("text_a", "text_b"))
                for x, y in zip(left, right):
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    kept.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return staged(both.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long"), "links", TEXT_ROWS)


def _remaining(many: DataFrame, groups: DataFrame, items: DataFrame, percent: int) -> DataFrame:
    """Pairs sharing a key of many items that may be similar and are not yet in one component.

    Documents with a passage in common share many keys. Keys with the same most typical item are therefore taken as one, so
    that their items meet once and not under every key, and only items of about the same size meet.
    """
    shared = many.groupBy("a").agg(F.count("*").alias("shared"))
    typical = many.join(shared, "a").groupBy("key").agg(F.max(F.struct("shared", "a"))["a"].alias("hub"))
    met = (_by_size(many.join(typical, "key").select("hub", "a", "size").distinct(), percent, 2)
           .join(groups.select(F.col("node").alias("a"), "component"), "a", "left").withColumn("component", F.coalesce("component", "a")))
    met = staged(met, "met")
    blocks = (met.groupBy("hub", "class").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.min("component").alias("least"),
                                     F.max("component").alias("most")).where("least <> most").select("hub", "class", "blocks"))
    members = (met.join(blocks, ["hub", "class"]).join(items.select(F.col("item").alias("a"), "n_shingles", "sketch"), "a")
               .withColumn("own", F.pmod(F.xxhash64("a"), F.col("blocks")))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))

    def compare(table: pa.Table) -> pa.Table:
        item, size = table["a"].to_numpy(), table["n_shingles"].to_numpy()
        first = table["first"].to_numpy() if table["class"][0].as_py() % 2 else item  # items of one first class have met there
        own, low, high = table["own"].to_numpy(), table["low"][0].as_py(), table["high"][0].as_py()
        lists = table["sketch"].combine_chunks()
        bits, bounds = lists.flatten().to_numpy().view(np.uint64), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        row = np.unique(table["component"].to_numpy(), return_inverse=True)[1]
        largest = np.argmax(np.bincount(row)) if low == high else -1  # its members need no comparison among them
        found = []
        for words in np.unique(np.diff(bounds)):
            # sets of similar sizes have sketches of the same length, or one has the double, which is folded
            same, twice = (np.flatnonzero(np.diff(bounds) == words * times) for times in (1, 2))
            near = np.concatenate([same, twice])
            wide = bits[bounds[twice][:, None] + np.arange(2 * words)]
            sketch = np.concatenate([bits[bounds[same][:, None] + np.arange(words)], wide[:, :words] ^ wide[:, words:]])
            for k in np.flatnonzero((row[near] != largest) & (own[near] == low)):
                i, others = near[k], near if k < len(same) else same
                at = np.flatnonzero((own[others] == high) & (row[others] != row[i]) & (first[others] != first[i])
                                    & (100 * np.minimum(size[others], size[i]) >= percent * np.maximum(size[others], size[i])))
                differing = np.bitwise_count(sketch[at] ^ sketch[k]).sum(1, dtype=np.int64)
                at = near[at[differing * (100 + percent) <= (size[near[at]] + size[i]) * (100 - percent)]]
                found.append(np.stack([np.minimum(item[at], item[i]), np.maximum(item[at], item[i])], 1))
        pairs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return (members.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
            .select("hub", "class", "first", "low", "high", "own", "a", "n_shingles", "sketch", "component")
            .groupBy("hub", "class", "low", "high").applyInArrow(compare, "a long, b long"))


def link_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 3,
                   percent: int = 90) -> DataFrame:
    """Group documents whose sets of ``size``-word sequences have a Jaccard similarity of ``percent`` / 100 or more.

    The join is exact. Documents with equal sets are one item from the start. Each item is indexed under pairs of
    members that are neighbours in hash order, so that neither boilerplate nor n-grams shared by chance bring many unlike
    documents together. Items that share a key are compared on whole texts; where many do, first with the most typical of about their size, and then those that are still apart and
    whose sketches allow a link. So a group of any number of near copies costs about one comparison each.

    Returns the id column, ``n_shingles`` (size of the set) and ``component_id``, the smallest id reachable by links.
    Texts without words, null ones too, are linked with nothing, nor are rows with a null id. Of rows with equal ids,
    each is grouped by its own text.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    described = _describe(rows, size, percent)
    items = staged(described.where("n_shingles > 0 and id is not null").groupBy("item").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "items")
    met = _meetings(described.where("id is not null"), percent)
    many = met.where("b is null").select("key", "a", "size")
    links = _verified(met.where("b is not null").select("a", "b").unionAll(_stars(many, percent)), items, rows, size, percent)
    groups = components(links)
    more = _verified(_remaining(many, groups, items, percent), items, rows, size, percent)
    groups = components(links.unionAll(more))
    grouped = described.select("id", "n_shingles", "item").join(groups.withColumnRenamed("node", "item"), "item", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "item"))
    smallest = grouped.where("n_shingles > 0").groupBy("component").agg(F.min("id").alias("least"))
    return grouped.join(smallest, "component", "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("least")).otherwise(F.col("id")).alias("component_id"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document by links of 90 % on three-word sequences."""
    return link_documents(read_table(spark, tables_dir, "documents", "doc_id", "text"))
