"""Fuzzy de-duplication of lines: MinHash bands, exact Jaccard verification, one line kept per component."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import components
from kestrel.llm.matching import (BLOB_SCHEMA, SIZE_STEPS, entry_blobs, key_ranges, pairs_within, parity_sketches, possible_link,
                                  runs, without_hot_keys)
from kestrel.llm.tables import read_table, staged
from kestrel.llm.words import distinct, mix, span_hashes, text_bytes, text_slices

#: Characters in a shingle.
SHINGLE = 8
#: Bands of three minima each: lines of similarity 0.8 share a band with a probability of 99.7 %.
BANDS, ROWS = 8, 3
#: Lines that share a band are all paired up to this number; beyond, each with the one that has most such bands, and
#: then with those that are still in another component.
PAIRED = 12
#: Lines and bytes of text in a block, of which one task compares two.
BLOCK, BLOCK_BYTES = 4096, 1 << 20
TEXT_PER_PART = 16 << 20
#: Index entries that one task takes; bands that make more are met by rows.
MOST_ENTRIES = 2_000_000

_MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def line_shingles(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-character sequences of each text, repeats included, and the texts' offsets in them.

    A shorter text is one shingle as a whole; an empty one has none.
    """
    begins = np.flatnonzero((data & 0xC0) != 0x80)  # where characters begin
    bounds = np.searchsorted(begins, offsets)
    counts = np.diff(bounds)
    starts_of = np.repeat(np.arange(len(counts)), counts)
    places = np.arange(len(begins)) - bounds[:-1][starts_of]
    used = places < np.maximum(1, counts - size + 1)[starts_of]
    begins = np.append(begins, len(data))
    first = np.flatnonzero(used)
    last = np.minimum(first + size, bounds[1:][starts_of[first]])
    return (span_hashes(data, begins[first], begins[last]),
            np.concatenate([[0], np.cumsum(np.bincount(starts_of[first], minlength=len(counts)))]).astype(np.int64))


def band_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One key per band (column) and non-empty text (row) from the minima of its hashed shingles."""
    hashes, bounds = line_shingles(data, offsets)
    small = (hashes >> np.uint64(32)).astype(np.uint32)
    small ^= small >> np.uint32(15)
    minima = np.stack([np.minimum.reduceat(small * factor, bounds[:-1]) for factor in _MULTIPLIERS])
    keys = np.zeros((BANDS, len(bounds) - 1), np.uint64)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(3) + minima[row::ROWS].astype(np.uint64) + np.arange(BANDS, dtype=np.uint64)[:, None])
    return keys.T


def _meetings(lines: DataFrame, parts: int) -> DataFrame:
    """Pairs (``a``, ``b``) of lines that share a band; for bands of many lines, each ``a`` with its ``band`` and ``size``."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, "line"):
            _, row = np.unique(batch.column("line_key").to_numpy(), return_index=True)
            lengths = offsets[row + 1] - offsets[row]
            row, lengths = row[lengths >= SHINGLE], lengths[lengths >= SHINGLE]  # shorter ones are alike only if equal
            if len(row):
                own, bounds = text_bytes(batch.column("line").take(pa.array(row)))
                keys = band_keys(own, bounds)
                items = np.repeat(batch.column("line_key").to_numpy()[row], BANDS)
                yield entry_blobs(keys.reshape(-1), items, np.repeat(lengths, BANDS), parts)

    def meet(table: pa.Table) -> pa.Table:
        entries, starts, lengths = runs(table)
        left, right = pairs_within(starts, lengths, PAIRED)
        pairs = np.unique(np.stack([entries["item"][left], entries["item"][right]], 1), axis=0)
        many = entries[np.repeat(lengths, lengths) > PAIRED]
        single = np.arange(len(pairs) + len(many)) >= len(pairs)
        return pa.table({"a": np.concatenate([pairs[:, 0], many["item"]]),
                         "b": pa.array(np.concatenate([pairs[:, 1], many["item"]]), mask=single),
                         "band": np.concatenate([np.zeros(len(pairs), np.int64),
                                                 (table["part"][0].as_py() << 32) + many["key"].astype(np.int64)]),
                         "size": np.concatenate([np.zeros(len(pairs), np.int32), many["size"].astype(np.int32)])})

    blobs, hot = without_hot_keys(staged(lines.mapInArrow(index, BLOB_SCHEMA), "bands"), MOST_ENTRIES)
    met = key_ranges(blobs, meet, "a long, b long, band long, size int")
    if hot is not None:
        band = F.shiftleft(F.col("part").cast("long"), 32) + F.col("key")
        met = met.unionAll(hot.select(F.col("item").alias("a"), F.lit(None).cast("long").alias("b"), band.alias("band"), "size"))
    return staged(met, "meetings")


def _hub_pairs(many: DataFrame) -> DataFrame:
    """Pairs of each line with the one of its band that has most bands of many lines."""
    shared = many.groupBy("a").agg(F.count("*").alias("shared"))
    hubs = many.join(shared, "a").groupBy("band").agg(F.max(F.struct("shared", "a"))["a"].alias("hub"))
    return many.join(hubs, "band").where("a <> hub").select(F.least("a", "hub").alias("a"), F.greatest("a", "hub").alias("b"))


def _described(lines: DataFrame) -> DataFrame:
    """Adds to every line the number of its different shingles and a sketch of them."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, "line"):
            hashes, bounds = line_shingles(data, offsets)
            line = np.repeat(np.arange(batch.num_rows, dtype=np.uint64), np.diff(bounds))
            members = distinct(line << np.uint64(44) | hashes >> np.uint64(20))
            bounds = np.searchsorted(members, np.arange(batch.num_rows + 1, dtype=np.uint64) << np.uint64(44))
            yield (batch.append_column("n_shingles", pa.array(np.diff(bounds)))
                   .append_column("sketch", parity_sketches(members, bounds)))

    return lines.mapInArrow(describe, "line_key long, line string, n_shingles long, sketch array<long>")


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` whose lines are similar enough. Sizes and sketches rule out most others before texts are read."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                members, sizes = [], []  # of all pairs' sets: the pair in the upper 11 bits, a shingle's hash in the others
                for name in ("line_a", "line_b"):
                    hashes, bounds = line_shingles(*text_bytes(part.column(name)))
                    pair = np.repeat(np.arange(part.num_rows, dtype=np.uint64), np.diff(bounds))
                    members.append(distinct(pair << np.uint64(53) | hashes >> np.uint64(11)))
                    sizes.append(per_pair(members[-1], part.num_rows))
                both = np.sort(np.concatenate(members))
                common = per_pair(both[1:][both[1:] == both[:-1]], part.num_rows)
                yield part.select(["a", "b"]).filter(pa.array(100 * common >= percent * (sizes[0] + sizes[1] - common)))

    def per_pair(members: np.ndarray, pairs: int) -> np.ndarray:
        return np.bincount((members >> np.uint64(53)).astype(np.int64), minlength=pairs)

    sketches = texts.select("line_key", "n_shingles", "sketch")
    pairs = (pairs.join(sketches.toDF("a", "n_a", "sketch_a"), "a").join(sketches.toDF("b", "n_b", "sketch_b"), "b")
             .where(possible_link("n_a", "n_b", "sketch_a", "sketch_b", percent)).select("a", "b"))
    lines = texts.select("line_key", "line")
    return (pairs.join(lines.toDF("a", "line_a"), "a").join(lines.toDF("b", "line_b"), "b")
            .select("a", "b", "line_a", "line_b").mapInArrow(verify, "a long, b long"))


def _links_apart(many: DataFrame, groups: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between similar lines that share a band of many lines and are in different components of ``groups``.

    Only lines outside of a band's largest component are compared, with all others of the band, block by block. Of the
    links in a task, those that join nothing new are left out, so there are fewer than lines.
    """
    members = (many.join(groups.select(F.col("node").alias("a"), "component"), "a", "left")
               .withColumns({"component": F.coalesce("component", "a"), "bytes": F.exp(F.col("size") / SIZE_STEPS)}))

    def blocks(lines, size):
        return F.ceil(F.greatest(lines / BLOCK, size / BLOCK_BYTES))

    bands = (members.groupBy("band", "component").agg(F.count("*").alias("lines"), F.sum("bytes").alias("bytes"))
             .groupBy("band").agg(F.max(F.struct("lines", "component", "bytes")).alias("main"), F.sum("lines").alias("lines"),
                                  F.sum("bytes").alias("bytes")).where(F.col("lines") > F.col("main.lines"))
             .select("band", F.col("main.component").alias("main"), blocks(F.col("lines"), F.col("bytes")).alias("columns"),
                     blocks(F.col("lines") - F.col("main.lines"), F.col("bytes") - F.col("main.bytes")).alias("rows")))
    # the comparisons of a band are a table of cells: lines outside of the largest component by all lines
    placed = (members.join(bands, "band").withColumns({
        "column": F.pmod(F.xxhash64("a"), "columns"),
        "row": F.when(F.col("component") != F.col("main"), F.pmod(F.xxhash64("a", F.lit(1)), "rows")).otherwise(-1)})
        .join(texts.select(F.col("line_key").alias("a"), "line"), "a"))
    down = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda row: row * F.col("columns") + F.col("column"))
    across = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda column: F.col("row") * F.col("columns") + column)
    cells = placed.withColumn("cell", F.explode(F.when(F.col("row") < 0, down).otherwise(F.array_union(down, across))))

    def compare(table: pa.Table) -> pa.Table:
        row, column = divmod(table["cell"][0].as_py(), table["columns"][0].as_py())
        items, inside = table["a"].to_numpy(), table["column"].to_numpy() == column
        hashes, bounds = line_shingles(*text_bytes(table["line"]))
        sets = [distinct(hashes[first:last]) for first, last in zip(bounds[:-1], bounds[1:])]
        sizes = np.array([len(s) for s in sets])
        # parities of the members' numbers by hash: two sets differ in at least as many members as parities
        sketch = np.stack([np.packbits(np.bincount(s & np.uint64(1023), minlength=1024) & 1).view(np.uint64) for s in sets])
        group = np.unique(table["component"].to_numpy(), return_inverse=True)[1]
        found = []
        for i in np.flatnonzero(table["row"].to_numpy() == row):
            at = np.flatnonzero(inside & (group != group[i])
                                & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])))
            differing = np.bitwise_count(sketch[at] ^ sketch[i]).sum(1, dtype=np.int64)
            at = at[differing * (100 + percent) <= (sizes[at] + sizes[i]) * (100 - percent)]
            if len(at):
                shared = np.isin(np.concatenate([sets[j] for j in at]), sets[i])
                common = np.add.reduceat(shared, np.cumsum(sizes[at]) - sizes[at], dtype=np.int64)
                at = at[100 * common >= percent * (sizes[at] + sizes[i] - common)]
                joined, first = np.unique(group[at], return_index=True)
                found += [(items[i], items[j]) for j in at[first]]
                group[np.isin(group, joined)] = group[i]
        links = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return staged(cells.select("band", "cell", "columns", "column", "row", "a", "component", "line")
                  .groupBy("band", "cell").applyInArrow(compare, "a long, b long"), "links-apart")


def _similar_lines(lines: DataFrame, percent: int, parts: int) -> DataFrame:
    """Components of different lines (``line_key``, ``line``) by links between similar ones that share a band."""
    met = _meetings(lines, parts)
    many = met.where("b is null").select("a", "band", "size")
    pairs = staged(met.where("b is not null").select("a", "b").unionAll(_hub_pairs(many)).distinct(), "line-pairs")
    asked = pairs.select(F.col("a").alias("line_key")).unionAll(pairs.select("b")).distinct()
    texts = staged(_described(lines.join(asked, "line_key", "left_semi").groupBy("line_key").agg(F.min("line").alias("line"))), "lines")
    groups = components(_verified(pairs, texts, percent))
    more = _links_apart(many, groups, texts, percent)
    return groups if more.isEmpty() else components(groups.toDF("a", "b").unionAll(more))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80) -> DataFrame:
    """Keep one line of every group of lines whose character shingles have a Jaccard similarity of ``percent`` / 100.

    Groups are connected components of verified links; equal lines are one from the start, so a line in any number
    of documents is compared once. The line that stays is the first by id, then by place in the text. Lines of white
    space stay. Similar lines are found by MinHash bands, which miss a pair of similarity 0.8 in one of 300 cases. Of
    lines that share a band, in any number, all similar ones end in one component.

    Returns ``docs`` with the text's other lines taken out, and ``n_removed``, the number of those (replacing a column
    of that name). Null texts stay null. Of rows with equal ids, lines at the same place go together; rows with a null
    id keep all lines.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.posexplode(F.split(text_column, "\n")).alias("place", "line")).where(
        F.col("id").isNotNull() & F.col("line").rlike(r"\S")).withColumn("line_key", F.xxhash64("line"))
    total = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    groups = _similar_lines(rows.select("line_key", "line"), percent, total // TEXT_PER_PART + 1)
    placed = staged(rows.select("line_key", "id", "place"), "places")
    firsts = placed.groupBy("line_key").agg(F.min(F.struct("id", "place")).alias("first"), F.count("*").alias("copies"))
    firsts = firsts.join(groups.withColumnRenamed("node", "line_key"), "line_key", "left")
    kept = firsts.where("component is not null").groupBy("component").agg(F.min("first").alias("kept"))
    repeated = (firsts.where("copies > 1 or component is not null").join(kept, "component", "left")
                .select("line_key", F.coalesce("kept", "first").alias("kept")))
    removed = (placed.join(repeated, "line_key").where(F.struct("id", "place") != F.col("kept"))
               .groupBy("id").agg(F.collect_set("place").alias("_removed")))
    lines = F.split(text_column, "\n")
    cut = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("_removed", i) | ~line.rlike(r"\S")), "\n")
    return (docs.drop("n_removed").join(removed.withColumnRenamed("id", id_column), id_column, "left")
            .withColumn("n_removed", F.when(F.col(text_column).isNull() | F.col("_removed").isNull(), 0)
                        .otherwise(F.size(lines) - F.size(F.filter(lines, lambda line, i: ~F.array_contains("_removed", i) | ~line.rlike(r"\S")))))
            .withColumn(text_column, F.when(F.col("_removed").isNull(), F.col(text_column)).otherwise(cut))
            .select(*docs.drop("n_removed").columns, "n_removed"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines that are near copies of an earlier one."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents", "doc_id", "text"))
