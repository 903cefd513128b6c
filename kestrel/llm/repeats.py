"""Remove passages that recur anywhere in a corpus, located by sharded Aho-Corasick automata."""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table
from kestrel.llm.words import WHITE_SPACE, Words, cut_words, text_bytes, text_slices, window_hashes

#: Text of the documents in one shard; its automaton holds no more than their recurring passages.
SHARD_BYTES = 5 << 20
#: Shards whose window hashes one counting task compares, for each range of hash values.
SHARDS_PER_RANGE = 8


def _windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows that lie in one text, and their first words."""
    hashes = window_hashes(words.hashes, width)
    valid = np.zeros(len(words.starts) + 1, np.int32)  # +1 where the windows of a text begin, -1 where they end
    firsts, lasts = words.offsets[:-1], words.offsets[1:] - width + 1
    some = lasts > firsts
    np.add.at(valid, firsts[some], 1)
    np.add.at(valid, lasts[some], -1)
    places = np.flatnonzero(np.cumsum(valid)[:len(hashes)] > 0)
    return hashes[places], places


def _shard_windows(table: pa.Table, width: int) -> np.ndarray:
    parts = [_windows(cut_words(data, offsets, WHITE_SPACE), width)[0]
             for _, data, offsets in text_slices(table.select(["text"]).to_batches(), "text")]
    return np.concatenate(parts or [np.zeros(0, np.uint64)])


def _runs(places: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Word ranges covered by windows that begin at ``places``; windows that only touch stay apart."""
    if not len(places):
        return []
    cuts = np.flatnonzero(np.diff(places) >= width) + 1
    begins, ends = places[np.concatenate([[0], cuts])], places[np.concatenate([cuts - 1, [len(places) - 1]])] + width
    return list(zip(begins.tolist(), ends.tolist()))


def _planes(values: np.ndarray) -> bytes:
    """Ascending values as all their first bytes, all their second ones and so on, which shuffles compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").reshape(-1)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 35) -> DataFrame:
    """Cut every word that lies in ``width`` consecutive words which also start anywhere else in ``docs``.

    Documents are dealt to shards of bounded size. Each shard sends the hashes of its windows, each value once, to
    counting tasks by ranges of value; those send back the ones that other shards have too. A shard then compiles
    its recurring passages into an automaton and streams its documents through it, so the work grows with the
    corpus and not with shards times documents, and a passage shared by any number of documents meets no other
    task more than once per shard.

    Returns the id column, ``n_words``, ``n_removed`` and ``clean_text`` (kept words, one space between). Null
    texts have no words. Texts shorter than ``width`` words are kept. Rows of equal id are separate documents.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = -(-total // SHARD_BYTES) or 1
    ranges = -(-shards // SHARDS_PER_RANGE)
    tasks = min(shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Both passes over the texts, and the answers, are dealt in the same way, so that the texts are moved only once.
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("id", "text"), F.lit(shards))).repartition(tasks, "shard")

    def send(table: pa.Table) -> pa.Table:
        values, counts = np.unique(_shard_windows(table, width), return_counts=True)
        cuts = np.searchsorted(values, [(k << 64) // ranges for k in range(1, ranges)]) if ranges > 1 else []
        parts = [(k, part) for k, part in enumerate(np.split(values, cuts)) if len(part)]
        return pa.table({"range": pa.array([k for k, _ in parts], pa.int64()),
                         "shard": pa.array([table["shard"][0].as_py()] * len(parts), pa.int64()),
                         "hashes": pa.array([_planes(part) for _, part in parts], pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        parts = [_from_planes(part) for part in table["hashes"].to_pylist()]
        every = np.sort(np.concatenate(parts))
        shared = np.unique(every[1:][every[1:] == every[:-1]])
        found = [_planes(part[np.isin(part, shared, assume_unique=True)]) for part in parts]
        return pa.table({"shard": table["shard"], "hashes": pa.array(found, pa.binary())})

    def remove(rows: pa.Table) -> pa.Table:
        is_answer = rows["hashes"].is_valid()
        table = rows.filter(pc.invert(is_answer))
        values, counts = np.unique(_shard_windows(table, width), return_counts=True)
        elsewhere = [_from_planes(part) for part in rows["hashes"].filter(is_answer).to_pylist()]
        recurring = np.unique(np.concatenate([values[counts > 1], *elsewhere]))
        return _cut(table, recurring, width)

    asked = dealt.select("shard", "id", "text").groupBy("shard").applyInArrow(send, "range long, shard long, hashes binary")
    answers = asked.groupBy("range").applyInArrow(compare, "shard long, hashes binary").repartition(tasks, "shard")
    both = dealt.select("shard", "id", "text", F.lit(None).cast("binary").alias("hashes")).unionAll(answers.select(
        "shard", F.lit(None).cast(id_type).alias("id"), F.lit(None).cast("string").alias("text"), "hashes"))
    return (both.groupBy("shard")
            .applyInArrow(remove, f"id {id_type}, n_words long, n_removed long, clean_text string")
            .withColumnRenamed("id", id_column))


def _plain(data: np.ndarray, words: Words, first: int, last: int) -> str:
    """Words ``first`` to ``last`` between single spaces, a character for each byte, to search in."""
    text = data[words.starts[first]:words.ends[last - 1]].tobytes()
    return " " + b" ".join(text.split()).decode("latin-1") + " "


def _cut(table: pa.Table, recurring: np.ndarray, width: int) -> pa.Table:
    """Compile a shard's recurring passages and stream its documents through the automaton."""
    slices = []
    passages = ahocorasick.Automaton()
    for batch, data, offsets in text_slices(table.select(["id", "text"]).to_batches(), "text"):
        words = cut_words(data, offsets, WHITE_SPACE)
        hashes, places = _windows(words, width)
        known = places[np.isin(hashes, recurring)]
        text_of = np.searchsorted(words.offsets, known, "right") - 1
        for own in np.split(known, np.flatnonzero(np.diff(text_of)) + 1):
            for first, last in _runs(own, width):
                passage = _plain(data, words, first, last)
                passages.add_word(passage, (len(passage), last - first))
        slices.append((batch, data, words))
    if len(passages):
        passages.make_automaton()
    parts = []
    for batch, data, words in slices:
        removed, texts = np.zeros(batch.num_rows, np.int64), []
        for i, (first, last) in enumerate(zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist())):
            text = _plain(data, words, first, last) if last > first else "  "
            kept, at = [], 0
            if len(passages) and last - first >= width:
                spans = sorted((end + 1 - size, end + 1) for end, (size, _) in passages.iter(text))
                for begin, end in spans:  # both ends are spaces
                    if begin > at:
                        kept.append(text[at + 1 if at else 1:begin])
                    at = max(at, end - 1)
            if at < len(text) - 1:
                kept.append(text[at + 1:-1])
            clean = " ".join(part for part in kept if part)
            texts.append(clean.encode("latin-1").decode("utf-8", "replace"))
            removed[i] = last - first - (clean.count(" ") + 1 if clean else 0)
        parts.append(pa.table({"id": batch.column("id"), "n_words": pa.array(np.diff(words.offsets), pa.int64()),
                               "n_removed": removed, "clean_text": pa.array(texts, pa.string())}))
    return pa.concat_tables(parts) if parts else pa.table(
        {"id": table["id"], "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()),
         "clean_text": pa.array([], pa.string())})


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, those in recurring passages of 35 words, and a digest of the words kept."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("clean_text", "utf-8"), 256).alias("kept_sha256"))
