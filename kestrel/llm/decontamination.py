"""Find and remove benchmark passages in training documents with a generalised suffix automaton."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table, staged
from kestrel.llm.words import NOT_ALPHANUMERIC, cut_words, text_bytes, text_slices

#: Characters of benchmark text in one automaton (some 100 MB in a task); a larger benchmark takes several,
#: and the documents pass through them one after another.
SHARD_CHARS = 1_500_000

RESULT_COLUMNS = ("spans string, hit_items array<string>, n_words long, n_hit long, contaminated boolean, "
                  "clean_text string")


class SuffixAutomaton:
    """All word sequences of some items, in a graph whose size is linear in theirs.

    A window is ``width`` consecutive words of an item, or the whole item if it has fewer. ``states`` hold, for
    each state: transitions, suffix link, length of its longest sequence.
    """

    def __init__(self, items: list[tuple[str, np.ndarray]], width: int):
        self.words = np.unique(np.concatenate([words for _, words in items] or [np.zeros(0, np.uint64)]))
        self.steps: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        coded = [(name, np.searchsorted(self.words, words).tolist()) for name, words in items if len(words)]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.least = min((min(width, len(words)) for _, words in coded), default=width)
        owners: list[dict[int, set[str]]] = [{} for _ in self.steps]
        for name, words in coded:
            size, state = min(width, len(words)), 0
            for i, word in enumerate(words, 1):
                state = self.steps[state][word]
                while self.lengths[self.links[state]] >= size:
                    state = self.links[state]
                if i >= size:
                    owners[state].setdefault(size, set()).add(name)
        #: For each state the windows that end where it ends: its own, longest first, then the next state to ask.
        self.windows = [sorted(((size, frozenset(names)) for size, names in own.items()), reverse=True)
                        for own in owners]
        self.shorter = [0] * len(self.steps)
        for state in sorted(range(1, len(self.steps)), key=self.lengths.__getitem__):
            link = self.links[state]
            self.shorter[state] = link if self.windows[link] else self.shorter[link]

    def _extend(self, last: int, word: int) -> int:
        known = self.steps[last].get(word)
        if known is not None:
            if self.lengths[known] == self.lengths[last] + 1:
                return known
            return self._split(last, word, known)
        new = self._add({}, 0, self.lengths[last] + 1)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.links[last]
        if last >= 0:
            known = self.steps[last][word]
            self.links[new] = (known if self.lengths[known] == self.lengths[last] + 1
                               else self._split(last, word, known))
        return new

    def _split(self, last: int, word: int, known: int) -> int:
        copy = self._add(dict(self.steps[known]), self.links[known], self.lengths[last] + 1)
        self.links[known] = copy
        while last >= 0 and self.steps[last].get(word) == known:
            self.steps[last][word] = copy
            last = self.links[last]
        return copy

    def _add(self, steps: dict[int, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.steps) - 1

    def find(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, frozenset[str]]]:
        """Window occurrences in word sequences that start at ``bounds``: first word, word after the last, items."""
        if not len(self.words) or not len(hashes):
            return
        codes = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[codes] == hashes
        # Only unbroken runs of benchmark words, long enough for the shortest window, can hold one.
        breaks = np.zeros(len(hashes) + 1, bool)
        breaks[bounds] = True
        begins = np.flatnonzero(known & (breaks[:-1] | ~np.concatenate([[False], known[:-1]])))
        ends = np.flatnonzero(known & (breaks[1:] | ~np.concatenate([known[1:], [False]]))) + 1
        long = ends - begins >= self.least
        for begin, end in zip(begins[long].tolist(), ends[long].tolist()):
            state = length = 0
            for i, word in enumerate(codes[begin:end].tolist(), begin + 1):
                while state and word not in self.steps[state]:
                    state = self.links[state]
                    length = self.lengths[state]
                following = self.steps[state].get(word)
                if following is None:
                    continue
                state, length = following, length + 1
                if length >= self.least:
                    at = state if self.windows[state] else self.shorter[state]
                    while at:
                        for size, names in self.windows[at]:
                            if size <= length:
                                yield i - size, i, names
                        at = self.shorter[at]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    result: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if result and a <= result[-1][1]:
            result[-1] = (result[-1][0], max(b, result[-1][1]))
        else:
            result.append((a, b))
    return result


def _shards(items: DataFrame, item_id: str, item_text: str) -> Iterator[list[tuple[str, np.ndarray]]]:
    """The items with their word hashes, in lists of bounded size."""
    rows = items.select(F.col(item_id).cast("string").alias("id"), F.coalesce(item_text, F.lit("")).alias("text"))
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    count = -(-total // SHARD_CHARS) or 1
    for k in range(count):
        own = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == k).collect()
        data, offsets = text_bytes(pa.array([row.text for row in own], pa.string()))
        words = cut_words(data, offsets, NOT_ALPHANUMERIC, fold_case=True)
        yield [(row.id if row.id is not None else "", words.hashes[a:b])
               for row, a, b in zip(own, words.offsets[:-1], words.offsets[1:])]


def decontaminate(docs: DataFrame, items: DataFrame, text_column: str = "text", item_id: str = "item_id",
                  item_text: str = "text", width: int = 13, share: float = 0.05) -> DataFrame:
    """Mark and cut passages of benchmark items out of documents.

    Words are runs of ASCII digits and letters, case folded, and other characters beyond ASCII. A document word is
    hit if it lies in ``width`` consecutive words of an item, or in a whole item of fewer words. A document is
    contaminated if it has a hit and hits make up at least ``share`` of its words.

    Adds to all columns of ``docs``, replacing any of the same name: ``n_words``, ``n_hit``, ``hit_items`` (sorted
    ids of items found), ``contaminated`` and ``clean_text`` (the text without the hit spans, each cut from its
    first word to its last). Null texts have no words and stay null. Items without words match nothing, items of
    equal id count once. Documents pass by in small slices, so their number and length do not matter.
    """
    kept = docs.drop("spans", "hit_items", "n_words", "n_hit", "contaminated", "clean_text")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), RESULT_COLUMNS])
    state = kept
    spark = docs.sparkSession
    for number, shard in enumerate(_shards(items, item_id, item_text)):
        automaton = spark.sparkContext.broadcast(SuffixAutomaton(shard, width))

        def scan(batches: Iterator[pa.RecordBatch], automaton=automaton, first=number == 0) -> Iterator[pa.RecordBatch]:
            for batch, data, offsets in text_slices(batches, text_column):
                yield _scan(batch, data, offsets, automaton.value, first, text_column, share)

        state = (staged(state, "decontaminated") if number else state).mapInArrow(scan, schema)
    return state.drop("spans")


def _scan(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray, automaton: SuffixAutomaton, first: bool,
          text_column: str, share: float) -> pa.RecordBatch:
    """Add the hits of one automaton to those that earlier ones found (kept in ``spans``)."""
    words = cut_words(data, offsets, NOT_ALPHANUMERIC, fold_case=True)
    count = batch.num_rows
    spans: dict[int, list[tuple[int, int]]] = {}
    names: dict[int, set[str]] = {}
    if not first:
        for i, (old, found) in enumerate(zip(batch.column("spans").to_pylist(), batch.column("hit_items").to_pylist())):
            if old:
                spans[i] = [tuple(map(int, span.split("-"))) for span in old.split(",")]
                names[i] = set(found)
        batch = batch.drop_columns(["spans", "hit_items", "n_words", "n_hit", "contaminated", "clean_text"])
    hits = list(automaton.find(words.hashes, words.offsets))
    rows = np.searchsorted(words.offsets, [hit[0] for hit in hits], "right") - 1
    for i, (a, b, items) in zip(rows.tolist(), hits):
        base = int(words.offsets[i])
        spans.setdefault(i, []).append((a - base, b - base))
        names.setdefault(i, set()).update(items)
    spans = {i: _merged(own) for i, own in spans.items()}
    n_words = np.diff(words.offsets)
    n_hit = np.zeros(count, np.int64)
    texts = batch.column(text_column)
    clean = texts
    if spans:
        clean = texts.to_pylist()
        for i, own in spans.items():
            n_hit[i] = sum(b - a for a, b in own)
            base, at, parts = int(words.offsets[i]), int(offsets[i]), []
            for a, b in own:
                parts.append(data[at:words.starts[base + a]].tobytes())
                at = int(words.ends[base + b - 1])
            clean[i] = b"".join([*parts, data[at:offsets[i + 1]].tobytes()]).decode("utf-8", "replace")
        clean = pa.array(clean, pa.string())
    result = {
        "spans": pa.array([",".join(f"{a}-{b}" for a, b in spans.get(i, ())) for i in range(count)], pa.string()),
        "hit_items": pa.array([sorted(names.get(i, ())) for i in range(count)], pa.list_(pa.string())),
        "n_words": pa.array(n_words, pa.int64()), "n_hit": pa.array(n_hit),
        "contaminated": pa.array((n_hit > 0) & (n_hit >= share * n_words - 1e-9)), "clean_text": clean}
    return pa.record_batch([*batch.columns, *result.values()], names=[*batch.schema.names, *result])


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark hits of every document: words, hit words, items found, their digest, and the verdict."""
    found = decontaminate(read_table(spark, tables_dir, "documents", "doc_id", "text"),
                          read_table(spark, tables_dir, "benchmark", "item_id", "text"))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
