"""Benchmark decontamination against a brute-force search for every window."""

import hashlib
import os
import re

from kestrel.llm import decontamination
from kestrel.llm.decontamination import benchmark_overlap, decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, width=13):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(width, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(name))
    return len(own), len(hit), len(found), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


ITEMS = [(1, "a b c d e f g h i j k l m n o p"), (2, "x y z"), (3, ""), (4, None), (5, "h i j k l m n o p q r s t u v"),
         (10, "Été à la plage"), (2, "x y z"), (11, "b b b b b b b b b b b b b b b b")]
DOCS = [(1, "start A B C, d e f g h i j k l m n o p end"), (2, "x y, Z! " + "filler " * 80), (3, None), (4, ""),
        (5, "a b c d e f g h i j k l"), (6, "c d e f g h i j k l m n o p q r s t u v w"), (7, "été À la plage été à la plage"),
        (8, "b " * 40), (9, "x y"), (10, "z x y z x y z"), (10, "same id, a b c d e f g h i j k l m")]


def test_against_brute_force(spark, documents, monkeypatch):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for chars in (10**6, 40):  # one automaton, several
        monkeypatch.setattr(decontamination, "SHARD_CHARS", chars)
        rows = decontaminate(documents(DOCS), items).collect()
        found = sorted((r.doc_id, r.text or "", r.n_words, r.n_hit, len(r.hit_items), r.hit_items, r.contaminated)
                       for r in rows)
        assert found == sorted((i, text or "", *brute_force(text, ITEMS)) for i, text in DOCS)
    clean = {r.doc_id: r.clean_text for r in rows}
    assert clean[1] == "start  end" and clean[3] is None and clean[9] == "x y" and clean[2].startswith("! filler")


def test_empty_tables(spark, documents):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert decontaminate(documents([]), items).count() == 0
    row = decontaminate(documents([(1, "a b c")]), items.limit(0)).first()
    assert (row.n_words, row.n_hit, row.contaminated, row.clean_text) == (3, 0, False, "a b c")


def test_whole_table(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = benchmark_overlap(spark, tables).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_words, n_hit, n_items, found, contaminated = brute_force(texts[row.doc_id], items)
        digest = hashlib.sha256(",".join(found).encode()).hexdigest()
        assert row[1:] == (n_words, n_hit, n_items, digest, contaminated)
    assert any(row.contaminated for row in rows)
