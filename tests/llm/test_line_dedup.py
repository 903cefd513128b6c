"""Line de-duplication against all pairs of lines."""

import os
import random

from pyspark.sql import functions as F

from kestrel.llm import line_dedup, matching
from kestrel.llm.line_dedup import documents_without_repeated_lines, drop_repeated_lines
from kestrel.llm.matching import ENTRY


def brute_force(texts, threshold=0.8, size=8):
    """Texts left when one line of each component of similar lines stays, and how many lines went."""
    def shingles(line):
        return {line[i:i + size] for i in range(max(1, len(line) - size + 1))}

    lines = sorted({line for text in texts.values() for line in (text or "").split("\n") if line.strip()})
    group, sets = {line: line for line in lines}, [shingles(line) for line in lines]

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, a in enumerate(lines):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and common >= threshold * (len(sets[i]) + len(sets[j]) - common):
                group[find(a)] = find(lines[j])
    seen, left = set(), {}
    for key, text in sorted(texts.items()):
        kept = []
        for line in (text or "").split("\n"):
            if line.strip():
                if find(line) in seen:
                    continue
                seen.add(find(line))
            kept.append(line)
        left[key] = (None, 0) if text is None else ("\n".join(kept), text.count("\n") + 1 - len(kept))
    return left


def test_against_all_pairs(documents):
    draw = random.Random(8)
    lines = [" ".join("".join(draw.choice("aeioubcdfgé") for _ in range(6)) for _ in range(25)) for _ in range(40)]
    texts = {0: None, 1: "", 2: "\n\n", 3: "short", 4: "short\n\nshort", 5: "shorT", 6: "日本語の行 一二三四五六七八九", 7: "日本語の行 一二三四五六七八九\nnew"}
    for i in range(8, 60):
        own = []
        for line in draw.choices(lines, k=draw.randint(1, 5)):
            words = line.split()
            for _ in range(draw.choice([0, 0, 1, 1, 9])):
                words[draw.randrange(25)] = "xyz%d" % draw.randint(0, 99)
            own.append(" ".join(words))
        texts[i] = "\n".join(own)
    rows = drop_repeated_lines(documents(list(texts.items()))).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in rows} == brute_force(texts)
    assert set(rows[0].asDict()) == {"doc_id", "text", "lang", "source", "n_chars", "n_removed"}


def test_many_variants_of_one_line(documents):
    """Made-up lines: each variant is like the original, but not like the other variants."""
    draw = random.Random(4)
    original = "".join(draw.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(400))
    texts = {0: original}
    for i in range(1, 161):
        line = list(original)
        for place in draw.sample(range(10, 390, 9), 4):
            line[place] = draw.choice("0123456789")
        texts[i] = "".join(line)
    for i in range(161, 181):  # the same for another line that begins alike
        texts[i] = original[:300] + "%05d" % draw.randrange(100_000) + original[:95].upper()
    rows = drop_repeated_lines(documents(list(texts.items()))).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in rows} == brute_force(texts)


def test_no_task_gets_all_lines_of_a_large_band(documents, monkeypatch):
    """Made-up lines that differ in their last characters, so that most share their bands."""
    draw = random.Random(5)
    common = "".join(draw.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(300))
    texts = {i: common + "%04d" % i for i in range(400)} | {400: common[:40], 401: "another line", 402: common[::-1]}
    sent = []

    def key_ranges(blobs, task, schema):
        sent.append(blobs.agg(F.sum(F.length("entries"))).first()[0] // ENTRY.itemsize)
        return matching.key_ranges(blobs, task, schema)

    monkeypatch.setattr(line_dedup, "key_ranges", key_ranges)
    monkeypatch.setattr(line_dedup, "MOST_ENTRIES", 800, raising=False)
    rows = drop_repeated_lines(documents(list(texts.items()))).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in rows} == brute_force(texts)
    assert sent[0] <= 800


def test_empty_table(documents):
    assert drop_repeated_lines(documents([])).count() == 0


def test_whole_table(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    assert {r.doc_id: (r.text, r.n_removed) for r in documents_without_repeated_lines(spark, tables).collect()} == brute_force(texts)
