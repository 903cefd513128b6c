"""Similarity groups against a comparison of all pairs."""

import os
import random
import re

import numpy as np
import pyarrow as pa

from kestrel.llm import ngram_join
from kestrel.llm.matching import parity_sketches, possible_link
from kestrel.llm.ngram_join import link_documents, linked_documents
from kestrel.llm.tables import BATCH_ROWS, staged


def brute_force(texts, size=3):
    sets = {}
    for key, text in texts.items():
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = ({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if len(words) >= size
                     else {tuple(words)} if words else set())
    group = {key: key for key in sets}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            x, y = sets[a], sets[b]
            if 10 * min(len(x), len(y)) >= 9 * max(len(x), len(y), 1):
                common = len(x & y)
                if common and 10 * common >= 9 * (len(x) + len(y) - common):
                    low, high = sorted((find(a), find(b)))
                    group[high] = low
    return {key: (len(sets[key]), find(key)) for key in keys}


def test_tasks_get_few_whole_texts_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"rows": pa.array([batch.num_rows])})

    before = spark.conf.get(BATCH_ROWS)
    found = staged(spark.range(3000).coalesce(1).mapInArrow(sizes, "rows long"), "sizes", ngram_join.TEXT_ROWS).collect()
    assert sum(r["rows"] for r in found) == 3000 and max(r["rows"] for r in found) <= ngram_join.TEXT_ROWS
    assert spark.conf.get(BATCH_ROWS) == before


def near_copies(draw, count, words=120, edits=12):
    base = [f"w{draw.randint(0, 5000)}" for _ in range(words)]
    for _ in range(count):
        copy = base.copy()
        for _ in range(draw.randint(0, edits)):
            copy[draw.randrange(words)] = f"new{draw.randint(0, 10**6)}"
        yield " ".join(copy)


def test_against_all_pairs(documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "PAIRED", 5)
    monkeypatch.setattr(ngram_join, "BLOCK", 30)
    monkeypatch.setattr(ngram_join, "ENTRIES_PER_PART", 900)
    draw = random.Random(3)
    texts = [None, "", " \n ", "one", "ONE", "one two", "one two", "a b c", "A b C", "a b c d", "x " * 500, "X " * 400]
    line = " ".join(f"common{i}" for i in range(40))
    for count in (2, 3, 5, 20, 90):
        texts += near_copies(draw, count)
    texts += [f"{text} {line}" for text in (next(near_copies(draw, 1, words=70)) for _ in range(60))]
    draw.shuffle(texts)
    texts = {i * 3: text for i, text in enumerate(texts)}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(documents(list(texts.items()))).collect()}
    assert found == brute_force(texts)


def test_similar_sets_have_a_key_in_common():
    draw = np.random.default_rng(5)
    for percent in (55, 70, 80, 90, 95):
        for size in [*range(1, 60), 100, 400]:
            for _ in range(20):
                # as unlike as a link allows, with the different members on either side
                common = draw.integers(0, 1 << 63, size, dtype=np.uint64)
                other = draw.integers(0, 1 << 63, size * (100 - percent) // percent, dtype=np.uint64)
                cut = draw.integers(0, len(other) + 1)
                left, right = np.union1d(common, other[:cut]), np.union1d(common, other[cut:])
                keys = [ngram_join.index_keys(members, percent) for members in (left, right)]
                assert not len(other) or len(np.intersect1d(*keys)), (percent, size)


def test_ngrams_shared_by_chance_bring_few_documents_together(documents):
    draw = random.Random(4)
    texts = [" ".join(f"w{draw.randint(0, 39)}" for _ in range(300)) for _ in range(400)]
    rows = documents(list(enumerate(texts))).withColumnRenamed("doc_id", "id")
    met = ngram_join._meetings(ngram_join._describe(rows, 3, 90), 90)
    assert met.count() < len(texts)


def test_empty_table_and_null_ids(documents):
    assert link_documents(documents([])).count() == 0
    rows = link_documents(documents([(None, "a b c d"), (5, "a b c d"), (2, "a b c d"), (2, "other")])).collect()
    assert sorted(((r.doc_id or 0), r.component_id) for r in rows) == [(0, None), (2, 2), (2, 2), (5, 2)]


def test_whole_table(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in linked_documents(spark, tables).collect()} == brute_force(texts)


def test_sketches_tell_large_sets_apart(documents, monkeypatch):
    """Long unrelated documents that share boilerplate are not compared on their texts."""
    draw = random.Random(8)
    line = " ".join(f"common{i}" for i in range(400))
    texts = [" ".join(f"w{draw.randint(0, 10**6)}" for _ in range(6000)) + " " + line for _ in range(60)]
    texts.append(texts[0].replace("common7 ", "other "))
    compared = []
    verified = ngram_join._verified

    def counting(pairs, *rest):
        links = verified(pairs, *rest)
        folder = links.sparkSession.conf.get("spark.checkpoint.dir")
        latest = max((os.path.join(folder, name) for name in os.listdir(folder) if name.startswith("pairs-")), key=os.path.getmtime)
        compared.append(links.sparkSession.read.parquet(latest).count())
        return links

    monkeypatch.setattr(ngram_join, "_verified", counting)
    groups = {r.doc_id: r.component_id for r in link_documents(documents(list(enumerate(texts)))).collect()}
    assert groups == {i: i % 60 for i in range(61)}
    assert 1 <= sum(compared) <= 5


def test_sketches_never_rule_out_a_link(spark):
    draw = np.random.default_rng(1)
    sets = []
    for size in (1, 60, 64, 65, 1000, 5000):
        left = np.unique(draw.integers(0, 1 << 63, size, dtype=np.uint64))
        sets += [left, np.union1d(left[size // 20:], draw.integers(0, 1 << 63, size // 17, dtype=np.uint64)),
                 np.unique(draw.integers(0, 1 << 63, size, dtype=np.uint64))]
    sketches = parity_sketches(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])).to_pylist()
    rows = [(i, j, len(sets[i]), len(sets[j]), sketches[i], sketches[j]) for i in range(len(sets)) for j in range(i)]
    pairs = spark.createDataFrame(rows, "i int, j int, n_a long, n_b long, a array<long>, b array<long>")
    for r in pairs.withColumn("possible", possible_link("n_a", "n_b", "a", "b", 80)).collect():
        common = len(np.intersect1d(sets[r.i], sets[r.j]))
        linked = 100 * common >= 80 * (r.n_a + r.n_b - common)
        assert r.possible if linked else not r.possible or r.n_a < 60
