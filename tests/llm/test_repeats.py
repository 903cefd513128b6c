"""Recurring passages against a brute-force count of every window."""

import hashlib
import os
import random
import re
from collections import Counter

from kestrel.llm import repeats
from kestrel.llm.repeats import documents_without_repeats, remove_repeats


def brute_force(texts, width):
    split = {key: re.findall("[^\x20\x09-\x0D]+", text or "") for key, text in texts.items()}
    count = Counter(tuple(own[i:i + width]) for own in split.values() for i in range(len(own) - width + 1))
    result = {}
    for key, own in split.items():
        hit = {j for i in range(len(own) - width + 1) if count[tuple(own[i:i + width])] > 1 for j in range(i, i + width)}
        result[key] = (len(own), len(hit), " ".join(word for i, word in enumerate(own) if i not in hit))
    return result


def test_against_brute_force(documents, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 700)  # several shards
    monkeypatch.setattr(repeats, "SHARDS_PER_RANGE", 2)
    draw = random.Random(5)
    passages = [" ".join(draw.choice("abc") * draw.randint(1, 2) for _ in range(n)) for n in (5, 6, 9, 20)]
    texts = {0: None, 1: "", 2: "one", 3: "x y z w v", 4: "x y z w v x  y\tz\nw v", 5: "é " * 12, 6: " lead x y z w v "}
    for i in range(7, 90):
        texts[i] = " ".join(draw.choice([*passages, "new%d" % draw.randint(0, 10**6), "\n", "aa b"])
                            for _ in range(draw.randint(1, 12)))
    texts[90] = texts[50]
    found = {r.doc_id: (r.n_words, r.n_removed, r.clean_text)
             for r in remove_repeats(documents(list(texts.items())), width=5).collect()}
    assert found == brute_force(texts, 5)


def test_empty_table(documents):
    assert remove_repeats(documents([])).count() == 0


def test_whole_table(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    found = {r.doc_id: tuple(r[1:]) for r in documents_without_repeats(spark, tables).collect()}
    assert found == {i: (n, k, hashlib.sha256(text.encode()).hexdigest())
                     for i, (n, k, text) in brute_force(texts, 35).items()}
