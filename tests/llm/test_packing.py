"""Best-fit packing: gapless sequences, faithful pieces, few sequences."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from kestrel.llm import packing
from kestrel.llm.encoding import tokenizer_path
from kestrel.llm.packing import best_fit, pack_documents

TEXTS = [(1, "one two"), (2, None), (3, ""), (4, "word " * 400 + "end"), (5, "a  b\n\n c "), (6, "one two"),
         (6, "same id again"), (7, "x" * 3000), (None, "no id")] + [(10 + i, "lorem ipsum " * (i % 23 + 1)) for i in range(60)]


def check(rows, texts, limit):
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    expected = defaultdict(list)
    for i, text in texts:
        expected[i].append(tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
    sequences = defaultdict(list)
    found = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
        found[row.doc_id].append(row)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= limit
    assert found.keys() == expected.keys()
    for i, wholes in expected.items():
        cuts = []
        for ids in wholes:
            first = (len(ids) - 1) % limit + 1
            ends = [0, *range(first, len(ids) + 1, limit)]
            cuts += [(k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
                     for k, (a, b) in enumerate(zip(ends, ends[1:]))]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in found[i]) == sorted(cuts)
    return len(sequences), sum(r.length for r in rows)


def test_pieces_are_whole_and_sequences_gapless(documents, monkeypatch):
    monkeypatch.setattr(packing, "SEQUENCES_PER_TASK", 3)  # several tasks and rounds
    packed = pack_documents(documents(TEXTS).repartition(5), tokenizer_path("byte_bpe_50k.json"), 2, capacity=64)
    count, tokens = check(packed.collect(), TEXTS, 64)
    assert count <= 1.1 * tokens / 64 + 1


def test_empty_table(documents):
    assert pack_documents(documents([]), tokenizer_path("byte_bpe_50k.json"), 2).count() == 0


def test_best_fit_prefers_the_tightest_room():
    bins, offsets = best_fit(np.array([6, 5, 4, 5, 3]), 10)
    assert sorted(np.bincount(bins, [6, 5, 4, 5, 3]).tolist()) == [3, 10, 10]
    assert bins[0] == bins[2] and offsets[2] == 6


def test_whole_table(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    count, tokens = check(packing.packed_documents(spark, tables).collect(), texts, 1024)
    assert count <= 1.03 * tokens / 1024 + 1
