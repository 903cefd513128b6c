"""Token files: an exact round trip in id order, and zero-copy access to equal-length sequences."""

import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from tokenizers import Tokenizer

from kestrel.llm import token_files
from kestrel.llm.encoding import tokenizer_path
from kestrel.session import work_dir

ROWS = [(9, "last one"), (3, None), (4, ""), (-1, "Some  odd \n\n white space "), (7, "long text " * 700), (5, "tie"),
        (6, "tie"), *((100 + i, f"row {i} " * (i % 7)) for i in range(50))]


def test_round_trip(spark, documents, monkeypatch):
    monkeypatch.setattr(token_files, "ROWS_PER_BATCH", 4)
    path = tokenizer_path("word_bpe_49k.json")
    files = token_files.write_token_files(documents(ROWS).repartition(4), work_dir(spark, "tokens"), path, 1,
                                          sequence_length=16)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(files).collect()}
    tokenizer, at, expected = Tokenizer.from_file(path), 0, {}
    for i, text in sorted(ROWS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected[i] = (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert found == expected

    first = files.orderBy("first_token").first()
    system, name = fs.FileSystem.from_uri(first.path)
    batch = pa.ipc.open_file(system.open_input_file(name)).get_batch(0)
    tokens = batch.column("tokens").flatten().to_numpy(zero_copy_only=True).reshape(-1, 16)
    assert tokens.shape == (4, 16) and tokens.dtype == np.uint16
    assert batch.column("mask").flatten().true_count == 64


def test_empty_table(spark, documents):
    files = token_files.write_token_files(documents([]), work_dir(spark, "tokens"), tokenizer_path("word_bpe_49k.json"), 1)
    assert token_files.read_token_files(files).count() == 0
