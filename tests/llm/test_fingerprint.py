"""Fingerprints: equality, algebra of paragraphs, and likeness."""

from pyspark.sql import functions as F

from kestrel.llm.fingerprint import combined, fingerprints, likeness

ROWS = [(1, "first line\nsecond line of text\nthird"), (2, "third\nfirst line\nsecond line of text"), (3, "first line"),
        (4, "second line of text\nthird"), (5, None), (6, ""), (7, "first line\nfirst line"), (8, "first  line"),
        (9, " indented line\nplain line"), (10, "plain line\n indented line")]


def test_algebra(documents):
    found = fingerprints(documents(ROWS), ["doc_id"])
    by_id = {r.doc_id: r.fingerprint for r in found.collect()}
    assert by_id[1] == by_id[2] and by_id[5] == by_id[6] and by_id[9] == by_id[10]
    assert len({tuple(x) for x in by_id.values()}) == 7
    pair = found.where("doc_id = 3").select(F.col("fingerprint").alias("a")).crossJoin(
        found.where("doc_id = 4").select(F.col("fingerprint").alias("b"))).crossJoin(
        found.where("doc_id = 1").select(F.col("fingerprint").alias("c")))
    row = pair.select(combined(F.col("a"), F.col("b")), combined(F.col("c"), F.col("b"), -1),
                      likeness(F.col("a"), F.col("a")), likeness(F.col("c"), F.col("b"))).first()
    assert row[0] == by_id[1] and row[1] == by_id[3] and row[2] == 1 and row[3] > 0.4


def test_edited_texts_are_more_alike_than_others(documents):
    texts = [" ".join(f"w{(i * 7919 + j * j * 31) % 5000}" for j in range(300)) for i in range(10)]
    edited = [text[:len(text) // 2] + other[len(text) // 2:] for text, other in zip(texts, texts[1:])]
    rows = {r.doc_id: r.fingerprint for r in fingerprints(documents(list(enumerate(texts + edited))), ["doc_id"]).collect()}
    pairs = documents([(0, None)]).sparkSession.createDataFrame(
        [(i, rows[i], rows[10 + i], rows[(i + 5) % 10]) for i in range(9)], "i int, own array<long>, edited array<long>, other array<long>")
    for row in pairs.select(likeness(F.col("own"), F.col("edited")).alias("edited"),
                            likeness(F.col("own"), F.col("other")).alias("other")).collect():
        assert 0 <= row.other < 0.3 < row.edited < 0.8
