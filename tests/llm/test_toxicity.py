"""Toxicity: nearest examples against a comparison with all, and accuracy on held-out documents."""

import os
import tracemalloc

import numpy as np

from kestrel.llm import toxicity
from kestrel.llm.toxicity import NEAREST, ToxicityIndex, document_toxicity, score_toxicity, train_toxicity


def made_up_index(draw, examples=400):
    """An index over random terms, of which toxic examples use some more often."""
    toxic = (draw.random(examples) < 0.3).astype(np.int64)
    example, terms = [], []
    for i in range(examples):
        own = np.unique(draw.integers(0, 60, draw.integers(1, 12)) + 30 * toxic[i])
        example.append(np.full(len(own), i))
        terms.append(own.astype(np.uint32))
    example, terms = np.concatenate(example), np.concatenate(terms)
    return ToxicityIndex.fit(example, terms, draw.integers(1, 5, len(terms)), np.arange(examples) * 10, toxic)


def test_nearest_examples_are_exact():
    draw = np.random.default_rng(2)
    index = made_up_index(draw)
    weights = np.zeros((len(index.ids), len(index.terms)))
    weights[index.examples, np.repeat(np.arange(len(index.terms)), index.starts[:, -1] - index.starts[:, 0])] = index.weights
    queries = draw.random((80, len(index.terms))) * (draw.random((80, len(index.terms))) < 0.1)
    queries[3] = 0
    queries[4:8] = weights[5]  # ties with equal examples
    text, term = np.nonzero(queries)
    scores, places = index.nearest(text, term, queries[text, term], 80)
    for query, own_scores, own_places in zip(queries, scores, places):
        expected = weights @ query
        order = np.lexsort((np.arange(len(expected)), -expected.round(12)))[:NEAREST]
        assert np.allclose(own_scores, expected[order])
        found = expected[order] > 0
        assert (own_places[found] == order[found]).all()


def test_memory_of_comparing_many_texts_is_bounded():
    index = made_up_index(np.random.default_rng(3), examples=3000)
    text, term = np.divmod(np.arange(400_000), 20)
    tracemalloc.start()
    together = index.nearest(text, term, np.full(400_000, 20 ** -0.5), 20_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    alone = index.nearest(text[:20], term[:20], np.full(20, 20 ** -0.5), 1)
    assert peak < 120e6
    assert all((found == own).all() for found, own in zip(together, alone))


def test_accuracy_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    caught = sum(r.predicted and r.toxic for r in rows)
    assert caught >= 0.9 * sum(r.toxic for r in rows)
    assert caught >= 0.9 * sum(r.predicted for r in rows)
    assert all(0 <= r.score <= 1 for r in rows)
    assert all(r.evidence for r in rows if r.predicted and r.toxic)


def test_odd_rows(spark, documents):
    schema = "doc_id long, toxic int"
    texts = [(i, f"you {'vile vile fool' if i % 3 == 0 else 'kind friend'} number {i}") for i in range(60)]  # invented insults
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)] + [(None, 1), (7, None), (999, 1)], schema)
    index = train_toxicity(documents(texts), labels)
    odd = documents([(1, None), (2, ""), (3, "vile fool, vile"), (3, "vile fool, vile"), (None, "friend " * 100_000)])
    found = {(r.doc_id, r.text): r for r in score_toxicity(odd.withColumnRenamed("source", "score"), index).collect()}
    assert found[3, "vile fool, vile"].score > 0.5 > found[None, "friend " * 100_000].score
    assert found[1, None].score == found[2, ""].score < 0.5 and not found[1, None].evidence
    assert score_toxicity(documents([]), index).count() == 0
    for kinds in ([], [(1, 0), (2, 0)]):
        plain = train_toxicity(documents(texts), spark.createDataFrame(kinds, schema))
        assert all(r.score <= 0.5 for r in score_toxicity(documents(texts[:3]), plain).collect())


def test_a_single_use_is_told_from_several():
    data = np.frombuffer(b"fool fool fool", np.uint8)
    _, terms, counts = toxicity.term_counts(*toxicity.term_hashes(data, np.array([0, 4, 14])))
    assert len(np.unique(terms)) == 2 and sorted(counts.tolist()) == [1, 1, 2]
