"""Toxicity by the nearest labelled examples: exact TF-IDF cosine over a block-max inverted index.

Terms are words and beginnings of words, so that other forms of a word are known too. Only terms that tell toxic examples
from others are indexed. The index keeps, for every term and block of examples, the largest weight in the block; a text is
compared with a block only if those maxima allow an example there to be among its nearest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.quality import fit_sigmoid
from kestrel.llm.tables import read_table
from kestrel.llm.words import NOT_ALPHANUMERIC, cut_words, repeat_ranges, span_hashes, text_slices

#: Labelled documents that the index is made of, drawn evenly by a hash of their ids; a bound for its size.
FITTED_DOCUMENTS = 6000
#: Bytes of the beginnings of words that are terms besides whole words.
BEGINNINGS = (4, 5, 6, 7)
#: Indexed terms, examples that they must be in, and how sure their tie to the label must be (a likelihood ratio).
TERMS, LEAST_EXAMPLES, LEAST_RATIO = 4096, 3, 12.0
#: A term is told apart by whether a text has it once, twice, and so on up to this number.
REPEATS = 3
#: Examples in a block of the index, nearest ones that vote, and those given as evidence.
BLOCK, NEAREST, EVIDENCE = 32, 15, 3
#: Entries of texts that are compared with the index at once; one longer text is compared by itself.
COMPARED_ENTRIES = 20_000
#: Weight of the share of toxic examples without any indexed term, against votes that are similarities.
PRIOR_WEIGHT = 0.5
#: Score from which a document counts as toxic.
THRESHOLD = 0.5

_SLOTS = 1 << 20


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of the terms of some texts, repeats included, and the text of each."""
    words = cut_words(data, offsets, NOT_ALPHANUMERIC, fold_case=True)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.offsets))
    longer = [np.flatnonzero(words.ends - words.starts > size) for size in BEGINNINGS]
    begun = np.concatenate(longer)
    ends = words.starts[begun] + np.repeat(BEGINNINGS, [len(own) for own in longer])
    found = [words.hashes, span_hashes(data, words.starts[begun], ends, fold_case=True) + np.uint64(1)]
    return (np.concatenate(found) >> np.uint64(32)).astype(np.uint32), np.concatenate([text, text[begun]])


def term_counts(terms: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and number of every different term of each text, in this order.

    A term that a text uses at least two and three times is a further term each: one use may be harmless. The two upper
    bits of a term tell these apart.
    """
    keys, counts = np.unique(text.astype(np.uint64) << np.uint64(32) | terms >> np.uint32(2), return_counts=True)
    again = [counts > times for times in range(1, REPEATS)]
    keys = np.concatenate([keys, *(keys[used] + np.uint64(times + 1 << 30) for times, used in enumerate(again))])
    counts = np.concatenate([counts, *(np.ones(used.sum(), int) for used in again)])
    order = np.argsort(keys)
    keys = keys[order]
    return (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32), counts[order]


def telling_terms(example: np.ndarray, terms: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Terms that toxic and other examples have at different rates; the surest, in ascending order."""
    found, place = np.unique(terms, return_inverse=True)
    having = np.bincount(place, minlength=len(found))
    bad = np.bincount(place, toxic[example], minlength=len(found))
    share = toxic.mean()
    ratio = np.zeros(len(found))
    for some, of in ((bad, having), (toxic.sum() - bad, len(toxic) - having)):
        for count, expected in ((some, of * share), (of - some, of * (1 - share))):
            ratio += 2 * count * np.log(np.maximum(count, 1e-9) / np.maximum(expected, 1e-9))
    telling = np.flatnonzero((having >= LEAST_EXAMPLES) & (ratio >= LEAST_RATIO))
    return np.sort(found[telling[np.argsort(-ratio[telling], kind="stable")][:TERMS]])


@dataclass
class ToxicityIndex:
    """Inverted lists of weighted examples, cut into blocks, with each block's largest weight per term."""

    terms: np.ndarray  # hashes, ascending
    rarity: np.ndarray
    starts: np.ndarray  # of each term (row) and block (column) in the lists; a last column for the end
    examples: np.ndarray
    weights: np.ndarray
    most: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    prior: float
    slope: float = 1.0
    shift: float = 0.0

    def __post_init__(self) -> None:
        self.slots = np.zeros(_SLOTS, bool)
        self.slots[self.terms % _SLOTS] = True

    @classmethod
    def fit(cls, example: np.ndarray, terms: np.ndarray, counts: np.ndarray, ids: np.ndarray, toxic: np.ndarray) -> "ToxicityIndex":
        """Index labelled examples. Without examples of both kinds, all texts get the share of toxic ones."""
        chosen = telling_terms(example, terms, toxic) if len(set(toxic.tolist())) == 2 else np.zeros(0, np.uint32)
        used = np.isin(terms, chosen)
        example, term, counts = example[used], np.searchsorted(chosen, terms[used]), counts[used]
        rarity = np.log((len(ids) + 1) / (np.bincount(term, minlength=len(chosen)) + 1)) + 1
        weights = _unit_weights(example, term, counts, rarity, len(ids))
        known = np.unique(example)
        without = np.setdiff1d(np.arange(len(ids)), known)
        prior = float((toxic[without].sum() + toxic.mean()) / (len(without) + 1)) if len(ids) else 0.0
        # examples with the same heaviest term lie together, so that few blocks have large weights for a term
        heaviest = np.zeros(len(ids), np.int64)
        by_weight = np.argsort(weights, kind="stable")
        heaviest[example[by_weight]] = term[by_weight]
        order = known[np.lexsort((known, heaviest[known]))]
        place = np.zeros(len(ids), np.int64)
        place[order] = np.arange(len(order))
        entry, blocks = place[example], -(-len(order) // BLOCK)
        by_term = np.lexsort((entry, term))
        entry, term, weights = entry[by_term], term[by_term], weights[by_term]
        cell = term * max(1, blocks) + entry // BLOCK
        most = np.zeros(len(chosen) * blocks)
        np.maximum.at(most, cell, weights)
        starts = np.searchsorted(cell, np.arange(len(chosen) * blocks)).reshape(len(chosen), blocks)
        ends = np.searchsorted(term, np.arange(len(chosen)), "right")
        index = cls(chosen, rarity, np.concatenate([starts, ends[:, None]], 1), entry, weights, most.reshape(len(chosen), blocks),
                    ids[order], toxic[order].astype(float), prior)
        if len(order):
            # each indexed example is judged by the others to find how votes turn into probabilities
            query = (entry, term, weights)
            by_entry = np.lexsort((term, entry))
            votes = np.full(len(ids), index._votes(np.zeros((1, NEAREST)), np.zeros((1, NEAREST), np.int64))[0])
            votes[order] = index._votes(*index.nearest(*(part[by_entry] for part in query), len(order), without_self=True))
            index.slope, index.shift = fit_sigmoid(votes, toxic.astype(float))
        else:
            index.slope, index.shift = 0.0, float(np.log((toxic.sum() + 0.5) / ((toxic == 0).sum() + 0.5)))
        return index

    def vectors(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, indexed term and weight of every entry of the texts' unit vectors."""
        terms, text = term_hashes(data, offsets)
        maybe = self.slots[(terms >> np.uint32(2)) % _SLOTS]
        text, terms, counts = term_counts(terms[maybe], text[maybe])
        place = np.minimum(np.searchsorted(self.terms, terms), max(0, len(self.terms) - 1))
        known = self.terms[place] == terms if len(self.terms) else np.zeros(0, bool)
        text, place, counts = text[known], place[known], counts[known]
        return text, place, _unit_weights(text, place, counts, self.rarity, len(offsets) - 1)

    def nearest(self, text: np.ndarray, term: np.ndarray, weight: np.ndarray, texts: int,
                without_self: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Similarities and places of the nearest examples of each text, the first by place among equals.

        Texts are compared some at a time, so that the memory for it does not grow with their number.
        """
        scores, places = np.zeros((texts, NEAREST)), np.zeros((texts, NEAREST), np.int64)
        rows, first = np.unique(text, return_index=True)  # texts with any indexed term
        first, start = np.append(first, len(text)), 0
        while start < len(rows):
            end = max(start + 1, int(np.searchsorted(first, first[start] + COMPARED_ENTRIES, "right")) - 1)
            own, entries = rows[start:end], slice(first[start], first[end])
            scores[own], places[own] = self._nearest_of(own, first[start:end + 1] - first[start], term[entries], weight[entries], without_self)
            start = end
        return scores, places

    def _nearest_of(self, rows: np.ndarray, bounds_of: np.ndarray, term: np.ndarray, weight: np.ndarray,
                    without_self: bool) -> tuple[np.ndarray, np.ndarray]:
        """Nearest examples of the texts ``rows``, whose entries lie between the ``bounds_of`` each.

        Blocks are visited from the highest bound down, until a text's next bound is below its last nearest example.
        """
        scores, places = np.zeros((len(rows), NEAREST)), np.zeros((len(rows), NEAREST), np.int64)
        first, sizes = bounds_of[:-1], np.diff(bounds_of)
        bounds = np.add.reduceat(weight[:, None] * self.most[term], first, 0) * (1 + 1e-9)
        order = np.argsort(-bounds, 1, kind="stable")
        for step in range(self.most.shape[1]):
            block = order[:, step]
            bound = bounds[np.arange(len(rows)), block]
            open_ = np.flatnonzero((bound > 0) & (bound >= scores[:, -1]))
            if not len(open_):
                break
            entries = repeat_ranges(first[open_], sizes[open_])
            row = np.repeat(np.arange(len(open_)), sizes[open_])
            begin = self.starts[term[entries], block[open_][row]]
            size = self.starts[term[entries], block[open_][row] + 1] - begin
            listed = repeat_ranges(begin, size)
            entry = np.repeat(np.arange(len(entries)), size)
            inside = self.examples[listed] - block[open_][row[entry]] * BLOCK
            found = np.bincount(row[entry] * BLOCK + inside, self.weights[listed] * weight[entries][entry],
                                len(open_) * BLOCK).reshape(-1, BLOCK)
            at = block[open_][:, None] * BLOCK + np.arange(BLOCK)
            if without_self:
                found[at == rows[open_][:, None]] = 0
            both, at = np.concatenate([scores[open_], found], 1), np.concatenate([places[open_], at], 1)
            best = np.lexsort((at, -both.round(12)))[:, :NEAREST]
            scores[open_], places[open_] = np.take_along_axis(both, best, 1), np.take_along_axis(at, best, 1)
        return scores, places

    def _votes(self, scores: np.ndarray, places: np.ndarray) -> np.ndarray:
        bad = (scores * self.toxic[np.minimum(places, len(self.toxic) - 1)]).sum(1) if len(self.toxic) else 0
        return (bad + PRIOR_WEIGHT * self.prior) / (scores.sum(1) + PRIOR_WEIGHT)

    def judge(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability that each text is toxic, and the similarities and places of its nearest examples."""
        scores, places = self.nearest(*self.vectors(data, offsets), len(offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * self._votes(scores, places) + self.shift, -30, 30))), scores, places


def _unit_weights(text: np.ndarray, term: np.ndarray, counts: np.ndarray, rarity: np.ndarray, texts: int) -> np.ndarray:
    weights = (1 + np.log(np.maximum(counts, 1))) * rarity[term]
    return weights / np.sqrt(np.bincount(text, weights ** 2, texts))[text]


def train_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", most: int = FITTED_DOCUMENTS) -> ToxicityIndex:
    """Index at most ``most`` labelled documents. Rows without a label or a document are left out."""
    chosen = (labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
              .select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label")).orderBy(F.xxhash64("id"), "id").limit(most))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, "text"):
            text, found, counts = term_counts(*term_hashes(data, offsets))
            bounds = np.searchsorted(text, np.arange(batch.num_rows + 1))
            parts = [[part[a:b].astype("<u4").tobytes() for a, b in zip(bounds[:-1], bounds[1:])] for part in (found, counts)]
            yield pa.record_batch({"id": batch.column("id"), "label": batch.column("label").cast(pa.int32()),
                                   "terms": pa.array(parts[0], pa.binary()), "counts": pa.array(parts[1], pa.binary())})

    fitted = sorted(rows.mapInArrow(terms, "id long, label int, terms binary, counts binary").collect())
    example = np.repeat(np.arange(len(fitted)), [len(row.terms) // 4 for row in fitted])
    found, counts = (np.frombuffer(b"".join(row[name] for row in fitted), "<u4") for name in ("terms", "counts"))
    return ToxicityIndex.fit(example, found, counts, np.array([row.id for row in fitted], np.int64),
                             np.array([int(row.label == 1) for row in fitted], np.int64))


def score_toxicity(docs: DataFrame, index: ToxicityIndex, text_column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``evidence`` to every document, replacing columns of those names.

    The evidence is the ids and similarities of the nearest labelled examples, toxic or not; a text without any telling
    term has none. Null and empty texts are scored as such a text.
    """
    rows = docs.drop("score", "evidence")
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, text_column):
            chances, scores, places = shared.value.judge(data, offsets)
            near = scores[:, :EVIDENCE] > 0
            ids = shared.value.ids[places[:, :EVIDENCE][near]] if near.any() else np.zeros(0, np.int64)
            evidence = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(near.sum(1))]), pa.int32()),
                pa.StructArray.from_arrays([pa.array(ids, pa.int64()), pa.array(scores[:, :EVIDENCE][near])], ["id", "similarity"]))
            yield batch.append_column("score", pa.array(chances)).append_column("evidence", evidence)

    return rows.mapInArrow(score, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema),
                                             "score double", "evidence array<struct<id: long, similarity: double>>"]))


def is_held_out(id_column: str = "doc_id"):
    """Documents kept apart from fitting: a fifth, by a checksum of the id."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score, verdict and nearest labelled examples of every document."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    labels = read_table(spark, tables_dir, "labels", "doc_id", "toxic").where(~is_held_out())
    return score_toxicity(docs, train_toxicity(docs, labels)).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")
