"""Text quality classifier: a linear support-vector model on n-gram indicators scaled by naive Bayes ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tables import read_table
from kestrel.llm.words import WHITE_SPACE, cut_words, mix, text_slices, window_hashes

FEATURES = 1 << 18
#: Labelled documents that the model is fitted on, drawn evenly by a hash of their ids; a bound for the driver's memory.
FITTED_DOCUMENTS = 6000
#: N-grams in fewer fitted documents have no weight.
LEAST_DOCUMENTS = 4
#: Score from which a document counts as good.
THRESHOLD = 0.7

#: Letters become a or A, digits 0; other characters stay.
_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[65:91], _SHAPES[97:123], _SHAPES[128:], _SHAPES[48:58] = 65, 97, 97, 48


def indicators(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features present in each text, once each, and the offsets of the texts in them.

    Features are the words themselves and runs of one to three word shapes. A shape keeps case, digits and
    punctuation, with repeats of a kind of character drawn together, and tells whether the word repeats the one before.
    """
    words = cut_words(data, offsets, WHITE_SPACE)
    shapes = _SHAPES[data]
    shapes[WHITE_SPACE[data]] = 32
    changed = np.ones(len(shapes), bool)
    changed[1:] = shapes[1:] != shapes[:-1]
    changed[offsets[:-1][offsets[:-1] < len(shapes)]] = True
    kept = np.concatenate([[0], np.cumsum(changed)])
    forms = cut_words(shapes[changed], kept[offsets], WHITE_SPACE).hashes
    text_of = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(words.offsets))
    repeated = np.zeros(len(forms), np.uint64)
    repeated[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text_of[1:] == text_of[:-1])
    forms = mix(forms + repeated)
    parts = [text_of << np.uint64(32) | mix(words.hashes + np.uint64(1)) % np.uint64(FEATURES)]
    for size in (1, 2, 3):
        grams = window_hashes(forms, size)
        inside = text_of[:len(grams)] == text_of[size - 1:] if len(grams) else np.zeros(0, bool)
        parts.append((text_of[:len(grams)] << np.uint64(32) | grams % np.uint64(FEATURES))[inside])
    found = np.unique(np.concatenate(parts))
    return ((found & np.uint64(0xFFFFFFFF)).astype(np.int64),
            np.searchsorted(found, np.arange(len(offsets), dtype=np.uint64) << np.uint64(32)))


def fit_margin(rows: list[np.ndarray], signs: np.ndarray, scales: np.ndarray, cost: float = 0.1, passes: int = 12,
               seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and bias of the least hinge loss, found by dual coordinate descent.

    ``rows`` hold each example's features, whose values are ``scales``; ``signs`` are 1 or -1.
    """
    weights, bias = np.zeros(len(scales)), 0.0
    values = [scales[row] for row in rows]
    norms = np.array([v @ v + 1 for v in values])
    duals = np.zeros(len(rows))
    draw = np.random.default_rng(seed)
    for _ in range(passes):
        for i in draw.permutation(len(rows)):
            gradient = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(duals[i] - gradient / norms[i], 0.0), cost)
            if new != duals[i]:
                step = (new - duals[i]) * signs[i]
                weights[rows[i]] += step * values[i]
                bias += step
                duals[i] = new
    return weights * scales, bias


def log_count_ratios(rows: list[np.ndarray], signs: np.ndarray) -> np.ndarray:
    """For each feature, how much likelier it is in a good document than in a bad one, as a logarithm."""
    good, bad = (np.bincount(np.concatenate([row for row, s in zip(rows, signs) if s == sign] or [np.zeros(0, np.int64)]),
                             minlength=FEATURES) for sign in (1, -1))
    n_good, n_bad = max(1, (signs == 1).sum()), max(1, (signs == -1).sum())
    ratios = np.log((good + 1) / (n_good + 2)) - np.log((bad + 1) / (n_bad + 2))
    return np.where(good + bad >= LEAST_DOCUMENTS, ratios, 0.0)


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve that turns margins into probabilities, by Newton's method."""
    design, beta = np.stack([margins, np.ones(len(margins))], 1), np.zeros(2)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (chance * (1 - chance))[:, None]).T @ design + 1e-3 * np.eye(2)
        beta += np.linalg.solve(hessian, design.T @ (labels - chance) - 1e-3 * beta)
    return float(beta[0]), float(beta[1])


@dataclass
class QualityModel:
    """Feature weights, bias, and the logistic curve over their sum."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    @classmethod
    def fit(cls, rows: list[np.ndarray], labels: np.ndarray, folds: int = 4) -> "QualityModel":
        """Fit on labelled documents; the curve on margins of folds left out. With one class only, all score alike."""
        signs = np.where(labels == 1, 1, -1)
        if min((signs == 1).sum(), (signs == -1).sum()) < folds:
            share = ((signs == 1).sum() + 1) / (len(signs) + 2)
            return cls(np.zeros(FEATURES), 0.0, 0.0, float(np.log(share / (1 - share))))
        fold = np.zeros(len(signs), np.int64)
        for sign in (1, -1):
            fold[signs == sign] = np.arange((signs == sign).sum()) % folds
        margins = np.zeros(len(signs))
        for k in range(folds):
            used = [row for row, own in zip(rows, fold) if own != k]
            weights, bias = fit_margin(used, signs[fold != k], log_count_ratios(used, signs[fold != k]))
            for i in np.flatnonzero(fold == k):
                margins[i] = weights[rows[i]].sum() + bias
        weights, bias = fit_margin(rows, signs, log_count_ratios(rows, signs))
        return cls(weights, bias, *fit_sigmoid(margins, (signs == 1).astype(float)))

    def scores(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weights[features])])
        margins = sums[offsets[1:]] - sums[offsets[:-1]] + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def train_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", most: int = FITTED_DOCUMENTS) -> QualityModel:
    """Fit a model to at most ``most`` labelled documents. Rows without a label or a document are left out."""
    chosen = (labels.where(F.col(label_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(most))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, "text"):
            found, bounds = indicators(data, offsets)
            yield pa.record_batch({"id": batch.column("id").cast(pa.string()), "label": batch.column("label").cast(pa.int32()),
                                   "found": pa.array([found[a:b].astype("<i4").tobytes()
                                                      for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())})

    fitted = sorted(rows.mapInArrow(features, "id string, label int, found binary").collect())
    return QualityModel.fit([np.frombuffer(row.found, "<i4").astype(np.int64) for row in fitted],
                            np.array([row.label for row in fitted], np.int64))


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) to every document, replacing a column of that name. Null and empty texts are scored too."""
    rows = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches, text_column):
            yield batch.append_column("score", pa.array(shared.value.scores(*indicators(data, offsets))))

    return rows.mapInArrow(score, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), "score double"]))


def is_held_out(id_column: str = "doc_id"):
    """Documents kept apart from fitting: a quarter, by a checksum of the id."""
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2


def quality_model(spark: SparkSession, tables_dir: str) -> QualityModel:
    """The model fitted to the labels of documents that are not held out."""
    labels = read_table(spark, tables_dir, "labels", "doc_id", "quality").where(~is_held_out())
    return train_quality(read_table(spark, tables_dir, "documents", "doc_id", "text"), labels)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return score_quality(docs, quality_model(spark, tables_dir)).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
