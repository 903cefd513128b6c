"""Boosted trees on the softmax loss: one regression tree per class and round, grown from histograms.

Tasks sum the gradients of their rows by feature value range; only those sums move. All folds and depths of a
search grow together, so it takes no more Spark jobs than a single model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import materialize

#: Value ranges per feature, and rows whose values place their bounds. All rows take part in fitting.
RANGES, BOUND_ROWS = 32, 10_000
#: Rows that a task sums in a level of the trees.
ROWS_PER_TASK = 20_000
#: Rounds after which margins are stored with the rows, so that earlier trees are not applied again.
STORED_ROUNDS = 10
#: Penalty on leaf values, and curvature (about the number of uncertain rows) that either side of a split must have.
PENALTY, LEAST_CURVATURE = 1.0, 2.0


@dataclass
class SoftmaxTrees:
    """Trees of a fixed depth by round and class. Node i has the children 2i + 1 (values up to ``cut``) and 2i + 2."""

    depth: int
    classes: int
    left_out: int | None = None
    features: list[np.ndarray] = field(default_factory=list)
    cuts: list[np.ndarray] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)
    pending: np.ndarray | None = None  # leaf values of the trees that are still growing

    def nodes(self, ranges: np.ndarray, k: int, tree: int, depth: int) -> np.ndarray:
        """Node that each row is in after ``depth`` splits of class ``k``'s tree."""
        node = np.zeros(len(ranges), np.int64)
        for _ in range(depth):
            own = ranges[np.arange(len(ranges)), self.features[tree][k, node]]
            node = 2 * node + 1 + (own > self.cuts[tree][k, node])
        return node

    def margins(self, ranges: np.ndarray, first: int = 0) -> np.ndarray:
        """Sums of the classes' leaf values over the finished trees from ``first`` on."""
        total = np.zeros((len(ranges), self.classes))
        for tree in range(first, len(self.leaves)):
            for k in range(self.classes):
                total[:, k] += self.leaves[tree][k, self.nodes(ranges, k, tree, self.depth) - (2 ** self.depth - 1)]
        return total


@dataclass
class SoftmaxModel:
    """A fitted model over a vector column."""

    trees: SoftmaxTrees
    bounds: list[np.ndarray]

    def transform(self, df: DataFrame, features_col: str = "features") -> DataFrame:
        """Add ``prediction``, the likeliest class."""
        trees, bounds = self.trees, self.bounds

        @F.pandas_udf("double")
        def predict(values):
            if not len(values):
                return values.astype(float)
            import pandas as pd
            return pd.Series(trees.margins(_ranges_of(np.stack(values.to_numpy()), bounds)).argmax(1).astype(float))

        return df.withColumn("prediction", predict(vector_to_array(features_col)))


def _ranges_of(values: np.ndarray, bounds: Sequence[np.ndarray]) -> np.ndarray:
    found = np.zeros((len(values), len(bounds)), np.uint8)
    for i, own in enumerate(bounds):
        found[:, i] = np.searchsorted(own, values[:, i])
    return found


def _bounds(rows: DataFrame) -> list[np.ndarray]:
    sample = rows.orderBy(F.xxhash64("values"), "values").limit(BOUND_ROWS).select("values").collect()
    values = np.array([row[0] for row in sample], float)
    found = []
    for column in values.T:
        different = np.unique(column[~np.isnan(column)])
        if len(different) > RANGES:
            different = np.unique(np.quantile(column[~np.isnan(column)], np.linspace(0, 1, RANGES + 1)[1:], method="lower"))
        found.append(different[:-1])
    return found


def _unpack(batch: pa.RecordBatch, models: int, classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    ranges = np.frombuffer(b"".join(batch.column("ranges").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
    margins = np.frombuffer(b"".join(batch.column("margins").to_pylist())).reshape(batch.num_rows, models, classes)
    return ranges, margins, batch.column("label").to_numpy().astype(int), batch.column("fold").to_numpy()


def _level_sums(state: DataFrame, models: list[SoftmaxTrees], stored: int, level: int, width: int) -> dict[tuple[int, int], np.ndarray]:
    """Per model and class: gradient and curvature by node of the level, feature and value range."""
    classes = models[0].classes

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            ranges, margins, label, fold = _unpack(batch, len(models), classes)
            for m, trees in enumerate(models):
                if level >= trees.depth:
                    continue
                used = np.flatnonzero(fold != trees.left_out) if trees.left_out is not None else np.arange(len(fold))
                own = ranges[used]
                by_feature = np.ascontiguousarray(own.T)
                odds = np.exp(np.clip(margins[used, m] + trees.margins(own, stored), -30, 30))
                chance = odds / odds.sum(1, keepdims=True)
                for k in range(classes):
                    start = width * (trees.nodes(own, k, len(trees.leaves), level) - (2 ** level - 1))
                    slope, curve = chance[:, k] - (label[used] == k), chance[:, k] * (1 - chance[:, k])
                    both = np.empty((2, 2 ** level, len(by_feature), width))
                    for i, values in enumerate(by_feature):  # one feature at a time stays in the processor's cache
                        cell = start + values
                        for part, weight in zip(both, (slope, curve)):
                            part[:, i] = np.bincount(cell, weight, 2 ** level * width).reshape(-1, width)
                    sums[m, k] = sums[m, k] + both if (m, k) in sums else both
        if sums:
            yield pa.record_batch({"m": pa.array([m for m, _ in sums], pa.int32()), "k": pa.array([k for _, k in sums], pa.int32()),
                                   "sums": pa.array([part.tobytes() for part in sums.values()], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part) for part in table["sums"].to_pylist())
        return table.slice(0, 1).set_column(2, "sums", pa.array([total.tobytes()], pa.binary()))

    rows = (state.mapInArrow(collect, "m int, k int, sums binary").groupBy("m", "k").applyInArrow(add, "m int, k int, sums binary")).collect()
    return {(row.m, row.k): np.frombuffer(row.sums).reshape(2, 2 ** level, -1, width) for row in rows}


def _split(trees: SoftmaxTrees, k: int, level: int, sums: np.ndarray, step: float) -> None:
    """Choose the best split of every node of a level; at the last level, set the values of the leaves too."""
    left = np.cumsum(sums, 3)
    whole = left[:, :, :1, -1:]
    right = whole - left

    def worth(part: np.ndarray) -> np.ndarray:
        return part[0] ** 2 / (part[1] + PENALTY)

    gain = np.where((left[1] >= LEAST_CURVATURE) & (right[1] >= LEAST_CURVATURE), worth(left) + worth(right) - worth(whole), 0)
    for node, own in enumerate(gain):
        feature, cut = np.unravel_index(own.argmax(), own.shape)
        if own[feature, cut] <= 1e-9:
            cut = own.shape[1] - 1  # no split: every row goes to the left
        at = 2 ** level - 1 + node
        trees.features[-1][k, at], trees.cuts[-1][k, at] = feature, cut
        if level == trees.depth - 1:
            for side, part in enumerate((left, right)):
                slope, curve = part[:, node, feature, cut]
                trees.pending[k, 2 * node + side] = -step * slope / (curve + PENALTY)


def boost_softmax(data: DataFrame, classes: int, depths: Sequence[int] = (3,), rounds: int = 50, step: float = 0.1,
                  folds: int = 0) -> dict[int, tuple[SoftmaxModel, np.ndarray]]:
    """Fit boosted trees of each depth to ``features``, ``label`` (0 to classes - 1) and ``fold`` (0 to folds - 1).

    Returns per depth the model of all rows, and the confusion counts (label by prediction) of the rows of each fold under
    a model that did not see them; zeros without folds. Without rows, class 0 is always predicted.
    """
    rows = materialize(data.select(vector_to_array("features").alias("values"), F.col("label").cast("int").alias("label"),
                                   (F.col("fold") if folds else F.lit(0)).cast("int").alias("fold")))
    bounds = _bounds(rows)
    models = [SoftmaxTrees(depth, classes, left_out) for depth in depths for left_out in (None, *range(folds))]
    schema = "ranges binary, margins binary, label int, fold int"

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch.column("values").flatten().to_numpy().reshape(batch.num_rows, -1)
                blank = bytes(8 * len(models) * classes)
                yield pa.record_batch({"ranges": pa.array([row.tobytes() for row in _ranges_of(values, bounds)], pa.binary()),
                                       "margins": pa.array([blank] * batch.num_rows, pa.binary()),
                                       "label": batch.column("label"), "fold": batch.column("fold")})

    def store(batches: Iterator[pa.RecordBatch], first: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ranges, margins, _, _ = _unpack(batch, len(models), classes)
                total = margins + np.stack([trees.margins(ranges, first) for trees in models], 1)
                yield batch.set_column(1, "margins", pa.array([row.tobytes() for row in total], pa.binary()))

    state = materialize(rows.repartition(rows.count() // ROWS_PER_TASK + 1).mapInArrow(start, schema))
    width, stored = max([len(own) + 1 for own in bounds], default=1), 0
    for done in range(rounds if bounds else 0):
        if done - stored == STORED_ROUNDS:
            state, stored = materialize(state.mapInArrow(lambda batches, first=stored: store(batches, first), schema)), done
        for trees in models:
            trees.features.append(np.zeros((classes, 2 ** trees.depth - 1), np.int64))
            trees.cuts.append(np.zeros((classes, 2 ** trees.depth - 1), np.int64))
            trees.pending = np.zeros((classes, 2 ** trees.depth))
        for level in range(max(depths)):
            for (m, k), sums in _level_sums(state, models, stored, level, width).items():
                _split(models[m], k, level, sums, step)
        for trees in models:
            trees.leaves.append(trees.pending)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ranges, margins, label, fold = _unpack(batch, len(models), classes)
                for m, trees in enumerate(models):
                    own = fold == trees.left_out
                    if own.any():
                        found = (margins[own, m] + trees.margins(ranges[own], stored)).argmax(1)
                        yield pa.record_batch({"depth": pa.array([trees.depth] * len(found), pa.int32()),
                                               "label": label[own].astype(np.int32), "prediction": found.astype(np.int32)})

    counts = {depth: np.zeros((classes, classes), np.int64) for depth in depths}
    if folds:
        for row in state.mapInArrow(judge, "depth int, label int, prediction int").groupBy("depth", "label", "prediction").count().collect():
            counts[row.depth][row.label, row.prediction] = row["count"]
    return {trees.depth: (SoftmaxModel(trees, bounds), counts[trees.depth]) for trees in models if trees.left_out is None}


def weighted_f1(confusion: np.ndarray) -> float:
    """Mean F1 of the classes, weighted by their rows."""
    hits, labels, predicted = np.diag(confusion), confusion.sum(1), confusion.sum(0)
    scores = 2 * hits / np.maximum(1, labels + predicted)
    return float((scores * labels).sum() / max(1, labels.sum()))
