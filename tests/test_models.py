"""Model operators on small planted-signal tables (made-up rows built by the test)."""

from __future__ import annotations

import threading

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from kestrel.operators import models
from kestrel.operators.sampling import assign_folds


def _planted(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = (x[:, 1] + 0.3 * rng.normal(size=n) > 0).astype(int)
    rows = [(i, float(a), float(b), float(c), int(t)) for i, ((a, b, c), t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "id long, noise1 double, signal double, noise2 double, y int")
    return assign_folds(models.assemble(df, ["noise1", "signal", "noise2"], "y", keep=["id", "y"]), "y", 5, ["id"])


def test_out_of_fold_predicts_each_row_once_and_beats_chance(spark):
    data = _planted(spark)
    preds = models.out_of_fold(data, lambda train: models.logistic(train.count()), keep=["id"]).collect()
    assert sorted(r["id"] for r in preds) == list(range(400))
    assert np.mean([r["label"] == r["prediction"] for r in preds]) > 0.8


class _Meeting(LogisticRegression):
    """A model whose fit ends only if another one is fitted at the same time."""

    barrier = threading.Barrier(2, timeout=60)

    def _fit(self, dataset):
        self.barrier.wait()
        return super()._fit(dataset)


def test_folds_are_fitted_at_the_same_time(spark):
    data = _planted(spark).where("fold < 4")
    found = models.fold_models(data, lambda train: _Meeting(maxIter=5))
    assert [k for k, _, _ in found] == [0, 1, 2, 3]
    for k, model, accuracy in found:
        alone = LogisticRegression(maxIter=5).fit(data.where(F.col("fold") != k))
        assert np.allclose(model.coefficients.toArray(), alone.coefficients.toArray())
        assert accuracy == models.accuracy(alone.transform(data.where(F.col("fold") == k)))


def test_grid_search_reports_every_candidate(spark):
    data = _planted(spark)
    grid = [{"maxDepth": 1, "maxIter": 5}, {"maxDepth": 2, "maxIter": 5}]
    scores = models.grid_search(data, models.boosted_trees(), grid)
    assert [p for p, _ in scores] == grid and all(0 <= s <= 1 for _, s in scores)


def test_search_fits_the_folds_of_one_setting_at_the_same_time(spark):
    data = _planted(spark).where("fold < 4")
    (params, score), = models.grid_search(data, _Meeting(), [{"maxIter": 5}])
    folds = [accuracy for _, _, accuracy in models.fold_models(data, lambda train: LogisticRegression(maxIter=5))]
    assert params == {"maxIter": 5} and np.isclose(score, np.mean(folds))


def test_searches_fit_on_no_more_partitions_than_cores(spark, monkeypatch):
    cores, found = spark.sparkContext.defaultParallelism, []
    data = _planted(spark).repartition(5 * cores)
    monkeypatch.setattr(models, "_grid_scores", lambda df, estimator, grid, *rest: found.append(df.rdd.getNumPartitions()) or [(p, 0.5) for p in grid])
    models.grid_search(data, models.boosted_trees(), [{"maxDepth": 1}])
    models.staged_search(data, models.boosted_trees(), [{"maxDepth": [1, 2]}], {})
    assert len(found) == 2 and max(found) <= cores


def test_staged_search_fits_each_setting_once(spark, monkeypatch):
    data = _planted(spark).cache()
    data.count()  # rows are dealt to tasks by where they are kept, which subsamples depend on
    fitted, score = [], models._grid_scores
    monkeypatch.setattr(models, "_grid_scores", lambda df, estimator, grid, *rest: fitted.extend(grid) or score(df, estimator, grid, *rest))
    stages = [{"maxDepth": [1, 2]}, {"minInstancesPerNode": [1, 50]}, {"subsamplingRate": [1.0, 0.5]}]
    records = models.staged_search(data, models.boosted_trees(), stages, {"maxIter": 3})
    assert [r["stage"] for r in records] == [1, 1, 2, 2, 3, 3] and len(fitted) == 4
    fixed = {"maxIter": 3}
    for stage in (1, 2, 3):
        own = [r for r in records if r["stage"] == stage]
        alone = models.grid_search(data, models.boosted_trees(), [fixed | r["params"] for r in own])
        assert np.allclose([r["score"] for r in own], [s for _, s in alone])
        best = max(own, key=lambda r: r["score"])
        assert [r["best"] for r in own] == [r is best for r in own]
        fixed |= best["params"]


def test_rounds_are_chosen_by_held_out_loss(spark):
    rounds, losses = models.choose_rounds(_planted(spark), "fold", max_rounds=4)
    assert len(losses) == 4 and losses[rounds - 1] == min(losses) < losses[0]


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    pts = rng.integers(0, 4, size=(60, 2)).astype(float)
    labels = rng.integers(0, 3, size=60)
    rows = [(i, [float(a), float(b)], int(c)) for i, ((a, b), c) in enumerate(zip(pts, labels))]
    df = spark.createDataFrame(rows, "id long, vector array<double>, label int")
    train, test = df.where("id % 3 <> 0"), df.where("id % 3 = 0")
    got = {r["id"]: r["predicted"] for r in models.knn_classify(train, test, k=5, block_rows=7).collect()}
    for i in range(0, 60, 3):
        cand = sorted((float(np.linalg.norm(pts[j] - pts[i])), j) for j in range(60) if j % 3)[:5]
        votes = {}
        for _, j in cand:
            votes[labels[j]] = votes.get(labels[j], 0) + 1
        assert got[i] == min(votes, key=lambda c: (-votes[c], c))


def test_knn_searches_cells_that_can_hold_a_nearer_row(spark):
    rng = np.random.default_rng(6)
    points = np.concatenate([rng.integers(0, 30, size=(200, 3)).astype(float), np.full((100, 3), 7.0), rng.normal(15, 9, size=(100, 3))])
    tree = models._cells(points, 20)
    sizes = np.unique(models._cell_of(tree, points), return_counts=True)[1]
    assert len(sizes) >= 16 and sorted(sizes)[-2] <= 20  # only equal rows stay together in a larger cell
    labels = rng.integers(0, 3, size=400)
    df = spark.createDataFrame([(i, p.tolist(), int(c)) for i, (p, c) in enumerate(zip(points, labels))],
                               "id long, vector array<double>, label int")
    for block_rows in (3, 2000):
        got = {r["id"]: r["predicted"] for r in models.knn_classify(df.where("id % 4 <> 0"), df.where("id % 4 = 0"), block_rows=block_rows).collect()}
        assert len(got) == 100
        for i, predicted in got.items():
            near = sorted((float(np.sqrt(((points[j] - points[i]) ** 2).sum())), j) for j in range(400) if j % 4)[:5]
            votes = np.bincount([labels[j] for _, j in near], minlength=3)
            assert predicted == votes.argmax()


def test_pca_projection_matches_numpy(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(200, 4)) @ np.diag([3.0, 1.0, 0.5, 0.1])
    df = spark.createDataFrame([(i, *map(float, row)) for i, row in enumerate(x)], "id long, a double, b double, "
                                                                                   "c double, d double")
    data = models.assemble(df, ["a", "b", "c", "d"], keep=["id"])
    train, test = data.where("id < 150"), data.where("id >= 150")
    _, projected, ratios = models.pca_project(train, test, 2)
    ev = np.sort(np.linalg.eigvalsh(np.cov(x[:150], rowvar=False)))[::-1]
    assert np.allclose(ratios, ev[:2] / ev.sum(), atol=1e-9)
    got = np.array([r["pca_features"].toArray() for r in projected.orderBy("id").collect()])
    centred = x[150:] - x[:150].mean(axis=0)
    assert np.allclose(np.abs(got[:, 0]).sum(), np.abs(centred @ np.linalg.eigh(np.cov(x[:150], rowvar=False))[1][:, -1]).sum())
