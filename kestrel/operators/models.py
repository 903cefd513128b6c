"""Model fitting, validation and search on Spark MLlib.

Training never collects rows to the driver; only coefficients, metrics and small summaries return.
Folds are explicit integer columns (see ``sampling.assign_folds``), so every model in a comparison sees
the same folds and every row is predicted exactly once by a model that did not train on it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from functools import partial
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       OneVsRest, RandomForestClassifier)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from kestrel.operators import evaluation
from kestrel.session import materialize

#: Models fitted at the same time. Each keeps its own binned copy of the training rows until it is done.
AT_ONCE = 5


def at_once(spark: SparkSession, calls: Sequence[Callable], limit: int = AT_ONCE) -> list:
    """Results of independent ``calls``, in their order, of which up to ``limit`` run at the same time.

    A fit is a long row of short Spark jobs, most of which leave cores idle; the jobs of other fits use them.
    """
    if not calls:
        return []
    with ThreadPool(min(limit, len(calls))) as pool:
        return pool.map(lambda call: call(), [inheritable_thread_target(spark)(call) for call in calls], chunksize=1)


def fold_numbers(df: DataFrame, fold_col: str = "fold") -> list[int]:
    return sorted(r[0] for r in df.select(fold_col).distinct().collect())


def fit_folds(df: DataFrame, make_estimator: Callable[[DataFrame], Estimator], fold_col: str = "fold") -> dict:
    """Per fold, in order, the model fitted on the other folds."""
    def fit(k):
        train = df.where(F.col(fold_col) != k)
        return make_estimator(train).fit(train)

    folds = fold_numbers(df, fold_col)
    return dict(zip(folds, at_once(df.sparkSession, [partial(fit, k) for k in folds])))


def assemble(df: DataFrame, feature_cols: Sequence[str], label: str | None = None,
             keep: Sequence[str] = ()) -> DataFrame:
    """``features`` vector from named columns (never by position), plus ``label`` as double."""
    out = VectorAssembler(inputCols=list(feature_cols), outputCol="features", handleInvalid="keep").transform(df)
    cols = [*keep, "features"]
    if label:
        cols.append(F.col(label).cast("double").alias("label"))
    return out.select(*cols)


def logistic(n_rows: int, c: float = 1.0, max_iter: int = 100) -> LogisticRegression:
    """L2 logistic regression equal to an unstandardised solver with inverse strength ``c``."""
    return LogisticRegression(regParam=1.0 / (c * max(n_rows, 1)), elasticNetParam=0.0, standardization=False,
                              maxIter=max_iter)


def linear_svm(n_rows: int, c: float = 1.0, max_iter: int = 100) -> LinearSVC:
    return LinearSVC(regParam=1.0 / (c * max(n_rows, 1)), standardization=False, maxIter=max_iter)


def decision_tree(seed: int = 0) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(impurity="gini", maxDepth=30, seed=seed)


def random_forest(trees: int = 100, seed: int = 0) -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=trees, featureSubsetStrategy="sqrt", seed=seed)


def boosted_trees(max_iter: int = 100, max_depth: int = 3, step: float = 0.1, seed: int = 0, **params) -> GBTClassifier:
    return GBTClassifier(maxIter=max_iter, maxDepth=max_depth, stepSize=step, seed=seed, **params)


def boosted_multiclass(**params) -> OneVsRest:
    """Three or more classes with one binary boosted model per class."""
    return OneVsRest(classifier=boosted_trees(**params))


def out_of_fold(df: DataFrame, make_estimator: Callable[[DataFrame], Estimator], fold_col: str = "fold",
                keep: Sequence[str] = ()) -> DataFrame:
    """One prediction per row from the model fitted on the other folds (k fits, each distributed)."""
    df = materialize(df)
    if len(fold_numbers(df, fold_col)) < 2:
        raise ValueError("out-of-fold prediction needs at least two folds")
    parts = [model.transform(df.where(F.col(fold_col) == k)).select(*keep, fold_col, "label", "prediction")
             for k, model in fit_folds(df, make_estimator, fold_col).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fold_accuracy(predictions: DataFrame, fold_col: str = "fold") -> DataFrame:
    """Rows and accuracy per fold of out-of-fold predictions."""
    return predictions.groupBy(F.col(fold_col).cast("int").alias(fold_col)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))


def fold_models(df: DataFrame, make_estimator: Callable[[DataFrame], Estimator], fold_col: str = "fold"):
    """Per fold: (fold, model fitted on the other folds, held-out accuracy)."""
    df = materialize(df)
    return [(k, model, accuracy(model.transform(df.where(F.col(fold_col) == k))))
            for k, model in fit_folds(df, make_estimator, fold_col).items()]


def grid_search(df: DataFrame, estimator: Estimator, grid: list[dict], metric: str = "accuracy",
                fold_col: str = "fold", parallelism: int = AT_ONCE) -> list[tuple[dict, float]]:
    """Mean cross-validated score of each parameter set, on the caller's fold column."""
    return _grid_scores(materialize(_for_trees(df)), estimator, grid, metric, fold_col, parallelism)


def _for_trees(df: DataFrame) -> DataFrame:
    """``df`` in at most as many partitions as tasks run at once.

    For every level of a tree each partition sends sums by node, feature and value range, however few rows it has. So what
    is sent depends on the number of cores and not on the number of rows.
    """
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def _grid_scores(df: DataFrame, estimator: Estimator, grid: list[dict], metric: str, fold_col: str,
                 parallelism: int = AT_ONCE) -> list[tuple[dict, float]]:
    evaluator = _evaluator(metric)

    def score(params: dict, k: int) -> float:
        settings = {estimator.getParam(name): value for name, value in params.items()}
        model = estimator.fit(df.where(F.col(fold_col) != k), settings)
        return evaluator.evaluate(model.transform(df.where(F.col(fold_col) == k)))

    folds = fold_numbers(df, fold_col)
    scores = at_once(df.sparkSession, [partial(score, params, k) for params in grid for k in folds], parallelism)
    return list(zip(grid, np.reshape(scores, (len(grid), len(folds))).mean(axis=1).tolist()))


def staged_search(df: DataFrame, estimator: Estimator, stages: list[dict[str, list]], base: dict,
                  metric: str = "accuracy", fold_col: str = "fold") -> list[dict]:
    """Run grids in sequence; each stage's best setting is fixed for the following stages.

    A stage often tries the winner of an earlier one again, or a default by its name. Such a setting keeps the score that
    it has: models with a fixed seed are fitted once per setting and fold.

    Returns one record per candidate: stage, parameters, score and whether it won its stage.
    """
    df = materialize(_for_trees(df))
    defaults = {param.name: value for param, value in estimator.extractParamMap().items()}
    known: dict[frozenset, float] = {}
    fixed = dict(base)
    records = []
    for i, stage in enumerate(stages, start=1):
        names = list(stage)
        grid = [dict(fixed, **dict(zip(names, values))) for values in _product([stage[n] for n in names])]
        settings = [frozenset((defaults | params).items()) for params in grid]
        new = {setting: params for setting, params in zip(settings, grid) if setting not in known}
        if new:
            known.update(zip(new, (score for _, score in _grid_scores(df, estimator, list(new.values()), metric, fold_col))))
        scores = [known[setting] for setting in settings]
        best = max(range(len(scores)), key=lambda j: (scores[j], -j))
        for j, (params, score) in enumerate(zip(grid, scores)):
            records.append({"stage": i, "params": {n: params[n] for n in names}, "score": score, "best": j == best})
        fixed = grid[best]
    return records


def _product(lists):
    if not lists:
        yield ()
        return
    for head in lists[0]:
        for tail in _product(lists[1:]):
            yield (head, *tail)


def _evaluator(metric: str):
    names = {"accuracy": "accuracy", "f1_weighted": "weightedFMeasure", "f1": "f1", "roc_auc": "areaUnderROC"}
    if metric == "roc_auc":
        from pyspark.ml.evaluation import BinaryClassificationEvaluator
        return BinaryClassificationEvaluator(metricName="areaUnderROC", rawPredictionCol="rawPrediction")
    return MulticlassClassificationEvaluator(metricName=names[metric])


def split_counts(model, feature_names: Sequence[str]) -> dict[str, int]:
    """Internal nodes testing each feature over all trees of a tree-ensemble model."""
    counts: dict[str, int] = {}
    for match in re.finditer(r"If \(feature (\d+) ", model.toDebugString):
        name = feature_names[int(match.group(1))]
        counts[name] = counts.get(name, 0) + 1
    return counts


def choose_rounds(df: DataFrame, fold_col: str, max_rounds: int = 100, patience: int = 50,
                  **params) -> tuple[int, list[float]]:
    """Boosting rounds minimising the mean held-out log loss over folds, with early stopping.

    Each fold fits ``max_rounds`` trees once and scores every prefix with ``evaluateEachIteration``; the
    search stops ``patience`` rounds after the last improvement of the mean curve.
    """
    df = materialize(df)
    fitted = fit_folds(df, lambda train: boosted_trees(max_iter=max_rounds, **params), fold_col)
    curves = [model.evaluateEachIteration(df.where(F.col(fold_col) == k)) for k, model in fitted.items()]
    mean = list(np.mean(np.array(curves), axis=0))
    best, best_loss = 0, math.inf
    for i, loss in enumerate(mean):
        if loss < best_loss:
            best, best_loss = i, loss
        elif i - best >= patience:
            break
    return best + 1, mean


def hard_auc(predictions: DataFrame) -> float | None:
    return evaluation.roc_auc(predictions, "label", "prediction")


def probability_auc(predictions: DataFrame) -> float | None:
    scored = predictions.withColumn("p1", vector_to_array("probability")[1])
    return evaluation.roc_auc(scored, "label", "p1")


def accuracy(predictions: DataFrame) -> float | None:
    return predictions.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]


def _cells(points: np.ndarray, rows: int) -> tuple | None:
    """Halve ``points`` along their widest column until ``rows`` or fewer are left: (column, cut, below, above)."""
    if len(points) <= rows or not np.ptp(points, axis=0).any():
        return None
    column = int(points.var(axis=0).argmax())
    values = points[:, column]
    cut = np.median(values)
    cut = cut if (values > cut).any() else values[values < cut].max()
    below = values <= cut
    return column, float(cut), _cells(points[below], rows), _cells(points[~below], rows)


def _cell_of(tree: tuple | None, points: np.ndarray) -> np.ndarray:
    found = np.ones(len(points), np.int64)
    waiting = [(tree, np.arange(len(points)), 1)]
    while waiting:
        node, at, number = waiting.pop()
        if node is None:
            found[at] = number
            continue
        column, cut, below, above = node
        low = points[at, column] <= cut
        waiting += [(below, at[low], 2 * number), (above, at[~low], 2 * number + 1)]
    return found


def _cut_columns(tree: tuple | None) -> set[int]:
    return {tree[0]} | _cut_columns(tree[2]) | _cut_columns(tree[3]) if tree else set()


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _nearest(asked: pa.Table, known: pa.Table, k: int) -> pa.Table:
    """The ``k`` known rows nearest to each asked one and not farther than its ``bound``; of equally near ones the smaller ids."""
    found = []
    if asked.num_rows and known.num_rows:
        known = known.sort_by("tid")
        q, t, bound = _vectors(asked["qv"]), _vectors(known["tv"]), asked["bound"].to_numpy()
        # Products of small whole numbers are exact, so equal distances stay equal.
        whole = all((np.abs(v) < 2 ** 20).all() and (v == np.floor(v)).all() for v in (q, t))
        for start in range(0, len(q), 500):
            part = q[start:start + 500]
            squares = ((part * part).sum(1)[:, None] + (t * t).sum(1) - 2 * part @ t.T if whole
                       else np.stack([((t - v) ** 2).sum(1) for v in part]))
            distance = np.nan_to_num(np.sqrt(squares), nan=np.finfo(float).max, posinf=np.finfo(float).max)
            row = np.arange(len(part))
            for _ in range(min(k, len(t))):
                best = distance.argmin(1)
                near = distance[row, best]
                kept = near <= bound[start:start + 500]
                found.append((start + row[kept], best[kept], near[kept]))
                distance[row, best] = np.inf
    i, j, near = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2 + (np.zeros(0),)
    return pa.table({"qid": asked["qid"].take(pa.array(i)), "tid": known["tid"].take(pa.array(j)), "dist": near,
                     "tl": known["tl"].take(pa.array(j))})


def knn_classify(train: DataFrame, test: DataFrame, k: int = 5, id_col: str = "id",
                 vector_col: str = "vector", label_col: str = "label", block_rows: int = 2000) -> DataFrame:
    """Exact k-nearest-neighbour vote for every test row (Euclidean; ties by smaller id, then smaller label).

    Space is cut into cells of about ``block_rows`` training rows, along cuts from a sample. A test row first meets its own
    cell; its k-th distance there bounds the other cells that can hold a nearer row, and only those are searched. Cells with
    more rows than others, such as those of equal rows, are shared among tasks.
    """
    n_train = train.count()
    known = train.select(F.col(id_col).alias("tid"), F.col(vector_col).alias("tv"), F.col(label_col).cast("int").alias("tl"))
    rows = test.select(F.col(id_col).alias("qid"), F.col(vector_col).alias("qv"))
    cells = min(math.ceil(n_train / block_rows), 1024)
    sample = known.select("tv").sample(min(1.0, 20 * cells / max(n_train, 1)), seed=0).limit(40 * cells).collect()
    points = np.array([r["tv"] for r in sample], float)
    tree = _cells(np.nan_to_num(points), 20) if len(points) and cells > 1 else None
    columns = sorted(_cut_columns(tree))

    @F.pandas_udf("long")
    def cell(vectors: pd.Series) -> pd.Series:
        return pd.Series(_cell_of(tree, np.stack(vectors.to_numpy()).astype(float)) if len(vectors) else [], dtype="int64")

    known = known.withColumn("cell", cell("tv"))
    bounds = known.groupBy("cell").agg(F.count("*").alias("n"), F.array(*[F.min(F.col("tv")[c]) for c in columns]).alias("low"),
                                       F.array(*[F.max(F.col("tv")[c]) for c in columns]).alias("high")).collect()
    numbers = np.array([r["cell"] for r in bounds], np.int64)
    low, high = (np.array([r[side] for r in bounds], float).reshape(len(bounds), len(columns)) for side in ("low", "high"))

    @F.pandas_udf("array<long>")
    def others(vectors: pd.Series, own: pd.Series, bound: pd.Series) -> pd.Series:
        found = []
        for vector, home, most in zip(vectors, own, bound):
            point = np.asarray(vector, float)[columns]
            gap = np.maximum(np.maximum(low - point, point - high), 0)
            far = np.sqrt((gap * gap).sum(1)) * (1 - 1e-9) > most
            found.append(numbers[~far & (numbers != home)])
        return pd.Series(found)

    def meet(asked: DataFrame) -> DataFrame:
        most = 10 * block_rows
        parts = F.broadcast(asked.groupBy("cell").agg(F.ceil(F.count("*") / most).alias("qs"))
                            .join(known.groupBy("cell").agg(F.ceil(F.count("*") / most).alias("ts")), "cell"))
        left = (asked.join(parts, "cell").withColumn("q", F.pmod(F.xxhash64("qid"), "qs"))
                .withColumn("t", F.explode(F.sequence(F.lit(0).cast("long"), F.col("ts") - 1))))
        right = (known.join(parts, "cell").withColumn("t", F.pmod(F.xxhash64("tid"), "ts"))
                 .withColumn("q", F.explode(F.sequence(F.lit(0).cast("long"), F.col("qs") - 1))))
        return (left.select("cell", "q", "t", "qid", "qv", "bound").groupBy("cell", "q", "t")
                .cogroup(right.select("cell", "q", "t", "tid", "tv", "tl").groupBy("cell", "q", "t"))
                .applyInArrow(lambda a, b: _nearest(a, b, k), "qid long, tid long, dist double, tl int"))

    rows = rows.withColumn("cell", cell("qv"))
    near = materialize(meet(rows.withColumn("bound", F.lit(float("inf")))))
    bound = near.groupBy("qid").agg(F.sort_array(F.collect_list("dist")).alias("d")).select("qid", F.get("d", F.lit(k - 1)).alias("bound"))
    bounded = rows.join(bound, "qid", "left").withColumn("bound", F.coalesce("bound", F.lit(float("inf"))))
    candidates = near.unionByName(meet(bounded.withColumn("cell", F.explode(others("qv", "cell", "bound")))))
    nearest = (candidates.groupBy("qid")
               .agg(F.slice(F.array_sort(F.collect_list(F.struct("dist", "tid", "tl"))), 1, k).alias("nn")))
    votes = (nearest.select("qid", F.explode("nn.tl").alias("vote"))
             .groupBy("qid", "vote").count())
    return (votes.groupBy("qid")
            .agg(F.min_by("vote", F.struct(-F.col("count"), F.col("vote"))).alias("predicted"))
            .withColumnRenamed("qid", id_col))


def covariance_eigenvalues(df: DataFrame, vector_col: str, dim: int) -> tuple[np.ndarray, int]:
    """Eigenvalues (descending) of the sample covariance of fixed-length vectors, from distributed sums.

    Each task adds its rows into a ``dim × dim`` cross-product, centred on the overall mean computed in a
    first pass; only those per-task sums (bounded by the dimension) reach the driver.
    """
    values = df.select(F.col(vector_col).alias("v"))
    mean_row = values.select(F.posexplode("v").alias("i", "x")).groupBy("i").agg(F.avg("x").alias("m")).collect()
    mean = np.zeros(dim)
    for r in mean_row:
        mean[r["i"]] = r["m"]

    def partial(batches):
        total = np.zeros((dim, dim))
        n = 0
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["v"].to_numpy()).astype(float) - mean
            total += x.T @ x
            n += len(x)
        yield pd.DataFrame({"n": [n], "sums": [total.ravel().tolist()]})

    parts = values.mapInPandas(partial, "n LONG, sums ARRAY<DOUBLE>").collect()
    n = sum(p["n"] for p in parts)
    scatter = np.sum([np.array(p["sums"]).reshape(dim, dim) for p in parts if p["n"]], axis=0)
    cov = scatter / (n - 1)
    return np.sort(np.linalg.eigvalsh(cov))[::-1], n


def pca_project(train: DataFrame, test: DataFrame, k: int, input_col: str = "features",
                output_col: str = "pca_features") -> tuple[DataFrame, DataFrame, list[float]]:
    """Centre on the training mean and project both sets on the top-k training components.

    Returns (projected train, projected test, explained variance ratios of the k components); the
    scaler and the components are fitted on the training rows only.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import PCA, StandardScaler

    pipeline = Pipeline(stages=[
        StandardScaler(inputCol=input_col, outputCol="__centred", withMean=True, withStd=False),
        PCA(k=k, inputCol="__centred", outputCol=output_col)])
    model = pipeline.fit(train)
    ratios = model.stages[-1].explainedVariance.toArray().tolist()
    return (model.transform(train).drop("__centred"), model.transform(test).drop("__centred"), ratios)
