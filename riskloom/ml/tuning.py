"""Grid searches: one fit per parameter combination, measured on the
validation split.

The train and validation rows are persisted once and shared by every
trial.  Fits run one after another on the cluster (each is itself a
distributed job).  The fitted models are then measured together, since measuring takes
many short stages whose number does not depend on how many models there are.  Only each
trial's one-row measures come back to the driver, and the trials table is built from those.
"""

from __future__ import annotations

import itertools
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.ml.metrics import classification_report
from riskloom.ml.models import (Trained, boosted_trees, fit_probabilistic,
                                labeled_points, random_forest,
                                train_boosted_trees_by_loss, train_sgd)

# Forest grid: trees x impurity x depth x bins.
FOREST_GRID = {"num_trees": [4, 5], "impurity": ["gini", "entropy"],
               "max_depth": [3, 4], "max_bins": [10, 20]}
# Boosting grid: loss x rounds x learning rate x depth x bins.
BOOSTING_GRID = {"loss": ["log", "squared", "absolute"], "rounds": [3, 4],
                 "learning_rate": [0.001, 0.01], "max_depth": [3, 4],
                 "max_bins": [10, 5]}
# Gradient-descent grid for logistic regression and SVM.
SGD_GRID = {"iterations": [10, 15], "step": [0.1, 1.0],
            "batch_fraction": [0.5, 1.0], "l2": [0.5, 2.0]}

METRICS = ["auc_hard", "auc", "precision_1", "recall_1", "accuracy", "weighted_f1"]


def grid(params: dict[str, list]) -> list[dict]:
    """Combinations in grid order: first list outermost, last innermost."""
    names = list(params)
    return [dict(zip(names, combo)) for combo in itertools.product(*params.values())]


def _forest(train: DataFrame, p: dict) -> Trained:
    return fit_probabilistic(random_forest(p["num_trees"], p["max_depth"], seed=0,
                                           impurity=p["impurity"], max_bins=p["max_bins"]),
                             train)


def _boosting(train: DataFrame, p: dict) -> Trained:
    if p["loss"] == "log":
        est = boosted_trees(p["rounds"], max_depth=p["max_depth"], step=p["learning_rate"],
                            max_bins=p["max_bins"])
        return fit_probabilistic(est, train)
    return train_boosted_trees_by_loss(train, p["loss"], p["rounds"], p["learning_rate"],
                                       p["max_depth"], p["max_bins"])


def _sgd(kind: str):
    def fit(train: DataFrame, p: dict, points=None, width: int | None = None) -> Trained:
        return train_sgd(train, kind, p["iterations"], p["step"], p["batch_fraction"],
                         p["l2"], points=points, width=width)
    return fit


FITTERS = {"forest": _forest, "boosting": _boosting,
           "logistic": _sgd("logistic"), "svm": _sgd("svm")}
GRIDS = {"forest": FOREST_GRID, "boosting": BOOSTING_GRID,
         "logistic": SGD_GRID, "svm": SGD_GRID}


def _param_type(values: list) -> T.DataType:
    v = values[0]
    if isinstance(v, str):
        return T.StringType()
    if isinstance(v, float):
        return T.DoubleType()
    return T.IntegerType()


def measures(fitted: list[Trained], valid: DataFrame) -> dict[int, list[float | None]]:
    """The ``METRICS`` of each model on the validation rows, by its number from 1."""
    scored = reduce(DataFrame.union, [
        trained.score(valid).select(F.lit(trial).alias("trial"), "label", "score", "prediction")
        for trial, trained in enumerate(fitted, start=1)]).persist()
    report = classification_report(scored, "score", "label", prediction="prediction", groups=["trial"])
    found = {r.trial: [r[m] for m in METRICS] for r in report.collect()}
    scored.unpersist()
    return found


def grid_search(spark: SparkSession, rows: DataFrame, kind: str,
                params: dict[str, list] | None = None) -> DataFrame:
    """One row per trial: trial number, parameters, validation measures
    (as in the classification report, from hard predictions) and seconds: those of
    the fit and an equal share of those that measuring all models took."""
    params = params or GRIDS[kind]
    fitter = FITTERS[kind]
    train = rows.where(F.col("split") == "train").persist()
    valid = rows.where(F.col("split") == "validation").persist()
    # the gradient-descent trainers take an RDD of labelled points: convert
    # the train rows once and share them across the trials
    points = labeled_points(train).persist() if kind in ("logistic", "svm") else None
    fits = []
    try:
        width = len(points.first().features) if points is not None else None
        for p in grid(params):
            t0 = time.perf_counter()
            trained = fitter(train, p, points, width) if points is not None else fitter(train, p)
            fits.append((trained, time.perf_counter() - t0))
        t0 = time.perf_counter()
        measured = measures([trained for trained, _ in fits], valid)
        share = (time.perf_counter() - t0) / max(len(fits), 1)
        results = [(trial, *p.values(), *measured.get(trial, [None] * len(METRICS)), seconds + share)
                   for trial, (p, (_, seconds)) in enumerate(zip(grid(params), fits), start=1)]
    finally:
        train.unpersist()
        valid.unpersist()
        if points is not None:
            points.unpersist()
    schema = T.StructType(
        [T.StructField("trial", T.IntegerType())]
        + [T.StructField(n, _param_type(v)) for n, v in params.items()]
        + [T.StructField(m, T.DoubleType()) for m in METRICS]
        + [T.StructField("seconds", T.DoubleType())])
    return spark.createDataFrame(results, schema)


def best_trial(trials: DataFrame) -> DataFrame:
    """The trial with the highest ``auc_hard``; ties go to the earliest."""
    return trials.orderBy(F.desc_nulls_last("auc_hard"), F.asc("trial")).limit(1)
