"""Risk classifiers on the training matrix.

Every trainer fits on the ``train`` split only and returns a
:class:`Trained` holding the model and a scorer; scores are computed by the
model on the executors (``transform``) and read out of the probability or
raw-prediction vector with ``vector_to_array``, never by a Python UDF.

The mini-batch gradient-descent trainers use ``pyspark.mllib``, the only
Spark API that exposes step size and batch fraction; their weights are a
short vector, so validation rows are scored with a JVM-side dot product.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Callable

from pyspark.ml import Model
from pyspark.ml.classification import (GBTClassifier, LinearSVC,
                                       LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.ml.forest import Forest

log = logging.getLogger("riskloom")

FEATURES = "fv"
LABEL = "label"


@dataclass
class Trained:
    """A fitted model and how to turn its output into a score column."""
    model: object
    score: Callable[[DataFrame], DataFrame]  # adds "score" (and "prediction")


def _prob1(model: Model, rows: DataFrame, prefix: str = "") -> DataFrame:
    out = model.transform(rows)
    return out.withColumn("score", vector_to_array(F.col(f"{prefix}probability"))[1])


def random_forest(num_trees: int = 500, max_depth: int = 10, seed: int = 0,
                  impurity: str = "gini", max_bins: int = 32,
                  prefix: str = "") -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol=FEATURES, labelCol=LABEL, numTrees=num_trees, maxDepth=max_depth,
        impurity=impurity, maxBins=max_bins, seed=seed,
        probabilityCol=f"{prefix}probability", rawPredictionCol=f"{prefix}rawPrediction",
        predictionCol=f"{prefix}prediction")


def boosted_trees(rounds: int = 6, max_depth: int = 5, step: float = 0.1,
                  max_bins: int = 32, seed: int = 0, prefix: str = "") -> GBTClassifier:
    est = GBTClassifier(
        featuresCol=FEATURES, labelCol=LABEL, maxIter=rounds, maxDepth=max_depth,
        stepSize=step, maxBins=max_bins, lossType="logistic", seed=seed,
        predictionCol=f"{prefix}prediction")
    return (est.setProbabilityCol(f"{prefix}probability")
            .setRawPredictionCol(f"{prefix}rawPrediction"))


def fit_probabilistic(estimator, train: DataFrame) -> Trained:
    model = estimator.fit(train)

    def score(rows: DataFrame) -> DataFrame:
        return _prob1(model, rows).drop("probability", "rawPrediction")

    return Trained(model, score)


def large_forest(num_trees: int = 500, max_depth: int = 10, seed: int = 0, prefix: str = "") -> Forest:
    """A forest of many or deep trees; :func:`random_forest` has more settings and tells feature importance."""
    return Forest(featuresCol=FEATURES, labelCol=LABEL, numTrees=num_trees, maxDepth=max_depth, seed=seed,
                  probabilityCol=f"{prefix}probability", predictionCol=f"{prefix}prediction")


def train_random_forest(train: DataFrame, num_trees: int = 500, max_depth: int = 10, seed: int = 0) -> Trained:
    return fit_probabilistic(large_forest(num_trees, max_depth, seed), train)


def train_boosted_trees(train: DataFrame, rounds: int = 6, seed: int = 0, **kw) -> Trained:
    return fit_probabilistic(boosted_trees(rounds, seed=seed, **kw), train)


def train_logistic(train: DataFrame) -> Trained:
    """Logistic regression with intercept and no penalty."""
    return fit_probabilistic(
        LogisticRegression(featuresCol=FEATURES, labelCol=LABEL, regParam=0.0,
                           fitIntercept=True, maxIter=100), train)


def train_linear_svm(train: DataFrame) -> Trained:
    """Linear SVM (hinge loss), library defaults; the score is the margin."""
    model = LinearSVC(featuresCol=FEATURES, labelCol=LABEL).fit(train)

    def score(rows: DataFrame) -> DataFrame:
        out = model.transform(rows)
        return out.withColumn("score", vector_to_array("rawPrediction")[1]) \
                  .drop("rawPrediction")

    return Trained(model, score)


def train_boosted_trees_by_loss(train: DataFrame, loss: str = "squared",
                                rounds: int = 100, step: float = 0.001,
                                max_depth: int = 3, max_bins: int = 32,
                                seed: int = 0) -> Trained:
    """Boosted regression trees on the target ``2*label - 1`` with squared
    or absolute loss; the score is the ensemble output, class 1 above 0."""
    target = train.withColumn("_target", 2.0 * F.col(LABEL) - 1.0)
    model = GBTRegressor(featuresCol=FEATURES, labelCol="_target", lossType=loss,
                         maxIter=rounds, stepSize=step, maxDepth=max_depth,
                         maxBins=max_bins, seed=seed,
                         predictionCol="_margin").fit(target)

    def score(rows: DataFrame) -> DataFrame:
        out = model.transform(rows)
        return (out.withColumn("score", F.col("_margin"))
                .withColumn("prediction", (F.col("_margin") > 0).cast("double"))
                .drop("_margin"))

    return Trained(model, score)


# --------------------------------------------------------------------------
# mini-batch gradient descent (pyspark.mllib)
# --------------------------------------------------------------------------

def _labeled_points(rows: DataFrame):
    from pyspark.mllib.linalg import Vectors as MLlibVectors
    from pyspark.mllib.regression import LabeledPoint
    return rows.select(LABEL, "features").rdd.map(
        lambda r: LabeledPoint(r[0], MLlibVectors.dense(r[1])))


def _dot(weights: list[float], intercept: float):
    # as text, which is one call for all weights
    w = F.expr(f"array({', '.join(f"double('{float(x)!r}')" for x in weights)})")
    dot = F.aggregate(F.zip_with(F.col("features"), w, lambda a, b: a * b),
                      F.lit(0.0), lambda acc, x: acc + x)
    return dot + F.lit(float(intercept))


def labeled_points(rows: DataFrame):
    """The rows as an RDD of labelled points for the gradient-descent
    trainers; persist it when several fits share it."""
    return _labeled_points(rows)


def train_sgd(train: DataFrame, kind: str = "logistic", iterations: int = 100,
              step: float = 1.0, batch_fraction: float = 1.0, l2: float = 0.01,
              intercept: bool = False, tolerance: float = 0.001,
              points=None, width: int | None = None) -> Trained:
    """Linear logistic regression or SVM by mini-batch gradient descent on
    the raw features.  Scores: probability of class 1 (logistic, class 1
    above 0.5) or the margin (SVM, class 1 above 0).  ``points`` may hold
    the training rows already converted by :func:`labeled_points`, and
    ``width`` their number of features."""
    from pyspark.mllib.classification import LogisticRegressionWithSGD, SVMWithSGD
    points = points if points is not None else _labeled_points(train)
    # without start weights, the trainers look up a row once more for their number
    start = [0.0] * len(points.first().features) if width is None else [0.0] * width
    if kind == "logistic":
        model = LogisticRegressionWithSGD.train(
            points, iterations=iterations, step=step, miniBatchFraction=batch_fraction,
            initialWeights=start, regParam=l2, regType="l2", intercept=intercept, convergenceTol=tolerance)
    elif kind == "svm":
        model = SVMWithSGD.train(
            points, iterations=iterations, step=step, regParam=l2, initialWeights=start,
            miniBatchFraction=batch_fraction, regType="l2", intercept=intercept,
            convergenceTol=tolerance)
    else:
        raise ValueError(f"unknown kind {kind!r}")
    weights = model.weights.toArray().tolist()
    margin = _dot(weights, model.intercept)

    def score(rows: DataFrame) -> DataFrame:
        if kind == "logistic":
            prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
            return rows.withColumn("score", prob) \
                       .withColumn("prediction", (F.col("score") > 0.5).cast("double"))
        return rows.withColumn("score", margin) \
                   .withColumn("prediction", (F.col("score") > 0).cast("double"))

    return Trained(model, score)


def validation_scores(trained: Trained, rows: DataFrame,
                      with_prediction: bool = False) -> DataFrame:
    """(id, label, score[, prediction]) for the validation rows."""
    scored = trained.score(rows.where(F.col("split") == "validation"))
    cols = ["id", LABEL, "score"] + (["prediction"] if with_prediction else [])
    return scored.select(*cols)
