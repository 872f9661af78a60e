"""Stacked ensemble: four base classifiers under a logistic meta-model.

The in-sample ensemble is a plain ``spark.ml`` ``Pipeline`` - the base
classifiers write prefixed probability columns, ``VectorAssembler`` and
``VectorSlicer`` keep each base's class-1 probability, and a logistic
regression fits on those - so the fitted ensemble saves and loads like any
pipeline.  Fitting the pipeline on the train rows trains the meta-model on
scores of rows the bases were fitted on; :func:`out_of_fold_ensemble`
avoids that by scoring each train row with bases fitted without its fold.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.ml.metrics import exact_auc
from riskloom.ml.models import FEATURES, LABEL, boosted_trees, large_forest
from riskloom.sources.sinks import stored

# Base models of the ensemble: name -> (kind, trees or rounds, depth).
BASE_MODELS = {
    "rf500": ("forest", 500, 10),
    "gbt6": ("boosting", 6, 5),
    "rf250": ("forest", 250, 20),
    "rf100": ("forest", 100, 10),
}


def base_estimators(models: dict | None = None, seed: int = 0) -> list:
    models = models or BASE_MODELS
    stages = []
    for name, (kind, size, depth) in models.items():
        if kind == "forest":
            stages.append(large_forest(size, depth, seed, prefix=f"{name}_"))
        else:
            stages.append(boosted_trees(size, max_depth=depth, seed=seed, prefix=f"{name}_"))
    return stages


def _meta_stages(names: list[str]) -> list:
    assembler = VectorAssembler(inputCols=[f"{n}_probability" for n in names],
                                outputCol="_base_probs")
    slicer = VectorSlicer(inputCol="_base_probs", outputCol="_meta_fv",
                          indices=[2 * i + 1 for i in range(len(names))])
    meta = LogisticRegression(featuresCol="_meta_fv", labelCol=LABEL,
                              probabilityCol="meta_probability",
                              rawPredictionCol="meta_rawPrediction",
                              predictionCol="meta_prediction")
    return [assembler, slicer, meta]


def fit_bases(train: DataFrame, models: dict | None = None, seed: int = 0) -> PipelineModel:
    """The fitted bases.  They do not need each other and are fitted at the same time: boosting
    runs many short jobs one after another, which leave most cores to the forests."""
    estimators = base_estimators(models, seed)
    with ThreadPool(len(estimators)) as pool:
        return PipelineModel(pool.map(inheritable_thread_target(train.sparkSession)(lambda base: base.fit(train)), estimators, 1))


def base_scores(bases: PipelineModel, rows: DataFrame, names: list[str]) -> DataFrame:
    """Rows with one class-1 probability column per base model."""
    out = bases.transform(rows)
    return out.select(*rows.columns, *[vector_to_array(f"{n}_probability")[1].alias(n)
                                       for n in names])


def fit_stacked_ensemble(train: DataFrame, models: dict | None = None,
                         seed: int = 0) -> PipelineModel:
    """Bases and meta-model in one pipeline, meta fitted in-sample.

    The base scores are kept while the meta-model is fitted, so that rows pass through the trees once."""
    names = list(models or BASE_MODELS)
    bases = fit_bases(train, models, seed)
    scored = bases.transform(train).select(LABEL, *[f"{n}_probability" for n in names]).persist()
    meta = Pipeline(stages=_meta_stages(names)).fit(scored)
    scored.unpersist()
    return PipelineModel(bases.stages + meta.stages)


def ensemble_scores(model: PipelineModel, rows: DataFrame,
                    bases: list[str] | None = None) -> DataFrame:
    """Rows with the ensemble's ``score`` and those of the named bases."""
    out = model.transform(rows)
    return out.select(*rows.columns, vector_to_array("meta_probability")[1].alias("score"),
                      *[vector_to_array(f"{n}_probability")[1].alias(n) for n in bases or []])


def measures(scored: DataFrame, bases: list[str]) -> DataFrame:
    """(model, auc) of the ensemble (``stacked``) and each base over scored rows."""
    return aucs(scored.withColumnRenamed("score", "stacked"), ["stacked", *bases])


def aucs(scored: DataFrame, names: list[str]) -> DataFrame:
    """(model, auc) for each of the named score columns, in this order."""
    each = exact_auc(scored.unpivot([LABEL], names, "model", "score"), "score", LABEL, ["model"])
    return each.select("model", "auc").orderBy(F.array_position(F.array(*map(F.lit, names)), F.col("model")))


def fold_column(folds: int, seed: int = 17):
    """Fold number 0..folds-1 from a seeded hash of the id."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(folds))


def out_of_fold_ensemble(train: DataFrame, valid: DataFrame, folder: str, folds: int = 3,
                         models: dict | None = None, seed: int = 0):
    """Meta-model fitted on out-of-fold base scores.

    Base scores are written below ``folder``, so that rows pass through the trees once.
    Returns (validation rows scored by the out-of-fold ensemble, the same
    rows scored by the in-sample ensemble, fitted bases, meta-model)."""
    models = models or BASE_MODELS
    names = list(models)
    train = train.withColumn("_fold", fold_column(folds)).persist()
    try:
        oof = None
        for k in range(folds):
            bases = fit_bases(train.where(F.col("_fold") != k), models, seed)
            part = stored(base_scores(bases, train.where(F.col("_fold") == k), names).select("id", LABEL, *names), f"{folder}/fold={k}")
            oof = part if oof is None else oof.unionByName(part)
        meta_in = VectorAssembler(inputCols=names, outputCol="_meta_fv").transform(oof)
        meta = LogisticRegression(featuresCol="_meta_fv", labelCol=LABEL).fit(meta_in)
        full_bases = fit_bases(train, models, seed)
        assemble = VectorAssembler(inputCols=names, outputCol="_meta_fv")
        both = train.select("id", LABEL, FEATURES, F.lit(True).alias("fitted")).union(
            valid.select("id", LABEL, FEATURES, F.lit(False)))
        scores = assemble.transform(stored(base_scores(full_bases, both, names).drop(FEATURES), f"{folder}/all_rows"))
        valid_bases = scores.where("NOT fitted")
        scored = meta.transform(valid_bases).withColumn(
            "score", vector_to_array("probability")[1])
        # the in-sample meta-model, for comparison: fitted on the scores the
        # fully fitted bases give their own training rows
        in_sample = LogisticRegression(featuresCol="_meta_fv", labelCol=LABEL).fit(
            scores.where("fitted"))
        in_sample_scored = in_sample.transform(valid_bases).withColumn(
            "score", vector_to_array("probability")[1])
        return scored, in_sample_scored, full_bases, meta
    finally:
        train.unpersist()
