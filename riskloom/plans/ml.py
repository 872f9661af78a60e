"""Model jobs over a folder holding ``risk_matrix`` (and, for the end-to-end
scoring job, the raw logs and roster).

Each job returns a DataFrame; measures the job reports (validation AUC, the
best trial, ...) are logged on the ``riskloom`` logger and kept as the table
that ``riskloom.ml.reports.reported_measures`` reads.  Library defaults keep the
full model sizes.  ``partitions`` is the number of parts of the training matrix: fitted
models depend on it a little, so it is a fixed number and not taken from the cluster.
"""

from __future__ import annotations

import uuid
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.ml import calibration, importance, intervals, metrics, models, stacking, tuning
from riskloom.ml.data import (TRAINING_PARTS, split_column, spread, three_way_split_column,
                              training_rows, with_vector)
from riskloom.ml.reports import report
from riskloom.operators.ranges import RANGE_COLUMNS, growing_range_features
from riskloom.sources.logs import (LogTables, load_call_log, load_roster,
                                   load_training_matrix as _load_matrix,
                                   matrix_feature_names)
from riskloom.sources.sinks import stored, write_table
from riskloom.session import shared_dir


def _rows(spark, data_dir, partitions) -> DataFrame:
    return training_rows(spark, data_dir, partitions)


def _train(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == "train")


def _report_auc(name: str, scored: DataFrame) -> None:
    report(scored.sparkSession, name, {"validation AUC": metrics.auc_value(scored)})


def _report_row(job: str, rows: DataFrame) -> None:
    """Reports the numbers in the first row."""
    row = rows.first()
    if row:
        report(rows.sparkSession, job, {k: v for k, v in row.asDict().items() if not isinstance(v, str)})


def load_training_matrix(spark, data_dir):
    """(id, features array of 71 doubles with nulls as 0, label)."""
    return _load_matrix(LogTables(spark, data_dir).risk_matrix())


def split_dataset(spark, data_dir):
    """(id, split): repeatable 80/20 split by a seeded hash of the id."""
    return _load_matrix(LogTables(spark, data_dir).risk_matrix()).select(
        "id", split_column().alias("split"))


def three_way_split(spark, data_dir):
    """(id, split): repeatable train, validation and test parts, 8 to 1 to 1.
    The part sizes are reported."""
    parts = _load_matrix(LogTables(spark, data_dir).risk_matrix()).select(
        "id", three_way_split_column().alias("split"))
    report(spark, "three-way split", {r.split: r.rows for r in split_sizes(parts).collect()})
    return parts


def split_sizes(parts: DataFrame) -> DataFrame:
    """Number of rows in each part of a split."""
    return parts.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


def univariate_feature_auc(spark, data_dir):
    """Screens every matrix feature by the AUC of its raw value as a score."""
    matrix = LogTables(spark, data_dir).risk_matrix()
    return metrics.univariate_feature_auc(matrix, matrix_feature_names(matrix))


def roc_curve(spark, data_dir, column: str = "f002"):
    """False and true positive rates at every distinct value of one matrix column."""
    return metrics.roc_curve(LogTables(spark, data_dir).risk_matrix(), column, "lable")


def binned_roc_auc(spark, data_dir, column: str = "f002"):
    """AUC of one matrix column from at most 1,000 equal-frequency bins."""
    return metrics.binned_auc(LogTables(spark, data_dir).risk_matrix(), column, "lable")


def classification_report(spark, data_dir, column: str = "f003", threshold: float = 0.5):
    """Confusion counts and measures of one [0, 1] column thresholded at 0.5, plus its AUC."""
    return metrics.classification_report(LogTables(spark, data_dir).risk_matrix(),
                                         column, "lable", threshold)


def _fit_and_score(name, rows, trained, with_prediction=False):
    # kept, so that the rows pass through the model once for the measure and the result
    scored = models.validation_scores(trained, rows, with_prediction).persist()
    _report_auc(name, scored)
    return scored


def train_random_forest(spark, data_dir, num_trees: int = 500, max_depth: int = 10, partitions: int = TRAINING_PARTS):
    """Validation scores of a random forest fitted on the train split."""
    rows = _rows(spark, data_dir, partitions)
    return _fit_and_score("random forest", rows,
                          models.train_random_forest(_train(rows), num_trees, max_depth))


def train_boosted_trees(spark, data_dir, rounds: int = 6, partitions: int = TRAINING_PARTS):
    """Validation scores of logistic-loss boosted trees fitted on the train split."""
    rows = _rows(spark, data_dir, partitions)
    return _fit_and_score("boosted trees", rows, models.train_boosted_trees(_train(rows), rounds))


def train_boosted_trees_by_loss(spark, data_dir, loss: str = "squared", partitions: int = TRAINING_PARTS):
    """Validation margins and classes of boosted trees with squared or absolute loss."""
    rows = _rows(spark, data_dir, partitions)
    scored = models.validation_scores(
        models.train_boosted_trees_by_loss(_train(rows), loss), rows, with_prediction=True)
    _report_row(f"boosted trees, {loss} loss",
                metrics.classification_report(scored, "score", "label", prediction="prediction"))
    return scored


def train_logistic(spark, data_dir, partitions: int = TRAINING_PARTS):
    """Validation probabilities of an unpenalised logistic regression."""
    rows = _rows(spark, data_dir, partitions)
    return _fit_and_score("logistic regression", rows, models.train_logistic(_train(rows)))


def train_linear_svm(spark, data_dir, partitions: int = TRAINING_PARTS):
    """Validation margins of a linear support vector machine."""
    rows = _rows(spark, data_dir, partitions)
    return _fit_and_score("linear SVM", rows, models.train_linear_svm(_train(rows)))


def _sgd_job(spark, data_dir, kind, partitions):
    rows = _rows(spark, data_dir, partitions)
    scored = models.validation_scores(models.train_sgd(_train(rows), kind), rows,
                                      with_prediction=True)
    _report_row(f"{kind} by gradient descent",
                metrics.classification_report(scored, "score", "label", prediction="prediction"))
    return scored


def train_logistic_sgd(spark, data_dir, partitions: int = TRAINING_PARTS):
    """Validation probabilities of logistic regression fitted by mini-batch gradient descent."""
    return _sgd_job(spark, data_dir, "logistic", partitions)


def train_svm_sgd(spark, data_dir, partitions: int = TRAINING_PARTS):
    """Validation margins of a linear SVM fitted by mini-batch gradient descent."""
    return _sgd_job(spark, data_dir, "svm", partitions)


def score_subscribers(spark, data_dir, num_trees: int = 500, max_depth: int = 10, partitions: int = TRAINING_PARTS):
    """Forest fitted on the train split scores every matrix row."""
    rows = _rows(spark, data_dir, partitions)
    trained = models.train_random_forest(_train(rows), num_trees, max_depth)
    scored = trained.score(rows).select("id", "split", "label", "score").persist()
    _report_auc("scored forest", scored.where(F.col("split") == "validation"))
    return scored.select("id", "split", "score")


def feature_importance(spark, data_dir, partitions: int = TRAINING_PARTS):
    """The 71 matrix features ranked by a small forest's impurity importance."""
    rows = _rows(spark, data_dir, partitions)
    names = matrix_feature_names(LogTables(spark, data_dir).risk_matrix())
    return importance.feature_importance(spark, _train(rows), names)


def select_features(spark, data_dir, threshold: float = importance.IMPORTANCE_THRESHOLD, partitions: int = TRAINING_PARTS):
    """Features with importance of at least the threshold; the forest is refitted on them."""
    rows = _rows(spark, data_dir, partitions)
    names = matrix_feature_names(LogTables(spark, data_dir).risk_matrix())
    kept, model, narrowed = importance.select_features(spark, rows, names, threshold)
    if model is not None:
        _report_auc("forest on selected features",
                    models.validation_scores(model, narrowed))
    return kept


def _grid(spark, data_dir, kind, partitions):
    trials = tuning.grid_search(spark, _rows(spark, data_dir, partitions), kind)
    _report_row(f"best {kind} trial", tuning.best_trial(trials))
    return trials


def grid_search_forest(spark, data_dir, partitions: int = TRAINING_PARTS):
    """One row of validation measures per random-forest parameter combination."""
    return _grid(spark, data_dir, "forest", partitions)


def grid_search_boosting(spark, data_dir, partitions: int = TRAINING_PARTS):
    """One row of validation measures per boosted-trees parameter combination."""
    return _grid(spark, data_dir, "boosting", partitions)


def grid_search_logistic(spark, data_dir, partitions: int = TRAINING_PARTS):
    """One row of validation measures per gradient-descent logistic combination."""
    return _grid(spark, data_dir, "logistic", partitions)


def grid_search_svm(spark, data_dir, partitions: int = TRAINING_PARTS):
    """One row of validation measures per gradient-descent SVM combination."""
    return _grid(spark, data_dir, "svm", partitions)


def base_model_scores(spark, data_dir, base_models: dict | None = None, partitions: int = TRAINING_PARTS):
    """Class-1 probabilities of the ensemble's bases for every matrix row."""
    rows = _rows(spark, data_dir, partitions)
    names = list(base_models or stacking.BASE_MODELS)
    train = _train(rows).persist()
    bases = stacking.fit_bases(train, base_models)
    train.unpersist()
    scored = stacking.base_scores(bases, rows.select("id", "split", "label", "fv"), names).select("id", "split", "label", *names)
    scored = stored(scored, f"{shared_dir(spark)}/base_scores/{uuid.uuid4().hex}")  # so that rows pass through the trees once
    valid = scored.where(F.col("split") == "validation")
    report(spark, "base models", {f"{r.model} validation AUC": r.auc for r in stacking.aucs(valid, names).collect()})
    return scored


def auc_intervals(spark, data_dir, replicates: int = 1000, seed: int = 0, base_models: dict | None = None, partitions: int = TRAINING_PARTS):
    """The AUC of each base model on the validation rows, with a 95% interval from resampling these."""
    names = list(base_models or stacking.BASE_MODELS)
    scores = base_model_scores(spark, data_dir, base_models, partitions).where("split = 'validation'")
    return intervals.auc_intervals(scores.unpivot(["id", "label"], names, "model", "score"), replicates, seed)


def calibrated_risk_scores(spark, data_dir, out_dir: str | None = None, num_trees: int = 500, max_depth: int = 10,
                           partitions: int = TRAINING_PARTS):
    """Forest scores of validation and test rows, and these scores corrected to read as probabilities.

    The correction is learned on validation rows.  For the test rows a table of
    predicted against observed shares is written to ``reliability`` below ``out_dir`` (by
    default a new folder below the shared one), and the Brier score is
    reported before and after."""
    rows = _rows(spark, data_dir, partitions).withColumn("split", three_way_split_column())
    forest = models.train_random_forest(_train(rows), num_trees, max_depth)
    folder = out_dir or f"{shared_dir(spark)}/calibration/{uuid.uuid4().hex}"
    scored = stored(forest.score(rows.where("split <> 'train'")).select("id", "split", "label", "score"), f"{folder}/scores")
    result = calibration.calibrated(scored)
    test = result.where("split = 'test'")
    write_table(calibration.reliability_table(test, "calibrated"), f"{folder}/reliability")
    report(spark, f"calibration, reliability in {folder}/reliability", {
        f"test Brier score of {name}": calibration.brier_score(test, name) for name in ("score", "calibrated")})
    return result


def stacked_ensemble(spark, data_dir, save_to: str | None = None,
                     base_models: dict | None = None, partitions: int = TRAINING_PARTS):
    """In-sample stacked ensemble; the fitted pipeline is saved below the
    shared folder (or ``save_to``) so it can score later.  The validation AUCs
    of the ensemble and of each base are reported."""
    rows = _rows(spark, data_dir, partitions).select("id", "split", "label", "fv")
    train = _train(rows).persist()
    model = stacking.fit_stacked_ensemble(train, base_models)
    train.unpersist()
    path = save_to or f"{shared_dir(spark)}/models/stacked_ensemble"
    model.write().overwrite().save(path)
    names = list(base_models or stacking.BASE_MODELS)
    scored = stacking.ensemble_scores(
        model, rows.where(F.col("split") == "validation"), names).persist()
    report(spark, "stacked ensemble",
           {f"{r.model} validation AUC": r.auc for r in stacking.measures(scored, names).collect()})
    return scored.select("id", "label", "score")


def out_of_fold_stacking(spark, data_dir, folds: int = 3, partitions: int = TRAINING_PARTS):
    """Validation scores of a stacked ensemble whose meta-model learns from out-of-fold scores."""
    rows = _rows(spark, data_dir, partitions).select("id", "split", "label", "fv")
    valid = rows.where(F.col("split") == "validation")
    folder = f"{shared_dir(spark)}/stacking/{uuid.uuid4().hex}"
    scored, in_sample, _, _ = stacking.out_of_fold_ensemble(_train(rows), valid, folder, folds)
    _report_auc("out-of-fold stacked ensemble", scored)
    _report_auc("in-sample stacked ensemble", in_sample)
    return scored.select("id", "label", "score")


def select_risk_model(spark, data_dir, save_to: str | None = None,
                      base_models: dict | None = None, partitions: int = TRAINING_PARTS):
    """Fits every classifier on the train part, chooses the one with the best
    validation AUC and reports it on the test part, which no fit or choice sees.

    The chosen model is saved as a pipeline to ``save_to``, a folder that does
    not exist yet (by default a new one below the shared folder);
    ``PipelineModel.load`` reads it, and the measures name it.  The bases are taken from the fitted
    ensemble, so each is fitted once."""
    rows = _rows(spark, data_dir, partitions).withColumn("split", three_way_split_column())
    report(spark, "model choice, rows", {r.split: r.rows for r in split_sizes(rows).collect()})
    train = _train(rows).persist()
    with ThreadPool(1) as pool:  # the linear models take many short passes, which fit in beside the ensemble's long ones
        fitting = pool.map_async(inheritable_thread_target(spark)(lambda fit: fit(train)), [models.train_logistic, models.train_linear_svm], 1)
        stacked = stacking.fit_stacked_ensemble(train, base_models)
        linear = dict(zip(["logistic", "svm"], fitting.get()))
    train.unpersist()
    bases = list(base_models or stacking.BASE_MODELS)
    fitted = {**dict(zip(bases, stacked.stages)), **{n: t.model for n, t in linear.items()}, "stacked": stacked}

    scored = stacking.ensemble_scores(stacked, rows.where("split <> 'train'"), bases).withColumnRenamed("score", "stacked")
    for name, trained in linear.items():
        scored = trained.score(scored).withColumnRenamed("score", name).drop("probability", "prediction")
    folder = f"{shared_dir(spark)}/models/{uuid.uuid4().hex}"
    scored = stored(scored.select("id", "split", "label", *fitted), f"{folder}/held_out_scores")
    long = scored.unpivot(["split", "label"], list(fitted), "model", "score")
    auc = {(r.model, r.split): r.auc for r in metrics.exact_auc(long, "score", "label", ["model", "split"]).collect()}

    valid = {n: auc.get((n, "validation")) for n in fitted}
    best = max(fitted, key=lambda n: -1.0 if valid[n] is None else valid[n])  # the first of equals
    PipelineModel([fitted[best]]).save(save_to or f"{folder}/chosen")
    report(spark, f"model choice, saved to {save_to or f'{folder}/chosen'}", {f"{best} validation AUC": valid[best]})
    return spark.createDataFrame([(n, valid[n], auc.get((n, "test")), n == best) for n in fitted],
                                 "model string, validation_auc double, test_auc double, chosen boolean")


def early_detection_scores(spark, data_dir, last_days: tuple[int, ...] = (7, 14, 21, 28, 35, 42, 45),
                           folds: int = 3, num_trees: int = 60, max_depth: int = 5, partitions: int = TRAINING_PARTS):
    """Risk scores of the labelled subscribers from their first days of calls only.

    For each of ``last_days`` a forest learns from the calls up to that day.
    Subscribers are scored in ``folds`` groups by id, each with a forest that
    has not seen the group.  Trees average the 0/1 labels, so a score is a
    probability even if the train rows hold a single class."""
    tables = LogTables(spark, data_dir)
    roster = load_roster(tables.subscribers()).where("label IS NOT NULL")
    profile = growing_range_features(load_call_log(tables.voice()), roster, list(last_days))
    features = F.array(*[F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(0.0)) for c in RANGE_COLUMNS])
    folder = f"{shared_dir(spark)}/early_detection/{uuid.uuid4().hex}"
    rows = stored(profile.select("id", "last_day", features.alias("features")).join(
        roster.select("id", F.col("label").cast("double").alias("label")), "id"), f"{folder}/profiles")
    forest = RandomForestRegressor(featuresCol="fv", labelCol="label", predictionCol="score",
                                   numTrees=num_trees, maxDepth=max_depth, seed=0)
    # every part is written at once: a union of parts dealt by id would be one task for each part of
    # the matrix, which reads the rows of all days again for every forest
    columns = ["id", "last_day", "label", "score"]
    scored = [stored(rows.limit(0).withColumn("score", F.lit(None).cast("double")).select(columns), f"{folder}/scores/none")]
    for day in last_days:
        same_day = with_vector(spread(rows.where(F.col("last_day") == day), partitions)).withColumn("fold", stacking.fold_column(folds)).persist()
        for fold in range(folds):
            held_out = F.col("fold") == fold
            if not same_day.where(held_out).isEmpty():
                part = forest.fit(same_day.where(~held_out)).transform(same_day.where(held_out))
                scored.append(stored(part.select(columns), f"{folder}/scores/day={day}_fold={fold}"))
        same_day.unpersist()
    scored = reduce(DataFrame.union, scored)
    by_day = metrics.exact_auc(scored, "score", "label", ["last_day"]).orderBy("last_day")
    report(spark, "early detection", {f"AUC from days 1 to {r.last_day}": r.auc for r in by_day.collect()})
    return scored


def subscriber_risk_scores(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None, num_trees: int = 200,
                           max_depth: int = 10, partitions: int = TRAINING_PARTS) -> DataFrame:
    """From raw logs to risk scores for the unlabelled roster subscribers.

    The per-subscriber tables, the training matrix and the scores are written,
    so each log is aggregated once and a lost executor re-reads the matrix
    instead of running the feature job again.  They go to ``out_dir``, together
    with every other output of the feature job and each replaced on a rerun;
    without it, to a new folder below the shared one."""
    from riskloom.plans.features import MERGED_FEATURES, FeatureTables, build_feature_tables

    ft = FeatureTables(spark, data_dir)
    if out_dir:
        out = out_dir.rstrip("/")
        build_feature_tables(spark, data_dir, out)
        ft.reuse(out)
    else:
        out = f"{shared_dir(spark)}/risk_scores/{uuid.uuid4().hex}"
        ft.store(out)
    feats = F.array(*[F.col(c) for c in MERGED_FEATURES])
    labelled = ft.labelled_matrix().select(
        "id", feats.alias("features"), F.col("lable").alias("label"))
    labelled = stored(labelled.withColumn("split", split_column()), f"{out}/training_matrix")
    labelled = with_vector(spread(labelled, partitions))
    trained = models.train_random_forest(_train(labelled), num_trees, max_depth)
    _report_auc("risk scores", models.validation_scores(trained, labelled).persist())
    scoring = with_vector(ft.unlabelled_rows().select("id", feats.alias("features")))
    return stored(trained.score(scoring).select("id", "score"), f"{out}/risk_scores")


# --------------------------------------------------------------------------
# the same results as SQL (DuckDB dialect) over table risk_matrix
# --------------------------------------------------------------------------

_FEATS = [f"f{i:03d}" for i in range(1, 72)]

LOAD_TRAINING_MATRIX_SQL = f"""
SELECT id, [{", ".join(f"coalesce({c}, 0.0)" for c in _FEATS)}] AS features, lable AS label
FROM risk_matrix WHERE lable IS NOT NULL
"""

UNIVARIATE_FEATURE_AUC_SQL = f"""
WITH l AS (SELECT * FROM (SELECT lable, {", ".join(_FEATS)} FROM risk_matrix)
           UNPIVOT (value FOR feature IN ({", ".join(_FEATS)}))),
c AS (SELECT feature, count(*) AS n, count_if(lable = 1) AS p, count_if(lable = 0) AS q
      FROM l GROUP BY feature),
w AS (SELECT a.feature,
        sum(CASE WHEN a.value > b.value THEN 1.0 WHEN a.value = b.value THEN 0.5 ELSE 0.0 END) AS wins
      FROM l a JOIN l b ON a.feature = b.feature AND a.lable = 1 AND b.lable = 0
      GROUP BY a.feature)
SELECT c.feature, c.n, CASE WHEN c.p > 0 AND c.q > 0 THEN coalesce(w.wins, 0) / (c.p * c.q) END AS auc
FROM c LEFT JOIN w ON c.feature = w.feature
"""


def _roc_sql(col: str) -> str:
    return f"""
WITH r AS (SELECT {col} AS s, lable AS y FROM risk_matrix WHERE {col} IS NOT NULL),
t AS (SELECT DISTINCT s FROM r),
tot AS (SELECT count_if(y = 1) AS p, count_if(y = 0) AS q FROM r)
SELECT CAST(t.s AS DOUBLE) AS threshold,
  CASE WHEN tot.q > 0 THEN (SELECT count(*) FROM r WHERE r.y = 0 AND r.s >= t.s) / tot.q END AS fpr,
  CASE WHEN tot.p > 0 THEN (SELECT count(*) FROM r WHERE r.y = 1 AND r.s >= t.s) / tot.p END AS tpr
FROM t, tot
"""


ROC_CURVE_SQL = _roc_sql("f002")

CLASSIFICATION_REPORT_SQL = """
WITH r AS (SELECT f003 AS s, lable AS y, CASE WHEN f003 > 0.5 THEN 1 ELSE 0 END AS p
           FROM risk_matrix WHERE f003 IS NOT NULL),
c AS (SELECT CAST(count_if(y = 1 AND p = 1) AS BIGINT) AS tp, CAST(count_if(y = 0 AND p = 1) AS BIGINT) AS fp,
             CAST(count_if(y = 0 AND p = 0) AS BIGINT) AS tn, CAST(count_if(y = 1 AND p = 0) AS BIGINT) AS fn FROM r),
m AS (SELECT *,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision_1,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall_1,
  CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END AS precision_0,
  CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS recall_0 FROM c),
a AS (SELECT sum(CASE WHEN x.s > z.s THEN 1.0 WHEN x.s = z.s THEN 0.5 ELSE 0.0 END) AS wins
      FROM r x JOIN r z ON x.y = 1 AND z.y = 0)
SELECT tp, fp, tn, fn, precision_1, recall_1, precision_0, recall_0,
  CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
  CASE WHEN tp + fp + tn + fn > 0 THEN
    (coalesce(CASE WHEN precision_1 + recall_1 > 0 THEN 2 * precision_1 * recall_1 / (precision_1 + recall_1) END, 0) * (tp + fn)
   + coalesce(CASE WHEN precision_0 + recall_0 > 0 THEN 2 * precision_0 * recall_0 / (precision_0 + recall_0) END, 0) * (tn + fp))
    / (tp + fp + tn + fn) END AS weighted_f1,
  (recall_1 + recall_0) / 2 AS auc_hard,
  CASE WHEN (tp + fn) > 0 AND (tn + fp) > 0 THEN coalesce(a.wins, 0) / ((tp + fn) * (tn + fp)) END AS auc
FROM m, a
"""
