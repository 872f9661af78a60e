"""Grid searches, ensembles and the end-to-end scorer, with small models."""

from threading import Barrier

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riskloom.ml import forest, models, stacking, tuning
from riskloom.ml.data import training_rows
from riskloom.ml.metrics import exact_auc
from riskloom.ml.reports import reported_measures
from riskloom.plans import ml

SMALL = {"trees": ("forest", 5, 3), "boosted": ("boosting", 2, 3)}


@pytest.mark.parametrize("kind,params", [
    ("forest", {"num_trees": [2, 3], "impurity": ["gini"], "max_depth": [2, 3], "max_bins": [10]}),
    ("boosting", {"loss": ["log", "squared"], "rounds": [2], "learning_rate": [0.1], "max_depth": [2], "max_bins": [10]}),
    ("logistic", {"iterations": [3, 4], "step": [0.1], "batch_fraction": [1.0], "l2": [0.5]}),
    ("svm", {"iterations": [3], "step": [0.1, 1.0], "batch_fraction": [1.0], "l2": [0.5]})])
def test_grid_runs_every_combination_in_order(spark, sf001, kind, params):
    trials = tuning.grid_search(spark, training_rows(spark, sf001), kind, params).orderBy("trial").collect()
    assert [{n: r[n] for n in params} for r in trials] == tuning.grid(params)
    assert [r.trial for r in trials] == list(range(1, len(trials) + 1))
    assert all(0.0 <= r.auc <= 1.0 for r in trials)


def test_best_trial_takes_the_earliest_of_equals(spark):
    trials = spark.createDataFrame([(1, None), (2, 0.7), (3, 0.8), (4, 0.8)], "trial int, auc_hard double")
    assert tuning.best_trial(trials).first().trial == 3


def test_saved_ensemble_scores_the_same(spark, sf001, tmp_path):
    path = f"{tmp_path}/ensemble"
    scored = {r.id: r.score for r in ml.stacked_ensemble(spark, sf001, path, SMALL).collect()}
    valid = training_rows(spark, sf001).where("split = 'validation'")
    again = stacking.ensemble_scores(PipelineModel.load(path), valid, list(SMALL))
    assert scored == {r.id: pytest.approx(r.score) for r in again.collect()}
    assert [r.model for r in stacking.measures(again, list(SMALL)).collect()] == ["stacked", "trees", "boosted"]


def test_train_rows_pass_through_the_trees_once(spark, planted, monkeypatch):
    passed, descend = spark.sparkContext.accumulator(0), forest.descend

    def counted(nodes, bins):
        passed.add(len(bins))
        return descend(nodes, bins)

    monkeypatch.setattr(forest, "descend", counted)
    train = training_rows(spark, planted).where("split = 'train'")
    stacking.fit_stacked_ensemble(train, {"trees": ("forest", 3, 3)})
    assert passed.value == 3 * train.count()


def test_trials_are_measured_together_and_as_if_alone(spark, monkeypatch):
    features = F.array(F.rand(1) - 0.5, F.rand(2) - 0.5)
    rows = spark.range(400).select(F.col("id").cast("string").alias("id"), features.alias("features"), F.rand(3).alias("noise"))
    rows = rows.select("id", "features", (F.col("features")[0] + F.col("noise") > 0.5).cast("double").alias("label"),
                       F.when(F.col("id") % 4 == 0, "validation").otherwise("train").alias("split")).persist()
    reports, measure = [], tuning.classification_report
    monkeypatch.setattr(tuning, "classification_report", lambda *given, **more: reports.append(1) or measure(*given, **more))
    params = {"iterations": [3], "step": [0.1, 1.0], "batch_fraction": [1.0], "l2": [0.5, 2.0]}
    trials = tuning.grid_search(spark, rows, "svm", params).orderBy("trial").collect()
    assert len(reports) == 1 and len(trials) == 4
    for trial in trials:
        fitted = models.train_sgd(rows.where("split = 'train'"), "svm", **{n: trial[n] for n in params})
        alone = measure(fitted.score(rows.where("split = 'validation'")), "score", "label", prediction="prediction").first()
        assert [trial[m] for m in tuning.METRICS] == pytest.approx([alone[m] for m in tuning.METRICS])


def test_linear_models_are_fitted_beside_the_ensemble(spark, planted, tmp_path, monkeypatch):
    both = Barrier(2, timeout=20)  # passed only if the two fits wait for each other
    for module, name in ((stacking, "fit_stacked_ensemble"), (models, "train_logistic")):
        monkeypatch.setattr(module, name, lambda *given, fit=getattr(module, name): (both.wait(), fit(*given))[1])
    assert ml.select_risk_model(spark, planted, f"{tmp_path}/chosen", SMALL).count() == 5


def test_three_way_split_refines_the_two_way_one(spark, sf001):
    two = ml.split_dataset(spark, sf001).withColumnRenamed("split", "two")
    both = ml.three_way_split(spark, sf001).join(two, "id")
    assert both.where((F.col("split") == "train") != (F.col("two") == "train")).count() == 0
    assert {r.split for r in both.select("split").distinct().collect()} == {"train", "validation", "test"}


def test_risk_scores_are_replaced_on_a_rerun(spark, sf0001, tmp_path):
    for _ in range(2):
        scores = ml.subscriber_risk_scores(spark, sf0001, str(tmp_path), num_trees=5, max_depth=3)
    got = {r.id: r.score for r in scores.collect()}
    unlabelled = spark.read.parquet(f"{sf0001}/subscribers.parquet").where("label IS NULL")
    assert set(got) == {r.id for r in unlabelled.collect()}
    assert all(0.0 <= score <= 1.0 for score in got.values())
    assert spark.read.parquet(f"{tmp_path}/risk_scores").count() == len(got)


def test_chosen_model_is_the_best_on_validation_rows_and_scores_again(spark, sf001, tmp_path):
    found = ml.select_risk_model(spark, sf001, f"{tmp_path}/chosen", SMALL).collect()
    assert [r.model for r in found] == ["trees", "boosted", "logistic", "svm", "stacked"]
    best, = [r for r in found if r.chosen]
    assert best.validation_auc == max(r.validation_auc for r in found)
    rows = training_rows(spark, sf001).join(ml.three_way_split(spark, sf001).withColumnRenamed("split", "part"), "id")
    column = "meta_probability" if best.model == "stacked" else "rawPrediction" if best.model == "svm" \
        else "probability" if best.model == "logistic" else f"{best.model}_probability"
    again = PipelineModel.load(f"{tmp_path}/chosen").transform(rows.where("part = 'test'")) \
        .select("label", vector_to_array(column)[1].alias("score"))
    assert exact_auc(again, "score", "label").first().auc == pytest.approx(best.test_auc)


def test_early_scores_cover_labelled_subscribers_and_ignore_later_calls(spark, sf001, tmp_path):
    small = {"last_days": (7, 45), "folds": 2, "num_trees": 5, "max_depth": 3}
    full = {(r.id, r.last_day): r.score for r in ml.early_detection_scores(spark, sf001, **small).collect()}
    roster = spark.read.parquet(f"{sf001}/subscribers.parquet")
    assert set(full) == {(r.id, day) for r in roster.where("label IS NOT NULL").collect() for day in (7, 45)}
    assert all(0.0 <= score <= 1.0 for score in full.values())
    roster.write.parquet(f"{tmp_path}/subscribers.parquet")
    spark.read.parquet(f"{sf001}/voice.parquet").where("start_time < '08'").write.parquet(f"{tmp_path}/voice.parquet")
    early = {(r.id, r.last_day): r.score for r in ml.early_detection_scores(spark, str(tmp_path), **small).collect()}
    assert {k: s for k, s in early.items() if k[1] == 7} == {k: pytest.approx(s) for k, s in full.items() if k[1] == 7}


def test_out_of_fold_scores_come_from_models_without_the_fold(spark, sf001, tmp_path):
    rows = training_rows(spark, sf001).select("id", "split", "label", "fv")
    train, valid = rows.where("split = 'train'"), rows.where("split = 'validation'")
    scored, in_sample, bases, meta = stacking.out_of_fold_ensemble(train, valid, str(tmp_path), 2, SMALL)
    assert {r.id for r in scored.collect()} == {r.id for r in in_sample.collect()} == {r.id for r in valid.collect()}
    # the meta-model fitted by hand on scores of bases that never saw the row's fold
    parts = [train.where(stacking.fold_column(2) == k) for k in (0, 1)]
    by_hand = stacking.base_scores(stacking.fit_bases(parts[1], SMALL), parts[0], list(SMALL)).union(
        stacking.base_scores(stacking.fit_bases(parts[0], SMALL), parts[1], list(SMALL)))
    again = LogisticRegression(featuresCol="x", labelCol="label").fit(
        VectorAssembler(inputCols=list(SMALL), outputCol="x").transform(by_hand))
    assert list(meta.coefficients) == pytest.approx(list(again.coefficients), rel=1e-3)


def test_base_scores_are_those_of_models_fitted_on_train_rows(spark, sf001):
    scores = ml.base_model_scores(spark, sf001, SMALL)
    assert scores.columns == ["id", "split", "label", "trees", "boosted"]
    alone = stacking.fit_bases(training_rows(spark, sf001).where("split = 'train'"), {"trees": SMALL["trees"]})
    want = stacking.base_scores(alone, training_rows(spark, sf001).select("id", "fv"), ["trees"])
    assert {r.id: r.trees for r in scores.collect()} == {r.id: pytest.approx(r.trees) for r in want.collect()}


def test_reported_measures_are_kept_as_a_table(spark, sf0001):
    scored = ml.train_random_forest(spark, sf0001, num_trees=3, max_depth=2)
    last = reported_measures(spark).where("job = 'random forest'").orderBy(F.desc("reported_at")).first()
    assert last.measure == "validation AUC"
    assert last.value == exact_auc(scored, "score", "label").first().auc


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """A made-up training matrix whose label follows from two features, with some noise."""
    path = str(tmp_path_factory.mktemp("planted"))
    u, v, noise = F.rand(1), F.rand(2), F.rand(3)
    rows = spark.range(0, 600, 1, 4).select(F.format_string("u%04d", "id").alias("id"), u.alias("a"), v.alias("b"), noise.alias("c"))
    label = (F.col("a") + F.col("b") + 0.3 * F.col("c") > 1.15).cast("double")
    features = [F.col("a").alias("f001"), F.col("b").alias("f002"), *[F.lit(0.0).alias(f"f{i:03d}") for i in range(3, 72)]]
    rows.select("id", *features, label.alias("lable")).write.parquet(f"{path}/risk_matrix.parquet")
    return path


@pytest.mark.parametrize("job", [ml.train_boosted_trees, ml.train_logistic, ml.train_linear_svm])
def test_classifiers_find_a_planted_rule(spark, planted, job):
    scored = job(spark, planted)
    valid = ml.split_dataset(spark, planted).where("split = 'validation'")
    assert sorted(r.id for r in scored.collect()) == sorted(r.id for r in valid.collect())
    assert exact_auc(scored, "score", "label").first().auc > 0.9


def test_every_row_is_scored_by_a_model_of_the_train_rows(spark, planted, tmp_path):
    # other labels on validation rows change nothing; rows keep their order, on which the trees' samples depend
    rows = spark.read.parquet(f"{planted}/risk_matrix.parquet").join(ml.split_dataset(spark, planted), "id")
    changed = F.when(F.col("split") == "train", F.col("lable")).otherwise(1 - F.col("lable"))
    found = []
    for name, label in (("as_is", F.col("lable")), ("changed", changed)):
        rows.withColumn("lable", label).drop("split").repartition(1).sortWithinPartitions("id").write.parquet(f"{tmp_path}/{name}/risk_matrix.parquet")
        scored = ml.score_subscribers(spark, f"{tmp_path}/{name}", num_trees=10, max_depth=4, partitions=2)
        found.append({r.id: (r.split, round(r.score, 9)) for r in scored.collect()})
    assert found[0] == found[1] and len(found[0]) == 600 and {s for s, _ in found[0].values()} == {"train", "validation"}
