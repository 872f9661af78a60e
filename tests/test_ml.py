"""Measures against brute force and SQL; invariants of the fitted models."""

import random

import pytest
from pyspark.sql import functions as F

from riskloom.ml import metrics
from riskloom.ml.data import split_dataset, training_rows
from riskloom.plans import ml
from riskloom.sources.logs import LogTables, load_training_matrix
from tests.conftest import assert_frames_match, duck


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_worked_scores(spark):
    rows = [(0.9, 1), (0.6, 1), (0.4, 1), (0.6, 0), (0.2, 0)]
    df = spark.createDataFrame(rows, "score double, label int")
    rep = metrics.classification_report(df, "score", "label").first()
    assert (rep.tp, rep.fn, rep.fp, rep.tn) == (2, 1, 1, 1)
    assert rep.auc == pytest.approx(0.75)
    assert rep.accuracy == pytest.approx(0.6)
    assert rep.weighted_f1 == pytest.approx(0.6)
    assert rep.auc_hard == pytest.approx(0.583333, abs=1e-6)


@pytest.mark.parametrize("buckets", [1, 3, 16, 64, 256])
def test_bucketed_auc_equals_brute_force(spark, buckets):
    rng = random.Random(buckets)
    # invented scores with many ties, spread over several groups
    rows = [(g, float(rng.randint(0, 30)), int(rng.random() < 0.3))
            for g in ("a", "b", "c") for _ in range(300)]
    rows.append(("d", 1.0, 1))  # a group with one class only
    df = spark.createDataFrame(rows, "g string, score double, label int")
    got = {r.g: r.auc for r in metrics.exact_auc(df, "score", "label", ["g"], buckets).collect()}
    for g in ("a", "b", "c", "d"):
        want = brute_auc([(s, y) for gg, s, y in rows if gg == g])
        if want is None:
            assert got[g] is None
        else:
            assert got[g] == pytest.approx(want, abs=1e-12)


def test_roc_curve_is_monotone_and_ends_at_one(spark, sf001):
    roc = ml.roc_curve(spark, sf001).orderBy(F.desc("threshold")).collect()
    fpr = [r.fpr for r in roc]
    tpr = [r.tpr for r in roc]
    assert fpr == sorted(fpr) and tpr == sorted(tpr)
    assert fpr[-1] == 1.0 and tpr[-1] == 1.0


@pytest.mark.parametrize("name,sql,keys", [
    ("univariate_feature_auc", ml.UNIVARIATE_FEATURE_AUC_SQL, ["feature"]),
    ("roc_curve", ml.ROC_CURVE_SQL, ["threshold"]),
    ("classification_report", ml.CLASSIFICATION_REPORT_SQL, None),
])
def test_measures_match_sql(spark, sf001, name, sql, keys):
    got = getattr(ml, name)(spark, sf001).toPandas()
    assert_frames_match(got, duck(sf001, sql), keys, rel=1e-9, abs_tol=1e-9)


def test_training_matrix_matches_sql(spark, odd):
    got = ml.load_training_matrix(spark, odd).toPandas()
    want = duck(odd, ml.LOAD_TRAINING_MATRIX_SQL)
    g = {r.id: (list(r.features), r.label) for r in got.itertuples()}
    w = {r.id: (list(r.features), r.label) for r in want.itertuples()}
    assert g == w


def test_binned_auc_is_close_to_exact(spark, sf001):
    matrix = LogTables(spark, sf001).risk_matrix()
    binned = metrics.binned_auc(matrix, "f002", "lable").first()
    exact = metrics.exact_auc(matrix, "f002", "lable").first()
    assert binned.n == exact.n
    assert abs(binned.auc - exact.auc) <= 0.01


def test_split_is_a_function_of_id(spark, sf001):
    rows = load_training_matrix(LogTables(spark, sf001).risk_matrix())
    a = {r.id: r.split for r in split_dataset(rows).collect()}
    b = {r.id: r.split for r in split_dataset(rows.repartition(7).orderBy(F.rand(3))).collect()}
    sub = {r.id: r.split for r in split_dataset(rows.limit(40)).collect()}
    assert a == b
    assert all(a[i] == s for i, s in sub.items())


def test_split_share_at_scale(spark):
    from tests.conftest import data_root
    rows = load_training_matrix(LogTables(spark, f"{data_root()}/sf0.1").risk_matrix())
    share = split_dataset(rows).where("split = 'validation'").count() / rows.count()
    assert 0.17 <= share <= 0.23


def test_forest_scores_are_probabilities_for_validation_ids(spark, sf001):
    scored = ml.train_random_forest(spark, sf001, num_trees=20, max_depth=5).collect()
    rows = training_rows(spark, sf001)
    valid = {r.id for r in rows.where("split = 'validation'").select("id").collect()}
    assert {r.id for r in scored} == valid
    assert all(0.0 <= r.score <= 1.0 for r in scored)


def test_importances_rank_all_features(spark, sf001):
    imp = ml.feature_importance(spark, sf001).collect()
    assert [r["rank"] for r in imp] == list(range(1, 72))
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    assert {r.feature: r.importance for r in imp}["f071"] == 0.0


def test_sgd_predictions_follow_scores(spark, sf001):
    out = ml.train_logistic_sgd(spark, sf001).collect()
    assert all(r.prediction == float(r.score > 0.5) for r in out)
    out = ml.train_svm_sgd(spark, sf001).collect()
    assert all(r.prediction == float(r.score > 0) for r in out)
