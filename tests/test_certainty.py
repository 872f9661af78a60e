"""Calibrated scores and intervals of the AUC, against plain versions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.ml import calibration, intervals
from riskloom.ml.reports import reported_measures
from riskloom.plans import ml


def test_intervals_match_a_plain_bootstrap(spark):
    # made-up scores with many ties, and a model of one class
    rng = np.random.default_rng(1)
    label = (rng.random(300) < 0.3).astype(float)
    score = np.round(rng.random(300) + 0.4 * label, 2)
    rows = [(f"u{i}", "a", float(label[i]), float(score[i])) for i in range(300)] + [(f"u{i}", "squared", float(label[i]), float(score[i] ** 2)) for i in range(300)]
    rows += [(f"u{i}", "one class", 1.0, float(i)) for i in range(5)]
    table = spark.createDataFrame(rows, "id string, model string, label double, score double")
    got = {r.model: tuple(r)[1:] for r in intervals.auc_intervals(table, 200).collect()}
    codes = np.array([r.c for r in spark.createDataFrame([(f"u{i}",) for i in range(300)], "id string").select(F.xxhash64(F.lit(0), "id").alias("c")).collect()])
    weights = intervals.draws(codes.view(np.uint64), np.arange(200))
    assert abs(weights.mean() - 1) < 0.02 and abs(weights.var() - 1) < 0.03
    wins = (score[label == 1][:, None] > score[label == 0]) + 0.5 * (score[label == 1][:, None] == score[label == 0])
    areas = [(w[label == 1] @ wins @ w[label == 0]) / (w[label == 1].sum() * w[label == 0].sum()) for w in weights.T]
    assert got["a"] == pytest.approx((wins.mean(), *np.quantile(areas, [0.025, 0.975])))
    assert got["squared"] == got["a"] and got["one class"] == (None, None, None)
    again = {r.model: tuple(r)[1:] for r in intervals.auc_intervals(table.repartition(7, "score"), 200).collect()}
    assert again == got


def test_calibrated_scores_are_the_best_monotone_fit(spark):
    # made-up scores; the fit pools 0.2 and 0.3, and the two rows of 0.8
    rows = [("validation", 0.1, 0.0), ("validation", 0.2, 1.0), ("validation", 0.3, 0.0), ("validation", 0.8, 1.0), ("validation", 0.8, 0.0), ("validation", 0.9, 1.0)]
    rows += [("test", s, 0.0) for s in (0.0, 0.15, 0.25, 0.55, 0.95)]
    got = calibration.calibrated(spark.createDataFrame(rows, "split string, score double, label double")).orderBy("split", "score")
    assert [r.calibrated for r in got.collect()] == pytest.approx([0, 0.25, 0.5, 0.5, 1, 0, 0.5, 0.5, 0.5, 0.5, 1])


def test_calibration_job(spark, sf001, tmp_path):
    got = ml.calibrated_risk_scores(spark, sf001, str(tmp_path), num_trees=30, max_depth=5).toPandas().sort_values("score")
    split = {r.id: r.split for r in ml.three_way_split(spark, sf001).collect()}
    assert dict(zip(got.id, got.split)) == {i: s for i, s in split.items() if s != "train"}
    assert (got.calibrated.diff().dropna() >= -1e-12).all() and got[["score", "calibrated"]].stack().between(0, 1).all()
    valid = got[got.split == "validation"]
    assert valid.calibrated.mean() == pytest.approx(valid.label.mean())
    table = spark.read.parquet(f"{tmp_path}/reliability").toPandas()
    assert table.rows.sum() == (got.split == "test").sum() and {"predicted", "observed"} <= set(table)
    assert reported_measures(spark).where(f"job LIKE '%{tmp_path}%'").count() == 2
