"""Days on which usage shifts, and features that drift, against SQL and planted cases."""

import pytest

from riskloom.operators.change_points import usage_change_points
from riskloom.plans import features, usage
from tests.conftest import assert_frames_match, duck


def test_change_points_match_sql(spark, odd, sf001):
    for folder in (odd, sf001):
        assert_frames_match(usage.usage_change_points(spark, folder).toPandas(), duck(folder, usage.USAGE_CHANGE_POINTS_SQL), ["id", "metric"])


def test_planted_shifts_are_found(spark):
    # made-up usage: u1 doubles its visits on day 31, u2 never changes, u3 has one day, u4 no date in the period
    rows = [("u1", d, 10 if d < 31 else 20) for d in range(1, 46)] + [("u2", d, 7) for d in range(1, 46)] + [("u3", 45, 5), ("u4", 46, 5), ("u4", None, 5)]
    table = spark.createDataFrame(rows, "id string, date int, visit_cnt long").selectExpr("*", "0L AS visit_dura", "0L AS up_flow", "visit_cnt * 3 AS down_flow")
    got = {(r.id, r.metric): tuple(r)[2:] for r in usage_change_points(table).collect()}
    assert len(got) == 16
    assert got["u1", "times"] == (31, 10.0, 20.0) and got["u1", "down"] == (31, 30.0, 60.0)
    assert got["u2", "times"] == got["u4", "times"] == got["u1", "up"] == (None, None, None)
    assert got["u3", "times"] == (45, 0.0, 5.0)


def test_drift_matches_sql(spark, odd, sf0001):
    for folder in (odd, sf0001):
        assert_frames_match(features.scoring_set_drift(spark, folder).toPandas(), duck(folder, features.SCORING_SET_DRIFT_SQL), ["feature"], rel=1e-8)


def test_drift_without_unlabelled_subscribers_is_null(spark, sf0001, tmp_path):
    for name in ("voice", "sms", "wa"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(200).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{sf0001}/subscribers.parquet").where("label IS NOT NULL").write.parquet(f"{tmp_path}/subscribers.parquet")
    got = features.scoring_set_drift(spark, str(tmp_path)).collect()
    assert len(got) == 130 and all(r.drift is None and r.unlabelled_mean is None and r.labelled_mean is not None for r in got)
