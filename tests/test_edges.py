"""Approximate counters within their bounds, and edge cases of the model jobs."""

import pytest

from riskloom.ml import importance
from riskloom.ml.data import training_rows
from riskloom.plans import calls, ml
from riskloom.sources.logs import LogTables, matrix_feature_names


def test_approx_contacts_within_five_percent(spark, odd):
    exact = {r.id: r for r in calls.call_distinct_contacts(spark, odd).collect()}
    approx = {r.id: r for r in calls.approx_distinct_contacts(spark, odd).collect()}
    assert set(exact) == set(approx)
    for i, e in exact.items():
        a = approx[i]
        for col in ("call_howmanyperson", "call_howmanybusiness"):
            if e[col] == 0:
                assert a[col] == 0
            else:
                assert abs(a[col] - e[col]) <= 0.05 * e[col]


def test_no_feature_over_threshold_gives_empty_selection(spark, sf0001):
    rows = training_rows(spark, sf0001)
    names = matrix_feature_names(LogTables(spark, sf0001).risk_matrix())
    kept, model, narrowed = importance.select_features(spark, rows, names, threshold=2.0)
    assert kept.count() == 0 and model is None and narrowed is None


def test_selected_features_exclude_constant_column(spark, sf001):
    kept = [r.feature for r in ml.select_features(spark, sf001).collect()]
    assert kept and "f071" not in kept


def test_risk_scores_cover_unlabelled_roster(spark, odd):
    scores = ml.subscriber_risk_scores(spark, odd, num_trees=10, max_depth=4).collect()
    roster = spark.read.parquet(f"{odd}/subscribers.parquet")
    unlabelled = {r.id for r in roster.where("label IS NULL").select("id").distinct().collect()}
    assert {r.id for r in scores} == unlabelled
    assert all(0.0 <= r.score <= 1.0 for r in scores)


@pytest.mark.parametrize("loss", ["squared", "absolute"])
def test_boosting_by_loss_predicts_sign_of_score(spark, sf001, loss):
    out = ml.train_boosted_trees_by_loss(spark, sf001, loss).collect()
    assert out and all(r.prediction == float(r.score > 0) for r in out)


def test_activity_flags_pairs_and_preview(spark, odd):
    from riskloom.operators import call_events
    from riskloom.operators.calls import activity_flags
    from riskloom.sources.logs import load_call_log, load_roster
    t = LogTables(spark, odd)
    valid, roster = load_call_log(t.voice()), load_roster(t.subscribers())
    flags = {r.id: r.call_record for r in activity_flags(valid, roster).collect()}
    with_calls = {r.id for r in valid.select("id").distinct().collect()}
    assert {i for i, f in flags.items() if f == 1} == with_calls
    assert set(flags) == with_calls | {r.id for r in roster.collect()}
    pairs = call_events.distinct_pairs(valid, "day")
    assert pairs.count() == valid.select("id", "day").distinct().count()
    head = call_events.preview_log(valid, 5, ["id", "start_time"]).collect()
    assert len(head) == 5
    assert [(r.id, r.start_time) for r in head] == sorted((r.id, r.start_time) for r in head)
