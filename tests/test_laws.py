"""Laws the outputs must keep, and properties of their physical plans."""

import pytest
from pyspark.sql import functions as F

from riskloom.plans import calls, messages, ml, profiles, usage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_call_laws(spark, odd):
    t = calls.call_feature_table(spark, odd)
    bad = t.where(
        "call_cnt IS NOT NULL AND ("
        " call_person + call_business <> call_cnt"
        " OR coalesce(call_local, 0) + coalesce(call_in_province, 0) + coalesce(call_by_province, 0)"
        "    + coalesce(call_gat, 0) + coalesce(call_international, 0) <> call_cnt"
        " OR call_timevar < -1e-9 OR call_varfreq < -1e-9 OR call_mintime > call_maxtime"
        " OR call_minfreq > call_maxfreq OR call_meanfreq > 1080)")
    assert bad.count() == 0
    silent = t.where("call_record = 0")
    assert silent.where("call_cnt IS NOT NULL OR call_meanfreq <> 1080").count() == 0


def test_message_and_summary_laws(spark, odd):
    s = messages.sms_feature_table(spark, odd)
    assert s.where("sms_cnt IS NOT NULL AND sms_in + sms_out <> sms_cnt").count() == 0
    summary = profiles.call_summary_sql(spark, odd)
    assert summary.where(
        "call_in + call_out <> cnt OR local + in_province + by_province + gat + international <> cnt"
    ).count() == 0


def test_pairs_cover_every_call_with_a_number(spark, odd):
    pairs = profiles.distinct_contact_pairs(spark, odd).agg(F.sum("calls")).first()[0]
    valid = calls.load_call_log(spark, odd).where("opp_num IS NOT NULL").count()
    assert pairs == valid


def test_traffic_sums_to_row_counts(spark, odd):
    daily = {(r.channel): r.total for r in profiles.daily_traffic(spark, odd)
             .groupBy("channel").agg(F.sum("cnt").alias("total")).collect()}
    assert daily["voice"] == calls.load_call_log(spark, odd).count()
    assert daily["sms"] == messages.load_sms_log(spark, odd).count()
    assert daily["wa"] == usage.load_usage_log(spark, odd).where("date IS NOT NULL").count()


def test_usage_variances_are_not_negative(spark, odd):
    v = usage.usage_daily_variances(spark, odd)
    cond = " OR ".join(f"{c} < -1e-6" for c in v.columns if c != "id")
    assert v.where(cond).count() == 0


def test_univariate_auc_in_range(spark, odd):
    auc = ml.univariate_feature_auc(spark, odd)
    assert auc.count() == 71
    assert auc.where("auc < 0 OR auc > 1").count() == 0


@pytest.mark.parametrize("job", [calls.call_feature_table, messages.sms_feature_table,
                                 usage.usage_feature_table, profiles.multi_range_call_features],
                         ids=["calls", "sms", "usage", "ranges"])
def test_feature_plans_stay_in_the_jvm(spark, odd, job):
    plan = _plan(job(spark, odd))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_usage_table_scans_its_log_once(spark, odd):
    # one scan, two aggregates and no join: the 71 features share the scan
    plan = _plan(usage.usage_feature_table(spark, odd))
    assert plan.count("wa.parquet") == 1
    assert "Join" not in plan
