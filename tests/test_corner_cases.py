"""Values at the edge of the rules: trailing newlines, outer spaces, features without values."""

import pytest

from riskloom.functions.packed_time import is_packed_time
from riskloom.ml import metrics

from riskloom.plans import calls, profiles
from riskloom.sources import sinks
from tests.conftest import data_root


def test_a_time_with_a_newline_is_malformed(spark):
    df = spark.createDataFrame([("01120000",), ("01120000\n",), ("0112000",), (None,)], "t string")
    assert [r[0] for r in df.select(is_packed_time("t")).collect()] == [True, False, False, False]


def test_features_without_values_keep_their_row(spark):
    df = spark.createDataFrame([(1.0, None, 1.0), (2.0, None, 0.0)], "a double, b double, lable double")
    got = {r.feature: (r.n, r.auc) for r in metrics.univariate_feature_auc(df, ["a", "b"]).collect()}
    assert got == {"a": (2, 0.0), "b": (0, None)}
    assert metrics.binned_auc(df, "b", "lable").first().n == 0


@pytest.mark.parametrize("write", [sinks.write_csv, sinks.write_gbk_csv])
def test_outer_spaces_survive_a_csv_round_trip(spark, tmp_path, write):
    names = ["qq", "qq ", " qq", "微信"]
    write(spark.createDataFrame([(n,) for n in names], "wa_name string").coalesce(1), f"{tmp_path}/apps")
    encoding = "GBK" if write is sinks.write_gbk_csv else "UTF-8"
    got = spark.read.option("header", True).option("encoding", encoding).csv(f"{tmp_path}/apps")
    assert sorted(r.wa_name for r in got.collect()) == sorted(names)


def test_names_outside_gbk_stop_the_export(spark, tmp_path):
    with pytest.raises(Exception, match="GBK|CODING|coding"):
        sinks.write_gbk_csv(spark.createDataFrame([("\U0001f600",)], "wa_name string"), f"{tmp_path}/apps")


def test_approximate_contacts_stay_within_five_percent(spark):
    path = f"{data_root()}/sf0.1"
    exact = calls.call_distinct_contacts(spark, path).toPandas().set_index("id")
    got = calls.approx_distinct_contacts(spark, path).toPandas().set_index("id")
    assert set(exact.index) == set(got.index)
    for c in ("call_howmanyperson", "call_howmanybusiness"):
        want = exact[c].fillna(0)
        assert ((got[c].reindex(want.index) - want).abs() <= 0.05 * want).all()


def test_calls_meet_their_mean_by_hour(spark, odd):
    text = profiles.call_duration_deviations(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id" in text and any("day" in x and "hour" in x for x in text.split("\n") if "hashpartitioning" in x)
