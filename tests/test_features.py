"""Merged feature tables and the training matrix against SQL statements."""

import pytest

from riskloom.plans import features as f
from tests.conftest import assert_frames_match, duck

CASES = [
    ("merge_feature_tables", f.merge_feature_tables, f.MERGE_FEATURE_TABLES_SQL),
    ("subscriber_feature_matrix", f.subscriber_feature_matrix, f.SUBSCRIBER_FEATURE_MATRIX_SQL),
    ("unlabelled_feature_rows", f.unlabelled_feature_rows, f.UNLABELLED_FEATURE_ROWS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, job, sql):
    got = job(spark, odd).toPandas()
    want = duck(odd, sql)
    assert_frames_match(got, want, ["id", "position"], rel=1e-9, abs_tol=1e-6)


def test_every_id_has_all_features(spark, odd):
    long = f.merge_feature_tables(spark, odd)
    per_id = long.groupBy("id").count().select("count").distinct().collect()
    assert [r["count"] for r in per_id] == [130]


def test_matrix_and_scoring_rows_split_the_roster(spark, odd):
    m = {r.id for r in f.subscriber_feature_matrix(spark, odd).select("id").distinct().collect()}
    u = {r.id for r in f.unlabelled_feature_rows(spark, odd).select("id").distinct().collect()}
    roster = {r.id for r in spark.read.parquet(f"{odd}/subscribers.parquet").select("id").distinct().collect()}
    assert not (m & u)
    assert m | u == roster


def test_build_writes_every_output(spark, odd, tmp_path):
    paths = f.build_feature_tables(spark, odd, str(tmp_path / "out"))
    again = f.build_feature_tables(spark, odd, str(tmp_path / "out"))
    assert paths == again
    matrix = spark.read.option("header", "true").csv(paths["matrix"])
    assert matrix.columns == ["id"] + f.MERGED_FEATURES + ["lable"]
    assert matrix.count() == f.FeatureTables(spark, odd).labelled_matrix().count()
    ft = f.FeatureTables(spark, odd)
    assert spark.read.parquet(paths["calls"]).count() == ft.calls.count()
    # the call table computed from the written clean log equals the direct one
    written = spark.read.option("header", "true").option("inferSchema", "true").csv(paths["call_features"])
    direct = ft.call_table()
    assert written.count() == direct.count()
    w = {r.id: r.call_cnt for r in written.select("id", "call_cnt").collect()}
    d = {r.id: r.call_cnt for r in direct.select("id", "call_cnt").collect()}
    assert w == d


def test_manifest_counts_what_was_written(spark, odd, tmp_path):
    got = {r.table_name: r for r in f.publish_feature_tables(spark, odd, str(tmp_path)).collect()}
    assert {n: r.feature_cnt for n, r in got.items()} == {
        "call_feature_table": 46, "call_range_features": 11, "sms_feature_table": 13,
        "usage_feature_table": 71, "usage_feature_table_filled": 71,
        "merge_feature_tables": 130, "popular_apps": 1}
    assert got["merge_feature_tables"].value_cnt == sum(
        got[n].value_cnt for n in ("call_feature_table", "sms_feature_table", "usage_feature_table"))
    filled = got["usage_feature_table_filled"]
    assert filled.value_cnt == 71 * filled.row_cnt
    for name, folder in (("call_range_features", "call_range_features"), ("merge_feature_tables", "merged_features")):
        written = spark.read.option("header", "true").csv(f"{tmp_path}/{folder}")
        assert (written.count(), len(written.columns)) == (got[name].row_cnt, got[name].feature_cnt + 1)
