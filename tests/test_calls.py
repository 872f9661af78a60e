"""Call features against their SQL statement, on generated and odd rows."""

import pytest

from riskloom.plans import calls as plans
from tests.conftest import assert_frames_match, duck

CASES = [
    ("call_feature_table", plans.call_feature_table, plans.CALL_FEATURE_TABLE_SQL, ["id"]),
    ("call_volume_features", plans.call_volume_features, plans.CALL_VOLUME_FEATURES_SQL, ["id"]),
    ("call_type_counts", plans.call_type_counts, plans.CALL_TYPE_COUNTS_SQL, ["id"]),
    ("call_party_features", plans.call_party_features, plans.CALL_PARTY_FEATURES_SQL, ["id"]),
    ("call_distinct_contacts", plans.call_distinct_contacts, plans.CALL_DISTINCT_CONTACTS_SQL, ["id"]),
    ("call_duration_stats", plans.call_duration_stats, plans.CALL_DURATION_STATS_SQL, ["id"]),
    ("call_daypart_counts", plans.call_daypart_counts, plans.CALL_DAYPART_COUNTS_SQL, ["id"]),
    ("call_duration_band_counts", plans.call_duration_band_counts, plans.CALL_DURATION_BAND_COUNTS_SQL, ["id"]),
    ("call_carrier_counts", plans.call_carrier_counts, plans.CALL_CARRIER_COUNTS_SQL, ["id"]),
    ("call_active_days", plans.call_active_days, plans.CALL_ACTIVE_DAYS_SQL, ["id"]),
    ("call_gap_stats", plans.call_gap_stats, plans.CALL_GAP_STATS_SQL, ["id"]),
    ("load_roster", plans.load_roster_table, plans.LOAD_ROSTER_SQL, ["id"]),
    ("call_feature_coverage", plans.call_feature_coverage, plans.CALL_FEATURE_COVERAGE_SQL, ["feature"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_call_features_match_sql(spark, odd, name, job, sql, keys):
    got = job(spark, odd).toPandas()
    want = duck(odd, sql)
    assert_frames_match(got, want, keys, rel=1e-9, abs_tol=1e-7)


def test_full_table_matches_sql_at_scale(spark, sf001):
    got = plans.call_feature_table(spark, sf001).toPandas()
    want = duck(sf001, plans.CALL_FEATURE_TABLE_SQL)
    assert_frames_match(got, want, ["id"], rel=1e-9, abs_tol=1e-7)


def test_valid_and_rejected_rows_partition_the_log(spark, odd):
    valid = plans.load_call_log(spark, odd)
    rejects = plans.call_log_rejects(spark, odd)
    total = spark.read.parquet(f"{odd}/voice.parquet").count()
    assert valid.count() + rejects.count() == total
    assert_frames_match(valid.toPandas(), duck(odd, plans.LOAD_CALL_LOG_SQL))
    assert_frames_match(rejects.toPandas(), duck(odd, plans.CALL_LOG_REJECTS_SQL))
