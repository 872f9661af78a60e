"""Message and usage features against their SQL statements."""

import pytest

from riskloom.plans import messages as msg
from riskloom.plans import usage as use
from tests.conftest import assert_frames_match, duck

CASES = [
    ("sms_feature_table", msg.sms_feature_table, msg.SMS_FEATURE_TABLE_SQL, ["id"]),
    ("sms_volume_features", msg.sms_volume_features, msg.SMS_VOLUME_FEATURES_SQL, ["id"]),
    ("sms_distinct_contacts", msg.sms_distinct_contacts, msg.SMS_DISTINCT_CONTACTS_SQL, ["id"]),
    ("sms_daypart_counts", msg.sms_daypart_counts, msg.SMS_DAYPART_COUNTS_SQL, ["id"]),
    ("sms_carrier_counts", msg.sms_carrier_counts, msg.SMS_CARRIER_COUNTS_SQL, ["id"]),
    ("load_sms_log", msg.load_sms_log, msg.LOAD_SMS_LOG_SQL, None),
    ("usage_totals", use.usage_totals, use.USAGE_TOTALS_SQL, ["id"]),
    ("usage_daily_variances", use.usage_daily_variances, use.USAGE_DAILY_VARIANCES_SQL, ["id"]),
    ("usage_flow_ratios", use.usage_flow_ratios, use.USAGE_FLOW_RATIOS_SQL, ["id"]),
    ("usage_web_app_ratios", use.usage_web_app_ratios, use.USAGE_WEB_APP_RATIOS_SQL, ["id"]),
    ("keyword_usage_stats", use.keyword_usage_stats, use.KEYWORD_USAGE_STATS_SQL, ["id"]),
    ("usage_period_totals", use.usage_period_totals, use.USAGE_PERIOD_TOTALS_SQL, ["id"]),
    ("usage_period_variances", use.usage_period_variances, use.USAGE_PERIOD_VARIANCES_SQL, ["id"]),
    ("usage_feature_table", use.usage_feature_table, use.USAGE_FEATURE_TABLE_SQL, ["id", "feature"]),
    ("feature_coverage", use.feature_coverage, use.FEATURE_COVERAGE_SQL, ["feature"]),
    ("popular_apps", use.popular_apps, use.POPULAR_APPS_SQL, ["wa_name"]),
    ("approx_popular_apps", use.approx_popular_apps, use.POPULAR_APPS_SQL, ["wa_name"]),
    ("load_usage_log", use.load_usage_log, use.LOAD_USAGE_LOG_SQL, None),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, job, sql, keys):
    assert_frames_match(job(spark, odd).toPandas(), duck(odd, sql), keys,
                        rel=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("name,job,sql,keys",
                         [c for c in CASES if c[0] in ("sms_feature_table", "usage_feature_table", "popular_apps")],
                         ids=["sms_feature_table", "usage_feature_table", "popular_apps"])
def test_matches_sql_at_scale(spark, sf001, name, job, sql, keys):
    assert_frames_match(job(spark, sf001).toPandas(), duck(sf001, sql), keys,
                        rel=1e-9, abs_tol=1e-6)
