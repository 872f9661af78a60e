"""Day ranges, traffic and per-call outputs against their SQL statements."""

import pytest
from pyspark.sql import functions as F

from riskloom.operators import ranges
from riskloom.plans import profiles as p
from riskloom.sources.logs import LogTables, load_call_log, load_roster
from tests.conftest import assert_frames_match, duck

CASES = [
    ("call_range_features", p.call_range_features, p.CALL_RANGE_FEATURES_SQL, ["id"]),
    ("call_open_range_features", p.call_open_range_features, p.CALL_OPEN_RANGE_FEATURES_SQL, ["id"]),
    ("multi_range_call_features", p.multi_range_call_features, p.MULTI_RANGE_CALL_FEATURES_SQL, ["id", "range_start"]),
    ("daily_traffic", p.daily_traffic, p.DAILY_TRAFFIC_SQL, ["channel", "day"]),
    ("weekly_traffic", p.weekly_traffic, p.WEEKLY_TRAFFIC_SQL, ["channel", "day"]),
    ("weekday_traffic", p.weekday_traffic, p.WEEKDAY_TRAFFIC_SQL, ["channel", "day_of_week"]),
    ("call_gaps", p.call_gaps, p.CALL_GAPS_SQL, None),
    ("call_duration_deviations", p.call_duration_deviations, p.CALL_DURATION_DEVIATIONS_SQL, None),
    ("call_daily_series", p.call_daily_series, p.CALL_DAILY_SERIES_SQL, ["id", "day"]),
    ("distinct_contact_pairs", p.distinct_contact_pairs, p.DISTINCT_CONTACT_PAIRS_SQL, ["id", "opp_num"]),
    ("call_summary_sql", p.call_summary_sql, p.CALL_SUMMARY_SQL, ["id"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, job, sql, keys):
    assert_frames_match(job(spark, odd).toPandas(), duck(odd, sql), keys,
                        rel=1e-9, abs_tol=1e-7)


def test_custom_range_extends_the_builtin_profile(spark, odd):
    t = LogTables(spark, odd)
    calls, roster = load_call_log(t.voice()), load_roster(t.subscribers())
    base = ranges.call_range_features(calls, roster).toPandas().set_index("id")
    extra = {"n2": F.count(F.lit(1))}
    ext = ranges.custom_range_features(calls, roster, extra).toPandas().set_index("id")
    assert list(ext.columns[:len(base.columns)]) == list(base.columns)
    has = base["call_day1today7_cnt"].notna()
    assert (ext.loc[has, "call_day1today7_n2"] == base.loc[has, "call_day1today7_cnt"]).all()
    assert ext.loc[~has, "call_day1today7_n2"].isna().all()


def test_growing_ranges_equal_single_ranges(spark, odd):
    t = LogTables(spark, odd)
    calls, roster = load_call_log(t.voice()), load_roster(t.subscribers())
    growing = ranges.growing_range_features(calls, roster, [7, 20, 45])
    for end in (7, 20, 45):
        got = growing.where(F.col("last_day") == end).drop("last_day")
        want = ranges.call_range_features(calls, roster, 1, end, prefix="").join(roster.select("id"), "id")
        assert_frames_match(got.toPandas(), want.toPandas(), ["id"], rel=1e-9, abs_tol=1e-6)
