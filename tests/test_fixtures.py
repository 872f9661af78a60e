"""Hand-built rows with known answers, including the awkward cases."""

import pytest
from pyspark.sql import functions as F

from riskloom.operators import calls as call_ops
from riskloom.operators import messages as sms_ops
from riskloom.operators import ranges
from riskloom.operators import usage as usage_ops
from riskloom.sources.logs import load_call_log, load_sms_log, load_usage_log
from riskloom.sources.schemas import ROSTER_SCHEMA, SMS_SCHEMA, USAGE_SCHEMA, VOICE_SCHEMA

# invented call rows: three subscribers, one of them silent
CALLS = [
    ("u0001", "n1", "138", 11, "01070000", "01070100", 1, 1),
    ("u0001", "n1", "138", 11, "01120030", "01120630", 2, 0),
    ("u0001", "n2", "010", 11, "02235000", "03001000", 3, 1),
    ("u0002", "n3", "1", 5, "07180000", "07180000", 1, 0),
]
ROSTER = [("u0001", 1), ("u0002", 0), ("u0003", None)]


@pytest.fixture
def call_table(spark):
    voice = spark.createDataFrame(CALLS, VOICE_SCHEMA)
    roster = spark.createDataFrame(ROSTER, ROSTER_SCHEMA)
    table = call_ops.call_feature_table(load_call_log(voice), roster)
    return {r.id: r.asDict() for r in table.collect()}


def test_call_features(call_table):
    a, b, c = call_table["u0001"], call_table["u0002"], call_table["u0003"]
    assert (a["call_record"], a["call_cnt"], a["call_cnt_in"]) == (1, 3, 2)
    assert (c["call_record"], c["call_cnt"], c["call_cnt_in"]) == (0, None, 0)
    assert a["call_local"] == 1 and a["call_gat"] is None
    assert a["call_time"] == pytest.approx(27) and a["call_time_in"] == pytest.approx(21)
    assert a["call_time_inoutratio"] == pytest.approx(0.777775, abs=1e-6)
    assert a["call_person_ratio"] == pytest.approx(0.666644, abs=1e-6)
    assert a["call_pbratio"] == pytest.approx(0.999967, abs=1e-6)
    assert (a["call_howmanyperson"], a["call_howmanybusiness"]) == (1, 1)
    assert (b["call_howmanyperson"], b["call_howmanybusiness"]) == (0, 1)
    assert a["call_avgtime"] == pytest.approx(8.999700, abs=1e-6)
    assert a["call_timevar"] == pytest.approx(64.664511, abs=1e-6)
    assert [a[k] for k in ("call_daytime", "call_afternoon", "call_night", "call_beforedawn")] == [2, 1, 1, 1]
    assert [b[k] for k in ("call_daytime", "call_afternoon", "call_night", "call_beforedawn")] == [0, 1, 1, 0]
    assert [a[k] for k in ("call_shorttime", "call_longtime", "call_llongtime")] == [1, 1, 1]
    assert a["call_meanfreq"] == pytest.approx(20.416565, abs=1e-6)
    assert (a["call_minfreq"], a["call_maxfreq"]) == pytest.approx((5, 35.833333), abs=1e-6)
    assert a["call_varfreq"] == pytest.approx(237.672423, abs=1e-5)
    assert a["call_freqoneday"] == pytest.approx(1.175510, abs=1e-6)
    assert [b[k] for k in ("call_meanfreq", "call_minfreq", "call_maxfreq", "call_varfreq")] == [1080, 1080, 1080, 0]
    assert c["call_freqoneday"] == pytest.approx(0.022222, abs=1e-6)
    assert (a["call_yidong"], a["call_kefu"], b["call_kefu"]) == (2, 0, 1)
    assert (a["call_daywithcall"], a["call_daywithcallin"], a["call_daywithcallout"]) == (2, 2, 1)
    assert (b["call_daywithcall"], b["call_daywithcallin"]) == (1, None)
    assert c["call_daywithcall"] is None


def test_odd_call_rows(spark):
    rows = CALLS + [
        ("u0004", "n9", "1", 11, "00235959", "01000100", 5, 0),   # day 00, crosses midnight
        ("u0004", "n9", "13", 11, "01000130", "01000000", 1, 1),  # end before start
        ("u0004", "n8", "131", 11, "01000130", "01000630", 1, 1),  # same start minute, exactly 5 min
        ("u9999", "n1", "186", 11, "46000000", "46000100", 1, 0),  # off the roster, late day
        ("u0005", "n1", "186", 11, "0100000", "01000100", 1, 0),   # start cut to 7 characters
        ("u0005", "n1", "186", 11, "01250000", "01000100", 1, 0),  # hour 25
        ("u0005", "n1", "186", 11, "01000000", "01000100", 9, 0),  # unknown call type
        (None, "n1", "186", 11, "01000000", "01000100", 1, 0),     # no id
    ]
    voice = spark.createDataFrame(rows, VOICE_SCHEMA)
    roster = spark.createDataFrame(ROSTER, ROSTER_SCHEMA)
    valid = load_call_log(voice)
    assert valid.count() == len(CALLS) + 4
    t = {r.id: r.asDict() for r in call_ops.call_feature_table(valid, roster).collect()}
    assert "u0005" not in t and "u9999" in t
    d = t["u0004"]
    assert d["call_cnt"] == 3
    assert d["call_mintime"] == pytest.approx(-1.5)
    assert d["call_time"] == pytest.approx((61 - 90 + 300) / 60)
    assert d["call_shorttime"] == 1 and d["call_longtime"] == 0   # 5 minutes has no band
    assert d["call_howmanyperson"] == 0 and d["call_howmanybusiness"] == 2
    # gaps: day 00 23:59:59 -> day 01 00:01:30 is two minutes once seconds
    # are cut; the next call starts in the same minute, a gap of 0
    assert d["call_minfreq"] == 0.0 and d["call_maxfreq"] == pytest.approx(2 / 60)
    assert d["call_daywithcall"] == 2
    assert t["u9999"]["call_cnt"] == 1


def test_sms_features(spark):
    rows = [(i, n, h, l, s, io) for i, n, h, l, s, _e, _t, io in CALLS]
    sms = spark.createDataFrame(rows, SMS_SCHEMA)
    roster = spark.createDataFrame(ROSTER, ROSTER_SCHEMA)
    t = {r.id: r.asDict() for r in sms_ops.sms_feature_table(load_sms_log(sms), roster).collect()}
    a, b, c = t["u0001"], t["u0002"], t["u0003"]
    assert (a["sms_cnt"], a["sms_in"], a["sms_out"]) == (3, 2, 1)
    assert a["sms_inoutratio"] == pytest.approx(2 / 3)
    assert (b["sms_inoutratio"], c["sms_cnt"], c["sms_inoutratio"]) == (0.0, None, None)
    assert (a["sms_howmanyperson"], a["sms_howmanybusiness"]) == (2, 0)
    assert (b["sms_howmanyperson"], b["sms_howmanybusiness"]) == (0, 1)


def test_usage_features(spark):
    rows = [
        ("u0001", "联通app", 2, 10, 100, 400, 1, 45),
        ("u0001", "联通app", 1, 5, 50, 100, 1, 45),
        ("u0001", "news", 6, 30, 10, 20, 0, 4),
        ("u0001", "news", 9, 15, 5, 0, 0, 3),
        ("u0002", None, None, None, None, None, None, None),
        ("u0003", '"web', 1, 1, 4_000_000_000, 4_000_000_001, 0, 10),  # huge daily flow
        ("u0003", "web ", 1, 1, None, 7, 0, None),                     # no date, one flow
    ]
    wa = load_usage_log(spark.createDataFrame(rows, USAGE_SCHEMA))
    t = {r.id: r.asDict() for r in usage_ops.usage_feature_table(wa).collect()}
    assert "u0002" not in t
    a = t["u0001"]
    assert (a["wa_web_times"], a["wa_web_timesa"]) == (15, pytest.approx(0.333333, abs=1e-6))
    assert a["wa_web_timesv"] == pytest.approx(2.488889, abs=1e-6)
    assert a["wa_app_timesv"] == pytest.approx(0.195556, abs=1e-6)
    assert (a["wa_times"], a["wa_timesa"]) == (18, pytest.approx(0.4))
    assert a["wa_timesv"] == pytest.approx(2.64)
    assert a["wa_times_ratio"] == pytest.approx(4.999833, abs=1e-6)
    assert a["wa_web_ratio"] == pytest.approx(0.749996, abs=1e-6)
    assert a["wa_app_ratio"] == pytest.approx(0.3, abs=1e-6)
    assert a["wa_ratio"] == pytest.approx(0.317308, abs=1e-6)
    assert a["wa_lt_web_timesa"] is None and a["wa_lt_app_timesa"] == pytest.approx(0.066667, abs=1e-6)
    assert a["times_v"] == pytest.approx(5.25)
    p = {r.id: r.asDict() for r in usage_ops.usage_period_totals(wa).collect()}["u0001"]
    assert (p["times_1"], p["times_6"], p["times_m"]) == (3, 6, 1.5)
    c = t["u0003"]
    # web only: the ratio is the web total times 10^4
    assert c["wa_bu_ratio"] == pytest.approx(4_000_000_000 / 1e-4)
    # two day groups (day 10 and the undated one), exact variance of 45 days
    s1, s2 = 4_000_000_001, 7
    mean = (s1 + s2) / 45
    want = ((s1 - mean) ** 2 + (s2 - mean) ** 2 + 43 * mean ** 2) / 45
    assert c["wa_web_bdv"] == pytest.approx(want, rel=1e-12)
    assert c["up_v"] == pytest.approx((6 * 4e9 ** 2 - 4e9 ** 2) / 36, rel=1e-12)


def test_open_and_closed_ranges(spark):
    voice = spark.createDataFrame(CALLS, VOICE_SCHEMA)
    roster = spark.createDataFrame(ROSTER, ROSTER_SCHEMA)
    calls = load_call_log(voice)
    closed = {r.id: r.asDict() for r in ranges.call_range_features(calls, roster).collect()}
    assert closed["u0001"]["call_day1today7_cnt"] == 3
    assert closed["u0001"]["call_day1today7_time_var"] == pytest.approx(64.666667, abs=1e-6)
    assert closed["u0001"]["call_day1today7_time_inoutratio"] == pytest.approx(0.777778, abs=1e-6)
    assert closed["u0002"]["call_day1today7_time_inoutratio"] is None
    assert closed["u0003"]["call_day1today7_cnt"] is None
    opened = {r.id: r.asDict() for r in ranges.call_open_range_features(calls, roster).collect()}
    assert (opened["u0001"]["cnt"], opened["u0001"]["time"]) == (1, pytest.approx(20))
    assert opened["u0002"]["cnt"] is None


def test_results_do_not_depend_on_partitioning(spark, odd):
    from riskloom.sources.logs import LogTables, load_roster
    t = LogTables(spark, odd)
    calls, roster = load_call_log(t.voice()), load_roster(t.subscribers())
    a = call_ops.call_feature_table(calls, roster).orderBy("id").collect()
    b = call_ops.call_feature_table(calls.repartition(13).orderBy(F.rand(1)), roster).orderBy("id").collect()
    for x, y in zip(a, b):
        for k, v in x.asDict().items():
            w = y[k]
            if isinstance(v, float):
                assert v == pytest.approx(w, rel=1e-9, abs=1e-9), k
            else:
                assert v == w, k
