"""Call-log jobs: read a folder of tables, return the feature DataFrame.

Each function takes ``(spark, data_dir)`` where ``data_dir`` holds the
``voice`` and ``subscribers`` tables, and returns a lazy DataFrame.  The SQL
constants below state the same results in plain SQL over tables named
``voice`` and ``subscribers``; they are written the literal way (a real lag
window, two-pass variances, count distinct) so that comparing them with the
Spark jobs checks the closed forms those jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import calls as ops
from riskloom.sources.logs import (LogTables, call_log_rejects as _rejects,
                                   load_call_log as _load_calls, load_roster)


def _inputs(spark: SparkSession, data_dir: str):
    t = LogTables(spark, data_dir)
    return _load_calls(t.voice()), load_roster(t.subscribers())


def load_call_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid call rows with day, hour, elapsed seconds and minutes."""
    return _load_calls(LogTables(spark, data_dir).voice())


def call_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call rows failing validation, with the first failed check."""
    return _rejects(LogTables(spark, data_dir).voice())


def load_roster_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster: one row per subscriber id with its label."""
    return load_roster(LogTables(spark, data_dir).subscribers())


def call_feature_table(spark, data_dir):
    """The 46-column call profile for every roster subscriber and every caller."""
    return ops.call_feature_table(*_inputs(spark, data_dir))


def call_volume_features(spark, data_dir):
    """Activity flag, calls, incoming calls, minutes and incoming shares per subscriber."""
    return ops.call_volume_features(*_inputs(spark, data_dir))


def call_type_counts(spark, data_dir):
    """Calls per call type (local to international), null for a type never used."""
    return ops.call_type_counts(*_inputs(spark, data_dir))


def call_party_features(spark, data_dir):
    """Calls and minutes with persons versus businesses, and their shares."""
    return ops.call_party_features(*_inputs(spark, data_dir))


def call_distinct_contacts(spark, data_dir):
    """Distinct personal and business counterparties per subscriber."""
    return ops.call_distinct_contacts(*_inputs(spark, data_dir))


def call_duration_stats(spark, data_dir):
    """Smoothed mean, maximum, minimum and smoothed variance of call minutes."""
    return ops.call_duration_stats(*_inputs(spark, data_dir))


def call_daypart_counts(spark, data_dir):
    """Calls starting in each of four overlapping parts of the day."""
    return ops.call_daypart_counts(*_inputs(spark, data_dir))


def call_duration_band_counts(spark, data_dir):
    """Counts of short, long and very long calls."""
    return ops.call_duration_band_counts(*_inputs(spark, data_dir))


def call_carrier_counts(spark, data_dir):
    """Calls to each mobile carrier by number prefix and to the service line."""
    return ops.call_carrier_counts(*_inputs(spark, data_dir))


def call_active_days(spark, data_dir):
    """Distinct days with any call, an incoming call and an outgoing call."""
    return ops.call_active_days(*_inputs(spark, data_dir))


def call_gap_stats(spark, data_dir):
    """Mean, minimum, maximum and variance of hours between calls, and calls per day."""
    return ops.call_gap_stats(*_inputs(spark, data_dir))


def approx_distinct_contacts(spark, data_dir):
    """Distinct counterparties estimated with HyperLogLog sketches, for very large logs."""
    return ops.approx_distinct_contacts(*_inputs(spark, data_dir))


# --------------------------------------------------------------------------
# the same results as SQL (DuckDB dialect) over tables voice and subscribers
# --------------------------------------------------------------------------

PACKED_TIME_REGEX = "[0-9]{2}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]"


def _secs(col: str) -> str:
    return (f"((CAST(substr({col},1,2) AS BIGINT)-1)*86400"
            f" + CAST(substr({col},3,2) AS BIGINT)*3600"
            f" + CAST(substr({col},5,2) AS BIGINT)*60"
            f" + CAST(substr({col},7,2) AS BIGINT))")


VALID_CALLS_SQL = f"""
SELECT id, opp_num, opp_head, opp_len, start_time, end_time, call_type, in_out,
       CAST(substr(start_time,1,2) AS INTEGER) AS day,
       CAST(substr(start_time,3,2) AS INTEGER) AS hour,
       {_secs('start_time')} AS start_s,
       {_secs('end_time')} AS end_s,
       ({_secs('end_time')} - {_secs('start_time')}) / 60.0 AS d
FROM voice
WHERE id IS NOT NULL
  AND coalesce(regexp_full_match(start_time, '{PACKED_TIME_REGEX}'), false)
  AND coalesce(regexp_full_match(end_time, '{PACKED_TIME_REGEX}'), false)
  AND coalesce(call_type BETWEEN 1 AND 5, false)
  AND coalesce(in_out IN (0, 1), false)
"""

CALL_LOG_REJECTS_SQL = f"""
SELECT id, opp_num, opp_head, opp_len, start_time, end_time, call_type, in_out,
  CASE WHEN id IS NULL THEN 'id'
       WHEN NOT coalesce(regexp_full_match(start_time, '{PACKED_TIME_REGEX}'), false) THEN 'start_time'
       WHEN NOT coalesce(regexp_full_match(end_time, '{PACKED_TIME_REGEX}'), false) THEN 'end_time'
       WHEN NOT coalesce(call_type BETWEEN 1 AND 5, false) THEN 'call_type'
       WHEN NOT coalesce(in_out IN (0, 1), false) THEN 'in_out' END AS reason
FROM voice
WHERE id IS NULL
   OR NOT coalesce(regexp_full_match(start_time, '{PACKED_TIME_REGEX}'), false)
   OR NOT coalesce(regexp_full_match(end_time, '{PACKED_TIME_REGEX}'), false)
   OR NOT coalesce(call_type BETWEEN 1 AND 5, false)
   OR NOT coalesce(in_out IN (0, 1), false)
"""

LOAD_ROSTER_SQL = """
SELECT id, CAST(max(label) AS INTEGER) AS label
FROM subscribers WHERE id IS NOT NULL GROUP BY id
"""

_PERSON = "coalesce(opp_len = 11, false)"
_PERSON_BY_HEAD = "coalesce(opp_len = 11 AND substr(opp_head, 2, 1) = '1', false)"
_DIANXIN = "('133','149','153','173','177','180','181','189','199')"
_LIANTONG = "('130','131','132','145','155','156','166','171','175','176','185','186')"
_YIDONG = ("('134','135','136','137','138','139','147','150','151','152','157',"
           "'158','159','178','182','183','184','187','188','198')")

CALL_FEATURES_ALL_SQL = f"""
WITH v AS ({VALID_CALLS_SQL}),
ids AS (SELECT id FROM subscribers WHERE id IS NOT NULL UNION SELECT id FROM v),
a AS (
  SELECT id, count(*) AS n,
    CAST(count_if(in_out = 1) AS BIGINT) AS n_in,
    CAST(sum(CASE WHEN call_type = 1 THEN 1 END) AS BIGINT) AS t1,
    CAST(sum(CASE WHEN call_type = 2 THEN 1 END) AS BIGINT) AS t2,
    CAST(sum(CASE WHEN call_type = 3 THEN 1 END) AS BIGINT) AS t3,
    CAST(sum(CASE WHEN call_type = 4 THEN 1 END) AS BIGINT) AS t4,
    CAST(sum(CASE WHEN call_type = 5 THEN 1 END) AS BIGINT) AS t5,
    sum(d) AS time,
    coalesce(sum(CASE WHEN in_out = 1 THEN d END), 0) AS time_in,
    coalesce(sum(CASE WHEN {_PERSON} THEN d END), 0) AS time_person,
    coalesce(sum(CASE WHEN NOT {_PERSON} THEN d END), 0) AS time_business,
    CAST(count_if({_PERSON}) AS BIGINT) AS person,
    CAST(count_if({_PERSON} AND in_out = 1) AS BIGINT) AS person_in,
    CAST(count_if(NOT {_PERSON}) AS BIGINT) AS business,
    CAST(count_if(NOT {_PERSON} AND in_out = 1) AS BIGINT) AS business_in,
    count(DISTINCT CASE WHEN {_PERSON_BY_HEAD} THEN opp_num END) AS hp,
    count(DISTINCT CASE WHEN NOT {_PERSON_BY_HEAD} THEN opp_num END) AS hb,
    max(d) AS maxtime, min(d) AS mintime,
    CAST(count_if(hour BETWEEN 7 AND 12) AS BIGINT) AS daytime,
    CAST(count_if(hour BETWEEN 12 AND 18) AS BIGINT) AS afternoon,
    CAST(count_if(hour BETWEEN 18 AND 23) AS BIGINT) AS night,
    CAST(count_if(hour BETWEEN 0 AND 7) AS BIGINT) AS beforedawn,
    CAST(count_if(d <= 1) AS BIGINT) AS shorttime,
    CAST(count_if(d > 5 AND d < 20) AS BIGINT) AS longtime,
    CAST(count_if(d >= 20) AS BIGINT) AS llongtime,
    CAST(count_if(opp_head IN {_LIANTONG}) AS BIGINT) AS liantong,
    CAST(count_if(opp_head IN {_YIDONG}) AS BIGINT) AS yidong,
    CAST(count_if(opp_head IN {_DIANXIN}) AS BIGINT) AS dianxin,
    CAST(count_if(opp_head = '1') AS BIGINT) AS kefu,
    nullif(count(DISTINCT day), 0) AS dwc,
    nullif(count(DISTINCT CASE WHEN in_out = 1 THEN day END), 0) AS dwc_in,
    nullif(count(DISTINCT CASE WHEN in_out = 0 THEN day END), 0) AS dwc_out
  FROM v GROUP BY id),
dev AS (
  SELECT v.id, sum((v.d - a.time / (a.n + 1e-4)) * (v.d - a.time / (a.n + 1e-4))) AS ss
  FROM v JOIN a ON v.id = a.id GROUP BY v.id),
g AS (
  SELECT id, (floor(start_s / 60) - floor(lag(start_s) OVER (PARTITION BY id ORDER BY start_s) / 60)) / 60.0 AS g
  FROM v),
gs AS (
  SELECT id, count(*) AS n, sum(g) AS sg, min(g) AS mn, max(g) AS mx FROM g GROUP BY id),
gm AS (
  SELECT id, n,
    CASE WHEN n >= 2 THEN least(sg / (n - 1 + 1e-5), 1080.0) ELSE 1080.0 END AS meanfreq,
    CASE WHEN n >= 2 THEN least(mn, 1080.0) ELSE 1080.0 END AS minfreq,
    CASE WHEN n >= 2 THEN least(mx, 1080.0) ELSE 1080.0 END AS maxfreq
  FROM gs),
gv AS (
  SELECT g.id, sum((g.g - gm.meanfreq) * (g.g - gm.meanfreq)) AS ss
  FROM g JOIN gm ON g.id = gm.id WHERE g.g IS NOT NULL GROUP BY g.id),
f AS (
  SELECT ids.id,
    CASE WHEN a.id IS NULL THEN 0 ELSE 1 END AS call_record,
    a.n AS call_cnt,
    coalesce(a.n_in, 0) AS call_cnt_in,
    a.n_in / (a.n + 1e-4) AS call_inoutratio,
    a.t1 AS call_local, a.t2 AS call_in_province, a.t3 AS call_by_province,
    a.t4 AS call_gat, a.t5 AS call_international,
    a.time AS call_time,
    coalesce(a.time_in, 0.0) AS call_time_in,
    a.time_in / (a.time + 1e-4) AS call_time_inoutratio,
    coalesce(a.time_person, 0.0) AS call_time_person,
    coalesce(a.time_business, 0.0) AS call_time_business,
    a.time_person / (a.time + 1e-4) AS call_time_pbratio,
    coalesce(a.person, 0) AS call_person,
    coalesce(a.person_in, 0) AS call_person_in,
    coalesce(a.person_in / (a.person + 1e-4), 0.0) AS call_person_ratio,
    coalesce(a.business, 0) AS call_business,
    coalesce(a.business_in, 0) AS call_business_in,
    coalesce(a.business_in / (a.business + 1e-4), 0.0) AS call_business_ratio,
    a.person / (a.n + 1e-4) AS call_pbratio,
    coalesce(a.hp, 0) AS call_howmanyperson,
    coalesce(a.hb, 0) AS call_howmanybusiness,
    a.time / (a.n + 1e-4) AS call_avgtime,
    coalesce(a.daytime, 0) AS call_daytime,
    coalesce(a.afternoon, 0) AS call_afternoon,
    coalesce(a.night, 0) AS call_night,
    coalesce(a.beforedawn, 0) AS call_beforedawn,
    a.maxtime AS call_maxtime, a.mintime AS call_mintime,
    dev.ss / (a.n + 1e-4) AS call_timevar,
    coalesce(gm.meanfreq, 1080.0) AS call_meanfreq,
    coalesce(gm.minfreq, 1080.0) AS call_minfreq,
    coalesce(gm.maxfreq, 1080.0) AS call_maxfreq,
    CASE WHEN coalesce(gm.n, 0) >= 2 THEN gv.ss / (gm.n - 1 + 1e-5) ELSE 0.0 END AS call_varfreq,
    24.0 / (coalesce(gm.meanfreq, 1080.0) + 1e-4) AS call_freqoneday,
    coalesce(a.shorttime, 0) AS call_shorttime,
    coalesce(a.longtime, 0) AS call_longtime,
    coalesce(a.llongtime, 0) AS call_llongtime,
    coalesce(a.liantong, 0) AS call_liantong,
    coalesce(a.yidong, 0) AS call_yidong,
    coalesce(a.dianxin, 0) AS call_dianxin,
    coalesce(a.kefu, 0) AS call_kefu,
    a.dwc AS call_daywithcall, a.dwc_in AS call_daywithcallin,
    a.dwc_out AS call_daywithcallout
  FROM ids LEFT JOIN a ON ids.id = a.id
  LEFT JOIN dev ON ids.id = dev.id
  LEFT JOIN gm ON ids.id = gm.id
  LEFT JOIN gv ON ids.id = gv.id)
"""


def _select_calls(cols: list[str]) -> str:
    return CALL_FEATURES_ALL_SQL + "SELECT " + ", ".join(cols) + " FROM f"


CALL_FEATURE_TABLE_SQL = _select_calls(["id"] + ops.CALL_FEATURE_COLUMNS)
CALL_VOLUME_FEATURES_SQL = _select_calls(
    ["id", "call_record", "call_cnt", "call_cnt_in", "call_inoutratio",
     "call_time", "call_time_in", "call_time_inoutratio"])
CALL_TYPE_COUNTS_SQL = _select_calls(
    ["call_local", "call_in_province", "call_by_province", "call_gat",
     "call_international", "id"])
CALL_PARTY_FEATURES_SQL = _select_calls(
    ["id", "call_time_person", "call_time_business", "call_time_pbratio",
     "call_person", "call_person_in", "call_person_ratio", "call_business",
     "call_business_in", "call_business_ratio", "call_pbratio"])
CALL_DISTINCT_CONTACTS_SQL = _select_calls(
    ["id", "call_howmanyperson", "call_howmanybusiness"])
CALL_DURATION_STATS_SQL = _select_calls(
    ["id", "call_avgtime", "call_maxtime", "call_mintime", "call_timevar"])
CALL_DAYPART_COUNTS_SQL = _select_calls(
    ["call_daytime", "call_afternoon", "call_night", "call_beforedawn", "id"])
CALL_DURATION_BAND_COUNTS_SQL = _select_calls(
    ["call_shorttime", "call_longtime", "call_llongtime", "id"])
CALL_CARRIER_COUNTS_SQL = _select_calls(
    ["call_liantong", "call_yidong", "call_dianxin", "call_kefu", "id"])
CALL_ACTIVE_DAYS_SQL = _select_calls(
    ["call_daywithcall", "call_daywithcallin", "call_daywithcallout", "id"])
CALL_GAP_STATS_SQL = _select_calls(
    ["id", "call_meanfreq", "call_minfreq", "call_maxfreq", "call_varfreq",
     "call_freqoneday"])
LOAD_CALL_LOG_SQL = VALID_CALLS_SQL


def call_feature_coverage(spark, data_dir):
    """Subscribers holding a value, per column of the call feature table:
    shows which call features are null for silent subscribers or unused
    call types."""
    from riskloom.operators.usage import feature_coverage
    return feature_coverage(call_feature_table(spark, data_dir), ops.CALL_FEATURE_COLUMNS)


CALL_FEATURE_COVERAGE_SQL = f"""
WITH w AS ({CALL_FEATURE_TABLE_SQL})
SELECT feature, CAST(cnt AS BIGINT) AS cnt FROM (
  UNPIVOT (SELECT {", ".join(f"count({n}) AS {n}" for n in ops.CALL_FEATURE_COLUMNS)} FROM w)
  ON {", ".join(ops.CALL_FEATURE_COLUMNS)} INTO NAME feature VALUE cnt)
"""
