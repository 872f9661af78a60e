"""Message-log jobs over a folder holding ``sms`` and ``subscribers``.

The SQL constants state the same results over tables ``sms`` and
``subscribers`` (DuckDB dialect)."""

from __future__ import annotations

from riskloom.operators import messages as ops
from riskloom.plans.calls import PACKED_TIME_REGEX, _secs
from riskloom.sources.logs import (LogTables, load_roster,
                                   load_sms_log as _load_sms,
                                   sms_log_rejects as _rejects)


def _inputs(spark, data_dir):
    t = LogTables(spark, data_dir)
    return _load_sms(t.sms()), load_roster(t.subscribers())


def load_sms_log(spark, data_dir):
    """Valid message rows with day, hour and elapsed seconds."""
    return _load_sms(LogTables(spark, data_dir).sms())


def sms_log_rejects(spark, data_dir):
    """Message rows failing validation, with the first failed check."""
    return _rejects(LogTables(spark, data_dir).sms())


def sms_feature_table(spark, data_dir):
    """The 13-column message profile for every roster subscriber and every sender."""
    return ops.sms_feature_table(*_inputs(spark, data_dir))


def sms_volume_features(spark, data_dir):
    """Messages, incoming, outgoing and the incoming share per subscriber."""
    return ops.sms_volume_features(*_inputs(spark, data_dir))


def sms_distinct_contacts(spark, data_dir):
    """Distinct message counterparties with eleven-digit numbers and with others."""
    return ops.sms_distinct_contacts(*_inputs(spark, data_dir))


def sms_daypart_counts(spark, data_dir):
    """Messages in each of four overlapping parts of the day."""
    return ops.sms_daypart_counts(*_inputs(spark, data_dir))


def sms_carrier_counts(spark, data_dir):
    """Messages exchanged with each mobile carrier by number prefix."""
    return ops.sms_carrier_counts(*_inputs(spark, data_dir))


VALID_SMS_SQL = f"""
SELECT id, opp_num, opp_head, opp_len, start_time, in_out,
       CAST(substr(start_time,1,2) AS INTEGER) AS day,
       CAST(substr(start_time,3,2) AS INTEGER) AS hour,
       {_secs('start_time')} AS start_s
FROM sms
WHERE id IS NOT NULL
  AND coalesce(regexp_full_match(start_time, '{PACKED_TIME_REGEX}'), false)
  AND coalesce(in_out IN (0, 1), false)
"""

LOAD_SMS_LOG_SQL = VALID_SMS_SQL

SMS_FEATURES_ALL_SQL = f"""
WITH v AS ({VALID_SMS_SQL}),
ids AS (SELECT id FROM subscribers WHERE id IS NOT NULL UNION SELECT id FROM v),
a AS (
  SELECT id, count(*) AS n,
    CAST(count_if(in_out = 1) AS BIGINT) AS n_in,
    CAST(count_if(in_out = 0) AS BIGINT) AS n_out,
    count(DISTINCT CASE WHEN coalesce(opp_len = 11, false) THEN opp_num END) AS hp,
    count(DISTINCT CASE WHEN NOT coalesce(opp_len = 11, false) THEN opp_num END) AS hb,
    CAST(count_if(hour BETWEEN 7 AND 12) AS BIGINT) AS daytime,
    CAST(count_if(hour BETWEEN 12 AND 18) AS BIGINT) AS afternoon,
    CAST(count_if(hour BETWEEN 18 AND 23) AS BIGINT) AS night,
    CAST(count_if(hour BETWEEN 0 AND 7) AS BIGINT) AS beforedawn,
    CAST(count_if(opp_head IN ('130','131','132','145','155','156','166','171','175','176','185','186')) AS BIGINT) AS liantong,
    CAST(count_if(opp_head IN ('133','149','153','173','177','180','181','189','199')) AS BIGINT) AS dianxin,
    CAST(count_if(opp_head IN ('134','135','136','137','138','139','147','150','151','152','157','158','159','178','182','183','184','187','188','198')) AS BIGINT) AS yidong
  FROM v GROUP BY id),
f AS (
  SELECT ids.id, a.n AS sms_cnt, coalesce(a.n_in, 0) AS sms_in,
    coalesce(a.n_out, 0) AS sms_out, a.n_in / a.n AS sms_inoutratio,
    coalesce(a.hp, 0) AS sms_howmanyperson, coalesce(a.hb, 0) AS sms_howmanybusiness,
    coalesce(a.daytime, 0) AS sms_daytime, coalesce(a.afternoon, 0) AS sms_afternoon,
    coalesce(a.night, 0) AS sms_night, coalesce(a.beforedawn, 0) AS sms_beforedawn,
    coalesce(a.liantong, 0) AS sms_liantong, coalesce(a.dianxin, 0) AS sms_dianxin,
    coalesce(a.yidong, 0) AS sms_yidong
  FROM ids LEFT JOIN a ON ids.id = a.id)
"""


def _select(cols):
    return SMS_FEATURES_ALL_SQL + "SELECT " + ", ".join(cols) + " FROM f"


SMS_FEATURE_TABLE_SQL = _select(["id"] + ops.SMS_FEATURE_COLUMNS)
SMS_VOLUME_FEATURES_SQL = _select(["id", "sms_cnt", "sms_in", "sms_out", "sms_inoutratio"])
SMS_DISTINCT_CONTACTS_SQL = _select(["sms_howmanyperson", "sms_howmanybusiness", "id"])
SMS_DAYPART_COUNTS_SQL = _select(["sms_daytime", "sms_afternoon", "sms_night", "sms_beforedawn", "id"])
SMS_CARRIER_COUNTS_SQL = _select(["sms_liantong", "sms_dianxin", "sms_yidong", "id"])

SMS_LOG_REJECTS_SQL = f"""
SELECT id, opp_num, opp_head, opp_len, start_time, in_out,
  CASE WHEN id IS NULL THEN 'id'
       WHEN NOT coalesce(regexp_full_match(start_time, '{PACKED_TIME_REGEX}'), false) THEN 'start_time'
       WHEN NOT coalesce(in_out IN (0, 1), false) THEN 'in_out' END AS reason
FROM sms
WHERE id IS NULL
   OR NOT coalesce(regexp_full_match(start_time, '{PACKED_TIME_REGEX}'), false)
   OR NOT coalesce(in_out IN (0, 1), false)
"""
