"""Day-range, traffic and per-call jobs over a folder of log tables.

The SQL constants state the same results over tables ``voice``, ``sms``,
``wa`` and ``subscribers`` (DuckDB dialect).
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import functions as F

from riskloom.functions.carriers import is_person, is_service_line
from riskloom.operators import call_events, ranges, traffic
from riskloom.plans.calls import VALID_CALLS_SQL
from riskloom.plans.messages import VALID_SMS_SQL
from riskloom.plans.usage import USAGE_ROWS_SQL
from riskloom.sources.logs import (LogTables, load_call_log, load_roster,
                                   load_sms_log, load_usage_log)


def _calls(spark, data_dir):
    return load_call_log(LogTables(spark, data_dir).voice())


def _roster(spark, data_dir):
    return load_roster(LogTables(spark, data_dir).subscribers())


def call_range_features(spark, data_dir, start: int = 1, end: int = 7):
    """Call profile over an inclusive day range, days 1 to 7 by default."""
    return ranges.call_range_features(_calls(spark, data_dir),
                                      _roster(spark, data_dir), start, end)


def call_open_range_features(spark, data_dir, start: int = 1, end: int = 7):
    """Call profile over the days strictly between two bounds, unprefixed."""
    return ranges.call_open_range_features(_calls(spark, data_dir),
                                           _roster(spark, data_dir), start, end)


def multi_range_call_features(spark, data_dir):
    """Inclusive range profiles for every week of the period, one row per subscriber and week."""
    return ranges.multi_range_call_features(_calls(spark, data_dir),
                                            _roster(spark, data_dir))


def custom_range_features(spark, data_dir, start: int = 1, end: int = 7):
    """Days 1-7 profile plus three caller-defined features: calls with
    persons, night calls and service-line calls in the range."""
    extra = {
        "person": F.count_if(is_person("opp_len")),
        "night": F.count_if(F.col("hour").between(18, 23)),
        "kefu": F.count_if(is_service_line("opp_head")),
    }
    return ranges.custom_range_features(_calls(spark, data_dir),
                                        _roster(spark, data_dir), extra, start, end)


def _daily(spark, data_dir):
    t = LogTables(spark, data_dir)
    return traffic.daily_traffic(load_call_log(t.voice()), load_sms_log(t.sms()),
                                 load_usage_log(t.wa()))


def daily_traffic(spark, data_dir):
    """Rows per day in each of the three logs."""
    return _daily(spark, data_dir)


def weekly_traffic(spark, data_dir):
    """Daily row counts of each log placed in weeks counted from day 1."""
    return traffic.weekly_traffic(_daily(spark, data_dir))


def weekday_traffic(spark, data_dir):
    """For each weekday position, the daily counts across the weeks."""
    return traffic.weekday_traffic(traffic.weekly_traffic(_daily(spark, data_dir)))


def call_gaps(spark, data_dir):
    """Hours between each call and the subscriber's previous call."""
    return call_events.call_gaps(_calls(spark, data_dir))


def call_duration_deviations(spark, data_dir):
    """Each call's minutes against its subscriber's smoothed mean."""
    return call_events.call_duration_deviations(_calls(spark, data_dir))


def call_daily_series(spark, data_dir):
    """Calls per day 1 to 45 for subscribers with at least two calls."""
    return call_events.call_daily_series(_calls(spark, data_dir))


def distinct_contact_pairs(spark, data_dir):
    """Distinct subscriber-counterparty pairs and their number of calls."""
    return call_events.distinct_contact_pairs(_calls(spark, data_dir))


def call_summary_statement() -> str:
    """The Spark SQL text of the per-subscriber call summary."""
    return resources.files("riskloom.plans").joinpath("call_summary.sql").read_text()


def call_summary_sql(spark, data_dir):
    """Registers the valid call rows as the view ``valid_calls`` and runs
    the call summary as SQL."""
    _calls(spark, data_dir).createOrReplaceTempView("valid_calls")
    return spark.sql(call_summary_statement())


# --------------------------------------------------------------------------
# the same results as SQL (DuckDB dialect)
# --------------------------------------------------------------------------

_IDS = "ids AS (SELECT id FROM subscribers WHERE id IS NOT NULL UNION SELECT id FROM v)"


def _range_sql(a: int, b: int, inclusive: bool) -> str:
    cond = f"day BETWEEN {a} AND {b}" if inclusive else f"day > {a} AND day < {b}"
    p = f"call_day{a}today{b}_" if inclusive else ""
    cols = [
        f"r.cnt AS {p}cnt",
        f"coalesce(r.n_in, 0) AS {p}in",
        f"r.n_in / r.cnt AS {p}inoutratio",
    ]
    if inclusive:
        cols += [f"r.mx AS {p}maxtime", f"r.mn AS {p}mintime"]
    cols += [
        f"CASE WHEN r.id IS NULL THEN 0 ELSE 1 END AS {p}record",
        f"r.time AS {p}time",
        f"r.time / r.cnt AS {p}time_avg",
        f"coalesce(r.time_in, 0.0) AS {p}time_in",
        f"CASE WHEN r.time = 0 THEN NULL ELSE coalesce(r.time_in, 0.0) / r.time END AS {p}time_inoutratio",
        f"r.var AS {p}time_var",
    ]
    return f"""
WITH v AS ({VALID_CALLS_SQL}),
rows AS (SELECT * FROM v WHERE {cond}),
ids AS (SELECT id FROM subscribers WHERE id IS NOT NULL UNION SELECT id FROM rows),
r AS (SELECT id, count(*) AS cnt, CAST(count_if(in_out = 1) AS BIGINT) AS n_in,
             max(d) AS mx, min(d) AS mn, sum(d) AS time,
             coalesce(sum(CASE WHEN in_out = 1 THEN d END), 0.0) AS time_in,
             var_pop(d) AS var
      FROM rows GROUP BY id)
SELECT ids.id, {", ".join(cols)} FROM ids LEFT JOIN r ON ids.id = r.id
"""


CALL_RANGE_FEATURES_SQL = _range_sql(1, 7, True)
CALL_OPEN_RANGE_FEATURES_SQL = _range_sql(1, 7, False)

MULTI_RANGE_CALL_FEATURES_SQL = f"""
WITH v AS ({VALID_CALLS_SQL}),
{_IDS},
rg AS (SELECT * FROM (VALUES (1, 7), (8, 14), (15, 21), (22, 28), (29, 35), (36, 42), (43, 45)) t(s, e)),
r AS (SELECT v.id, rg.s, count(*) AS cnt, CAST(count_if(in_out = 1) AS BIGINT) AS n_in,
             max(d) AS mx, min(d) AS mn, sum(d) AS time,
             coalesce(sum(CASE WHEN in_out = 1 THEN d END), 0.0) AS time_in, var_pop(d) AS var
      FROM v JOIN rg ON v.day BETWEEN rg.s AND rg.e GROUP BY v.id, rg.s)
SELECT ids.id, CAST(rg.s AS INTEGER) AS range_start, CAST(rg.e AS INTEGER) AS range_end,
  r.cnt AS cnt, coalesce(r.n_in, 0) AS "in", r.n_in / r.cnt AS inoutratio,
  r.mx AS maxtime, r.mn AS mintime, CASE WHEN r.id IS NULL THEN 0 ELSE 1 END AS record,
  r.time AS time, r.time / r.cnt AS time_avg, coalesce(r.time_in, 0.0) AS time_in,
  CASE WHEN r.time = 0 THEN NULL ELSE coalesce(r.time_in, 0.0) / r.time END AS time_inoutratio,
  r.var AS time_var
FROM ids CROSS JOIN rg LEFT JOIN r ON ids.id = r.id AND rg.s = r.s
"""

_CHANNEL_DAYS_SQL = f"""
cd AS (
  SELECT 'voice' AS channel, day FROM ({VALID_CALLS_SQL})
  UNION ALL SELECT 'sms', day FROM ({VALID_SMS_SQL})
  UNION ALL SELECT 'wa', date FROM ({USAGE_ROWS_SQL}) WHERE date IS NOT NULL),
daily AS (SELECT channel, CAST(day AS INTEGER) AS day, count(*) AS cnt FROM cd GROUP BY channel, day)
"""

DAILY_TRAFFIC_SQL = "WITH " + _CHANNEL_DAYS_SQL + "SELECT channel, day, cnt FROM daily"

_WEEKLY_SQL = _CHANNEL_DAYS_SQL + """,
grid AS (SELECT c.channel, CAST(d.day AS INTEGER) AS day
         FROM (VALUES ('voice'), ('sms'), ('wa')) c(channel) CROSS JOIN range(1, 46) d(day)),
weekly AS (
  SELECT grid.channel, grid.day, CAST((grid.day - 1) // 7 + 1 AS INTEGER) AS week,
         CAST((grid.day - 1) % 7 + 1 AS INTEGER) AS day_of_week, coalesce(daily.cnt, 0) AS cnt
  FROM grid LEFT JOIN daily ON grid.channel = daily.channel AND grid.day = daily.day)
"""

WEEKLY_TRAFFIC_SQL = "WITH " + _WEEKLY_SQL + "SELECT channel, day, week, day_of_week, cnt FROM weekly"

WEEKDAY_TRAFFIC_SQL = "WITH " + _WEEKLY_SQL + """
SELECT channel, day_of_week,
  max(CASE WHEN week = 1 THEN cnt END) AS w1, max(CASE WHEN week = 2 THEN cnt END) AS w2,
  max(CASE WHEN week = 3 THEN cnt END) AS w3, max(CASE WHEN week = 4 THEN cnt END) AS w4,
  max(CASE WHEN week = 5 THEN cnt END) AS w5, max(CASE WHEN week = 6 THEN cnt END) AS w6,
  max(CASE WHEN week = 7 THEN cnt END) AS w7
FROM weekly GROUP BY channel, day_of_week
"""

CALL_GAPS_SQL = f"""
WITH v AS ({VALID_CALLS_SQL})
SELECT id, start_time,
  (floor(start_s / 60) - floor(lag(start_s) OVER (PARTITION BY id ORDER BY start_s) / 60)) / 60.0 AS gap_hours
FROM v
"""

CALL_DURATION_DEVIATIONS_SQL = f"""
WITH v AS ({VALID_CALLS_SQL}),
s AS (SELECT id, count(*) AS n, sum(d) / (count(*) + 1e-4) AS mean FROM v GROUP BY id)
SELECT v.id, v.start_time, v.d, s.n, s.mean, (v.d - s.mean) * (v.d - s.mean) AS sq_dev
FROM v JOIN s ON v.id = s.id
"""

CALL_DAILY_SERIES_SQL = f"""
WITH v AS ({VALID_CALLS_SQL}),
ids AS (SELECT id FROM v GROUP BY id HAVING count(*) >= 2),
c AS (SELECT id, day, count(*) AS calls FROM v GROUP BY id, day)
SELECT ids.id, CAST(g.day AS INTEGER) AS day, coalesce(c.calls, 0) AS calls
FROM ids CROSS JOIN range(1, 46) g(day) LEFT JOIN c ON ids.id = c.id AND c.day = g.day
"""

DISTINCT_CONTACT_PAIRS_SQL = f"""
WITH v AS ({VALID_CALLS_SQL})
SELECT id, opp_num, count(*) AS calls FROM v WHERE opp_num IS NOT NULL GROUP BY id, opp_num
"""

CALL_SUMMARY_SQL = f"""
WITH v AS ({VALID_CALLS_SQL})
SELECT id, count(*) AS cnt,
  CAST(count_if(in_out = 1) AS BIGINT) AS call_in, CAST(count_if(in_out = 0) AS BIGINT) AS call_out,
  CAST(count_if(call_type = 1) AS BIGINT) AS local, CAST(count_if(call_type = 2) AS BIGINT) AS in_province,
  CAST(count_if(call_type = 3) AS BIGINT) AS by_province, CAST(count_if(call_type = 4) AS BIGINT) AS gat,
  CAST(count_if(call_type = 5) AS BIGINT) AS international,
  CAST(sum(end_s - start_s) AS BIGINT) AS total_seconds
FROM v GROUP BY id
"""
