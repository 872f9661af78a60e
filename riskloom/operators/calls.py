"""Per-subscriber call features.

The whole call profile is three aggregates over the valid call rows, joined
on ``id`` and then onto the roster:

* ``call_profile``   - one hash aggregate holding every decomposable feature
  (counts, conditional counts and sums, min/max, variance moments, day sets).
  It is partial on the map side, so a subscriber holding a large share of all
  calls is reduced inside each task before the shuffle.
* ``call_contacts``  - distinct counterparties: de-duplicate
  ``(id, class, opp_num)`` first (shuffled on all three, which spreads a heavy
  subscriber across tasks), then count per id.
* ``call_gap_profile`` - gaps between consecutive calls.  Calls are first
  counted per ``(id, start minute)``; gaps inside one minute are zero, so the
  ordered window only runs over distinct minutes, at most 144,000 per
  subscriber whatever the size of the log.

Subscribers on the roster without calls ("silent") get per-feature defaults;
subscribers with calls but not on the roster keep their true values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.carriers import (carrier_sql, is_person_by_head_digit,
                                         person_by_head_digit_sql, person_sql,
                                         service_line_sql)
from riskloom.functions.stats import (day_set_aggs_sql, day_set_size_sql,
                                      double_literal)
from riskloom.sources.logs import with_call_seconds

EPS = 1e-4          # smoothing added to denominators of shares and means
GAP_EPS = 1e-5      # smoothing of the gap mean and variance
HORIZON_DAYS = 45   # length of the observation period
GAP_CAP_HOURS = 24.0 * HORIZON_DAYS

# Start hours of the four parts of the day; both ends inclusive, so hours 7,
# 12 and 18 fall in two parts.
DAYPARTS = {
    "daytime": (7, 12),
    "afternoon": (12, 18),
    "night": (18, 23),
    "beforedawn": (0, 7),
}

# Call types as coded in the log.
CALL_TYPES = {"local": 1, "in_province": 2, "by_province": 3, "gat": 4,
              "international": 5}

# Duration bands in whole seconds: short <= 1 min, long in (5, 20) min,
# very long >= 20 min; (1, 5] min has no band.
SHORT_MAX_S, LONG_MIN_S, VERY_LONG_MIN_S = 60, 300, 1200

CALL_FEATURE_COLUMNS = [
    "call_record", "call_cnt", "call_cnt_in", "call_local", "call_in_province",
    "call_by_province", "call_gat", "call_international", "call_time",
    "call_time_in", "call_time_inoutratio", "call_time_person",
    "call_time_business", "call_time_pbratio", "call_person", "call_person_in",
    "call_person_ratio", "call_business", "call_business_in",
    "call_business_ratio", "call_pbratio", "call_howmanyperson",
    "call_howmanybusiness", "call_avgtime", "call_daytime", "call_afternoon",
    "call_night", "call_beforedawn", "call_maxtime", "call_mintime",
    "call_timevar", "call_meanfreq", "call_minfreq", "call_maxfreq",
    "call_varfreq", "call_freqoneday", "call_shorttime", "call_longtime",
    "call_llongtime", "call_liantong", "call_yidong", "call_dianxin",
    "call_kefu", "call_daywithcall", "call_daywithcallin",
    "call_daywithcallout",
]


# --------------------------------------------------------------------------
# the three aggregates
# --------------------------------------------------------------------------
# Expressions are SQL text: the full profile is some two hundred
# expressions, and one string per expression keeps plan construction cheap.

def call_profile(calls: DataFrame) -> DataFrame:
    """Every decomposable call feature input, one row per id with calls."""
    c = with_call_seconds(calls)
    person = person_sql()
    aggs = [
        "count(1) AS n",
        "count_if(in_out = 1) AS n_in",
        "count_if(in_out = 0) AS n_out",
        *[f"sum(CASE WHEN call_type = {code} THEN CAST(1 AS BIGINT) END) AS type_{name}"
          for name, code in CALL_TYPES.items()],
        "sum(dur_s) AS dur",
        "sum(CASE WHEN in_out = 1 THEN dur_s END) AS dur_in",
        f"sum(CASE WHEN {person} THEN dur_s END) AS dur_person",
        f"sum(CASE WHEN NOT {person} THEN dur_s END) AS dur_business",
        f"count_if({person}) AS person",
        f"count_if({person} AND in_out = 1) AS person_in",
        f"count_if(NOT {person}) AS business",
        f"count_if(NOT {person} AND in_out = 1) AS business_in",
        "max(dur_s) AS dur_max",
        "min(dur_s) AS dur_min",
        "var_pop(d) AS d_var_pop",
        *[f"count_if(hour BETWEEN {lo} AND {hi}) AS part_{name}"
          for name, (lo, hi) in DAYPARTS.items()],
        f"count_if(dur_s <= {SHORT_MAX_S}) AS band_short",
        f"count_if(dur_s > {LONG_MIN_S} AND dur_s < {VERY_LONG_MIN_S}) AS band_long",
        f"count_if(dur_s >= {VERY_LONG_MIN_S}) AS band_very_long",
        *[f"count_if({carrier_sql(k)}) AS carrier_{k}" for k in ("liantong", "yidong", "dianxin")],
        f"count_if({service_line_sql()}) AS carrier_kefu",
        *day_set_aggs_sql(None, "days"),
        *day_set_aggs_sql("in_out = 1", "days_in"),
        *day_set_aggs_sql("in_out = 0", "days_out"),
    ]
    return c.groupBy("id").agg(*[F.expr(a) for a in aggs])


def call_contacts(calls: DataFrame, position: int = 2,
                  digit: str = "1") -> DataFrame:
    """Distinct personal and business counterparties per id.

    A counterparty is personal when the number has eleven digits and the
    ``position``-th character of its head is ``digit``; every other row is
    business, so one number can count in both."""
    pairs = (calls.where("opp_num IS NOT NULL")
             .selectExpr("id", f"{person_by_head_digit_sql(position, digit)} AS is_person",
                         "opp_num")
             .distinct())
    return pairs.groupBy("id").agg(
        F.expr("count_if(is_person) AS howmanyperson"),
        F.expr("count_if(NOT is_person) AS howmanybusiness"))


def call_gap_profile(calls: DataFrame) -> DataFrame:
    """Moments of the hours between consecutive calls, per id with calls.

    Gaps are taken between start times cut to the minute.  Within one minute
    every gap is 0; between distinct minutes the gap is the step to the
    previous distinct minute.  Columns: ``g_n`` calls, ``g_m`` distinct
    minutes, first/last minute and min/max/mean/var_pop of the steps.
    """
    per_minute = (with_call_seconds(calls).groupBy("id", "start_minute")
                  .agg(F.count(F.lit(1)).alias("c")))
    w = Window.partitionBy("id").orderBy("start_minute")
    steps = per_minute.withColumn(
        "step_h", (F.col("start_minute") - F.lag("start_minute").over(w)) / 60.0)
    return steps.groupBy("id").agg(
        F.sum("c").alias("g_n"),
        F.count(F.lit(1)).alias("g_m"),
        F.min("start_minute").alias("g_first"),
        F.max("start_minute").alias("g_last"),
        F.min("step_h").alias("g_step_min"),
        F.max("step_h").alias("g_step_max"),
        F.avg("step_h").alias("g_step_mean"),
        F.var_pop("step_h").alias("g_step_var"),
    )


# --------------------------------------------------------------------------
# feature expressions over the aggregates
# --------------------------------------------------------------------------

def _profile_features(eps: float) -> dict[str, tuple[str, str]]:
    """name -> (value for an id with calls, value for a silent id)."""
    e = double_literal(eps)
    time = "(dur / 60.0D)"
    time_in = "coalesce(dur_in / 60.0D, 0.0D)"
    time_person = "coalesce(dur_person / 60.0D, 0.0D)"
    avg = f"({time} / (n + {e}))"
    mean = f"({time} / n)"
    null_d, null_l, zero_l, zero_d = ("CAST(NULL AS DOUBLE)", "CAST(NULL AS BIGINT)",
                                      "CAST(0 AS BIGINT)", "0.0D")
    f = {
        "call_record": ("1", "0"),
        "call_cnt": ("n", null_l),
        "call_cnt_in": ("n_in", zero_l),
        "call_inoutratio": (f"n_in / (n + {e})", null_d),
        **{f"call_{name}": (f"type_{name}", null_l) for name in CALL_TYPES},
        "call_time": (time, null_d),
        "call_time_in": (time_in, zero_d),
        "call_time_inoutratio": (f"{time_in} / ({time} + {e})", null_d),
        "call_time_person": (time_person, zero_d),
        "call_time_business": ("coalesce(dur_business / 60.0D, 0.0D)", zero_d),
        "call_time_pbratio": (f"{time_person} / ({time} + {e})", null_d),
        "call_person": ("person", zero_l),
        "call_person_in": ("person_in", zero_l),
        "call_person_ratio": (f"person_in / (person + {e})", zero_d),
        "call_business": ("business", zero_l),
        "call_business_in": ("business_in", zero_l),
        "call_business_ratio": (f"business_in / (business + {e})", zero_d),
        "call_pbratio": (f"person / (n + {e})", null_d),
        "call_avgtime": (avg, null_d),
        **{f"call_{name}": (f"part_{name}", zero_l) for name in DAYPARTS},
        "call_maxtime": ("dur_max / 60.0D", null_d),
        "call_mintime": ("dur_min / 60.0D", null_d),
        # sum((d - a)^2) = n * var_pop + n * (mean - a)^2, over n + eps
        "call_timevar": (f"(n * d_var_pop + n * ({mean} - {avg}) * ({mean} - {avg})) / (n + {e})",
                         null_d),
        "call_shorttime": ("band_short", zero_l),
        "call_longtime": ("band_long", zero_l),
        "call_llongtime": ("band_very_long", zero_l),
        "call_liantong": ("carrier_liantong", zero_l),
        "call_yidong": ("carrier_yidong", zero_l),
        "call_dianxin": ("carrier_dianxin", zero_l),
        "call_kefu": ("carrier_kefu", zero_l),
        "call_daywithcall": (f"nullif({day_set_size_sql('days')}, 0)", null_l),
        "call_daywithcallin": (f"nullif({day_set_size_sql('days_in')}, 0)", null_l),
        "call_daywithcallout": (f"nullif({day_set_size_sql('days_out')}, 0)", null_l),
    }
    return f


def _contact_features() -> dict[str, tuple[str, str]]:
    zero_l = "CAST(0 AS BIGINT)"
    return {
        "call_howmanyperson": (f"coalesce(howmanyperson, {zero_l})", zero_l),
        "call_howmanybusiness": (f"coalesce(howmanybusiness, {zero_l})", zero_l),
    }


def _gap_features(eps: float, gap_eps: float, cap: float) -> dict[str, tuple[str, str]]:
    e, ge, c = double_literal(eps), double_literal(gap_eps), double_literal(cap)
    k = "(g_n - 1)"
    zeros = "(g_n - g_m)"
    steps = "(g_m - 1)"
    sum_g = "((g_last - g_first) / 60.0D)"
    mean = f"(CASE WHEN g_n >= 2 THEN least({sum_g} / ({k} + {ge}), {c}) ELSE {c} END)"
    min_g = f"(CASE WHEN {zeros} > 0 THEN 0.0D ELSE g_step_min END)"
    max_g = "coalesce(g_step_max, 0.0D)"
    # central moment of all k gaps: the non-zero steps merged with the zeros
    m2 = (f"(coalesce(g_step_var * {steps}, 0.0D) + CASE WHEN {steps} > 0 AND {zeros} > 0 "
          f"THEN {steps} * {zeros} / {k} * g_step_mean * g_step_mean ELSE 0.0D END)")
    g_bar = f"({sum_g} / {k})"
    var = (f"CASE WHEN g_n >= 2 THEN ({m2} + {k} * ({g_bar} - {mean}) * ({g_bar} - {mean}))"
           f" / ({k} + {ge}) ELSE 0.0D END")
    return {
        "call_meanfreq": (mean, c),
        "call_minfreq": (f"CASE WHEN g_n >= 2 THEN least({min_g}, {c}) ELSE {c} END", c),
        "call_maxfreq": (f"CASE WHEN g_n >= 2 THEN least({max_g}, {c}) ELSE {c} END", c),
        "call_varfreq": (var, "0.0D"),
        "call_freqoneday": (f"24.0D / ({mean} + {e})", f"24.0D / ({c} + {e})"),
    }


# --------------------------------------------------------------------------
# assembling tables
# --------------------------------------------------------------------------

def _roster_ids(roster: DataFrame | None) -> DataFrame | None:
    return None if roster is None else roster.select("id")


def call_features(calls: DataFrame, roster: DataFrame | None,
                  columns: list[str], eps: float = EPS, gap_eps: float = GAP_EPS,
                  horizon_days: int = HORIZON_DAYS,
                  contact_position: int = 2) -> DataFrame:
    """The requested ``call_*`` columns, one row per roster id or id with
    valid calls.  Only the aggregates the columns need are planned."""
    profile = _profile_features(eps)
    contacts = _contact_features()
    gaps = _gap_features(eps, gap_eps, 24.0 * horizon_days)
    unknown = set(columns) - set(profile) - set(contacts) - set(gaps)
    if unknown:
        raise ValueError(f"unknown call features: {sorted(unknown)}")

    table = call_profile(calls)
    if any(c in gaps for c in columns):
        table = table.join(call_gap_profile(calls), "id", "left")
    if any(c in contacts for c in columns):
        table = table.join(call_contacts(calls, contact_position), "id", "left")
    table = table.withColumn("_has_calls", F.lit(True))
    ids = _roster_ids(roster)
    if ids is not None:
        table = ids.join(table, "id", "full")
    defs = {**profile, **contacts, **gaps}
    out = [f"CASE WHEN coalesce(_has_calls, false) THEN {defs[c][0]} ELSE {defs[c][1]} END AS {c}"
           for c in columns]
    return table.selectExpr("id", *out)


def call_feature_table(calls: DataFrame, roster: DataFrame | None,
                       **kw) -> DataFrame:
    """The full 46-column call profile."""
    return call_features(calls, roster, CALL_FEATURE_COLUMNS, **kw)


def call_volume_features(calls, roster, **kw):
    cols = ["call_record", "call_cnt", "call_cnt_in", "call_inoutratio",
            "call_time", "call_time_in", "call_time_inoutratio"]
    return call_features(calls, roster, cols, **kw)


def call_type_counts(calls, roster, **kw):
    cols = [f"call_{name}" for name in CALL_TYPES]
    return call_features(calls, roster, cols, **kw).select(*cols, "id")


def call_party_features(calls, roster, **kw):
    cols = ["call_time_person", "call_time_business", "call_time_pbratio",
            "call_person", "call_person_in", "call_person_ratio",
            "call_business", "call_business_in", "call_business_ratio",
            "call_pbratio"]
    return call_features(calls, roster, cols, **kw)


def call_distinct_contacts(calls, roster, **kw):
    return call_features(calls, roster,
                         ["call_howmanyperson", "call_howmanybusiness"], **kw)


def call_duration_stats(calls, roster, **kw):
    return call_features(calls, roster, ["call_avgtime", "call_maxtime",
                                         "call_mintime", "call_timevar"], **kw)


def call_daypart_counts(calls, roster, **kw):
    cols = [f"call_{name}" for name in DAYPARTS]
    return call_features(calls, roster, cols, **kw).select(*cols, "id")


def call_duration_band_counts(calls, roster, **kw):
    cols = ["call_shorttime", "call_longtime", "call_llongtime"]
    return call_features(calls, roster, cols, **kw).select(*cols, "id")


def call_carrier_counts(calls, roster, **kw):
    cols = ["call_liantong", "call_yidong", "call_dianxin", "call_kefu"]
    return call_features(calls, roster, cols, **kw).select(*cols, "id")


def call_active_days(calls, roster, **kw):
    cols = ["call_daywithcall", "call_daywithcallin", "call_daywithcallout"]
    return call_features(calls, roster, cols, **kw).select(*cols, "id")


def call_gap_stats(calls, roster, **kw):
    return call_features(calls, roster, ["call_meanfreq", "call_minfreq",
                                         "call_maxfreq", "call_varfreq",
                                         "call_freqoneday"], **kw)


def activity_flags(calls: DataFrame, roster: DataFrame) -> DataFrame:
    """1 for ids with calls, 0 for roster ids without any."""
    return call_features(calls, roster, ["call_record"])


def approx_distinct_contacts(calls: DataFrame, roster: DataFrame | None,
                             log2_size: int = 14, position: int = 2,
                             digit: str = "1") -> DataFrame:
    """Distinct counterparties estimated with HyperLogLog sketches.

    One aggregate with mergeable sketches per id and no de-duplication
    shuffle of the ``(id, opp_num)`` pairs, for logs too large for the exact
    version.  Small sets are kept as lists of hashes, so ordinary subscribers
    cost little and their counts are right; large ones are within about 1%.
    An empty set counts 0."""
    person = is_person_by_head_digit("opp_len", "opp_head", position, digit)
    num = F.col("opp_num")
    est = calls.groupBy("id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(person, num), log2_size)).alias("p"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.when(~person, num), log2_size)).alias("b"))
    est = est.withColumn("_has_calls", F.lit(True))
    ids = _roster_ids(roster)
    table = est if ids is None else ids.join(est, "id", "full")
    zero = F.lit(0).cast("bigint")
    return table.select(
        "id",
        F.coalesce(F.col("p").cast("bigint"), zero).alias("call_howmanyperson"),
        F.coalesce(F.col("b").cast("bigint"), zero).alias("call_howmanybusiness"))
