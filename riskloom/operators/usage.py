"""Per-subscriber web and app usage features.

Plan: one scan of the usage rows, a hash aggregate by ``(id, date)`` that
keeps a daily sum per segment and metric, then a hash aggregate by ``id``
that turns the daily sums into totals, means, 45-day variances and
seven-day period totals.  Both aggregates are partial on the map side, and
the second one only sees one row per subscriber and day, so a subscriber with
a huge share of the rows is reduced before any shuffle.  No join is needed.

Days without usage count as zero: the variance is over all 45 days of the
period, not over the observed ones.  It is put together from the mergeable
moments of the observed days, so no squares of daily flows are summed.

The wide expressions are written as SQL text: a table of 71 features is a
few hundred expressions, and handing each to Spark as one string keeps the
client-side plan construction cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 45
EPS = 1e-4
# Carrier keyword: names containing it are the carrier's own sites and apps.
CARRIER_KEYWORD = "联通"
PERIOD_LENGTH = 7
PERIODS = 6

# metric column -> stem used in the per-segment feature names
STEMS = {"visit_cnt": "times", "visit_dura": "time", "up_flow": "bu",
         "down_flow": "bd"}
# metric column -> stem used in the period feature names
PERIOD_STEMS = {"visit_cnt": "times", "visit_dura": "time", "up_flow": "up",
                "down_flow": "down"}

SEGMENTS = ("web", "app", "all", "lt_web", "lt_app", "lt_all")


def _double(x: float) -> str:
    """A double literal (a bare ``0.0001`` would be a decimal in Spark SQL)."""
    return f"{float(x)!r}D"


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _segment_predicates(keyword: str) -> dict[str, str]:
    web = "coalesce(wa_type = 0, false)"
    app = "coalesce(wa_type = 1, false)"
    kw = f"coalesce(contains(wa_name, {_quote(keyword)}), false)"
    return {"web": web, "app": app, "all": "true",
            "lt_web": f"{web} AND {kw}", "lt_app": f"{app} AND {kw}", "lt_all": kw}


def daily_usage(usage: DataFrame, keyword: str = CARRIER_KEYWORD) -> DataFrame:
    """Sums per ``(id, date)``: ``{segment}__{metric}`` for each segment and
    metric (null when the day has no value), and the up/down sums over rows
    where both flows are present, for web, app and all rows."""
    seg = _segment_predicates(keyword)
    both = "up_flow IS NOT NULL AND down_flow IS NOT NULL"
    aggs = [f"sum(CASE WHEN {seg[s]} THEN {m} END) AS {s}__{m}"
            for s in SEGMENTS for m in STEMS]
    for s in ("web", "app", "all"):
        aggs.append(f"sum(CASE WHEN {seg[s]} AND {both} THEN up_flow END) AS {s}__up_both")
        aggs.append(f"sum(CASE WHEN {seg[s]} AND {both} THEN down_flow END) AS {s}__down_both")
    return usage.groupBy("id", "date").agg(*[F.expr(a) for a in aggs])


def usage_profile(usage: DataFrame, keyword: str = CARRIER_KEYWORD,
                  horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per id: for each segment and metric the total ``S``, the number of
    day groups ``k`` with a value and the variance ``V`` of the day sums;
    flow sums for the ratios; and period totals."""
    first = horizon - PERIOD_LENGTH * PERIODS + 1
    daily = daily_usage(usage, keyword).withColumn("period", F.expr(
        f"CASE WHEN date BETWEEN {first} AND {horizon} "
        f"THEN CAST(floor(({horizon} - date) / {PERIOD_LENGTH}) + 1 AS INT) END"))
    aggs = []
    for s in SEGMENTS:
        for m in STEMS:
            v = f"{s}__{m}"
            aggs += [f"sum({v}) AS {v}__S", f"count({v}) AS {v}__k",
                     f"var_pop({v}) AS {v}__V"]
    for s in ("web", "app", "all"):
        aggs += [f"sum({s}__up_both) AS {s}__up_both",
                 f"sum({s}__down_both) AS {s}__down_both"]
    for m in PERIOD_STEMS:
        aggs.append(f"count(CASE WHEN period IS NOT NULL THEN all__{m} END) AS p__{m}__k")
        aggs += [f"sum(CASE WHEN period = {p} THEN all__{m} END) AS p__{m}__{p}"
                 for p in range(1, PERIODS + 1)]
    aggs.append("count_if(period IS NOT NULL) AS p__rows")
    return daily.groupBy("id").agg(*[F.expr(a) for a in aggs])


def _daily_variance(s: str, m: str, horizon: int) -> str:
    """Population variance of the ``horizon`` daily totals, missing days 0.

    With ``k`` day groups holding a value, their variance ``V`` and total
    ``S``, the squared deviations from ``S/H`` add up to ``k*V`` (around the
    mean of the observed days) plus ``S^2 * (H-k) / (k*H)`` for the shift of
    that mean and the ``H-k`` missing days; with more than ``H`` groups (dates
    outside the period) the shift alone gives ``S^2 * (k-H)^2 / (k*H^2)``.
    All terms are positive, so nothing cancels."""
    v, h = f"{s}__{m}", _double(horizon)
    k, total = f"{v}__k", f"CAST({v}__S AS DOUBLE)"
    shift = (f"CASE WHEN {k} <= {h} THEN ({h} - {k}) / ({k} * {h}) "
             f"ELSE ({k} - {h}) * ({k} - {h}) / ({k} * {h} * {h}) END")
    return (f"CASE WHEN {k} > 0 THEN "
            f"({k} * {v}__V + {total} * {total} * {shift}) / {h} END")


def _total(s: str, m: str) -> str:
    return f"CASE WHEN {s}__{m}__k > 0 THEN CAST({s}__{m}__S AS BIGINT) END"


def _mean(s: str, m: str, horizon: int) -> str:
    return f"CASE WHEN {s}__{m}__k > 0 THEN CAST({s}__{m}__S AS DOUBLE) / {_double(horizon)} END"


def _prefix(s: str) -> str:
    return "wa_" if s == "all" else f"wa_{s}_"


def _period_values(m: str) -> list[str]:
    return [f"CASE WHEN p__{m}__k > 0 THEN CAST(coalesce(p__{m}__{p}, 0) AS BIGINT) END"
            for p in range(1, PERIODS + 1)]


def _period_variance(m: str) -> str:
    """Population variance of the six period totals, around their mean."""
    vals = _period_values(m)
    mean = f"CAST({' + '.join(vals)} AS DOUBLE) / {_double(PERIODS)}"
    squares = " + ".join(f"pow({v} - {mean}, 2)" for v in vals)
    return f"({squares}) / {_double(PERIODS)}"


def usage_feature_columns(horizon: int = HORIZON_DAYS,
                          eps: float = EPS) -> dict[str, str]:
    """Every usage feature, name -> SQL expression over
    :func:`usage_profile`, in the feature-table order."""
    f: dict[str, str] = {}

    def ratio(s):
        return f"{s}__up_both / ({s}__down_both + {_double(eps)})"

    for s in ("web", "app"):
        for m, stem in STEMS.items():
            p = _prefix(s)
            f[f"{p}{stem}"] = _total(s, m)
            f[f"{p}{stem}a"] = _mean(s, m, horizon)
            f[f"{p}{stem}v"] = _daily_variance(s, m, horizon)
        f[f"{_prefix(s)}ratio"] = ratio(s)
    for m, stem in STEMS.items():
        web, app = _total("web", m), _total("app", m)
        f[f"wa_{stem}_ratio"] = (
            f"CASE WHEN ({web}) IS NOT NULL OR ({app}) IS NOT NULL THEN "
            f"CAST(coalesce({web}, 0) AS DOUBLE) / (CAST(coalesce({app}, 0) AS DOUBLE) + {_double(eps)}) END")
        f[f"wa_{stem}"] = _total("all", m)
        f[f"wa_{stem}a"] = _mean("all", m, horizon)
        f[f"wa_{stem}v"] = _daily_variance("all", m, horizon)
    f["wa_ratio"] = ratio("all")
    for s in ("lt_web", "lt_app", "lt_all"):
        p = "wa_lt_" if s == "lt_all" else f"wa_{s}_"
        for m, stem in STEMS.items():
            f[f"{p}{stem}a"] = _mean(s, m, horizon)
            f[f"{p}{stem}v"] = _daily_variance(s, m, horizon)
    for m, stem in PERIOD_STEMS.items():
        f[f"{stem}_v"] = _period_variance(m)
    return f


def _feature_names() -> list[str]:
    return list(usage_feature_columns().keys())


# The 71 usage features in feature-table order.
USAGE_FEATURE_NAMES = _feature_names()


# --------------------------------------------------------------------------
# public operators
# --------------------------------------------------------------------------

def usage_features(usage: DataFrame, columns: list[str],
                   keyword: str = CARRIER_KEYWORD,
                   horizon: int = HORIZON_DAYS) -> DataFrame:
    """The requested usage features, one row per id with usage rows."""
    defs = usage_feature_columns(horizon)
    unknown = set(columns) - set(defs)
    if unknown:
        raise ValueError(f"unknown usage features: {sorted(unknown)}")
    prof = usage_profile(usage, keyword, horizon)
    return prof.selectExpr("id", *[f"{defs[c]} AS {c}" for c in columns])


def usage_totals(usage: DataFrame, **kw) -> DataFrame:
    cols = []
    for s in ("web", "app", "all"):
        for stem in STEMS.values():
            cols += [f"{_prefix(s)}{stem}", f"{_prefix(s)}{stem}a"]
    return usage_features(usage, cols, **kw)


def usage_daily_variances(usage: DataFrame, **kw) -> DataFrame:
    cols = [f"{_prefix(s)}{stem}v" for s in ("web", "app", "all")
            for stem in STEMS.values()]
    return usage_features(usage, cols, **kw)


def usage_flow_ratios(usage: DataFrame, **kw) -> DataFrame:
    return usage_features(usage, ["wa_web_ratio", "wa_app_ratio", "wa_ratio"], **kw)


def usage_web_app_ratios(usage: DataFrame, **kw) -> DataFrame:
    return usage_features(usage, [f"wa_{stem}_ratio" for stem in STEMS.values()], **kw)


def keyword_usage_stats(usage: DataFrame, **kw) -> DataFrame:
    cols = []
    for p in ("wa_lt_web_", "wa_lt_app_", "wa_lt_"):
        for stem in STEMS.values():
            cols += [f"{p}{stem}a", f"{p}{stem}v"]
    return usage_features(usage, cols, **kw)


def usage_period_totals(usage: DataFrame, keyword: str = CARRIER_KEYWORD,
                        horizon: int = HORIZON_DAYS) -> DataFrame:
    """Totals in six seven-day periods counted back from the last day, and
    their mean; one row per id with usage rows dated in the periods."""
    prof = usage_profile(usage, keyword, horizon).where("p__rows > 0")
    out = []
    for m, stem in PERIOD_STEMS.items():
        vals = _period_values(m)
        out += [f"{v} AS {stem}_{p}" for p, v in enumerate(vals, start=1)]
        out.append(f"CAST({' + '.join(vals)} AS DOUBLE) / {_double(PERIODS)} AS {stem}_m")
    return prof.selectExpr("id", *out)


def usage_period_variances(usage: DataFrame, keyword: str = CARRIER_KEYWORD,
                           horizon: int = HORIZON_DAYS) -> DataFrame:
    prof = usage_profile(usage, keyword, horizon).where("p__rows > 0")
    return prof.selectExpr("id", *[f"{_period_variance(m)} AS {stem}_v"
                                   for m, stem in PERIOD_STEMS.items()])


def usage_feature_table(usage: DataFrame, **kw) -> DataFrame:
    """The 71 usage features, wide, nulls kept."""
    return usage_features(usage, USAGE_FEATURE_NAMES, **kw)


def to_long(wide: DataFrame, features: list[str], filled: bool = False,
            extra: list[str] | None = None) -> DataFrame:
    """One row per (id, feature) with the feature's position (1-based) and
    value as a double; ``value_filled`` replaces nulls by 0 when asked.

    Built with ``inline`` over an array of structs, a narrow generator that
    needs no shuffle."""
    structs = []
    for pos, name in enumerate(features, start=1):
        v = f"CAST(`{name}` AS DOUBLE)"
        parts = f"'feature', '{name}', 'position', {pos}, 'value', {v}"
        if filled:
            parts += f", 'value_filled', coalesce({v}, 0.0)"
        structs.append(f"named_struct({parts})")
    keep = ["id"] + (extra or [])
    return wide.selectExpr(*keep, f"inline(array({', '.join(structs)}))")


def usage_feature_rows(usage: DataFrame, **kw) -> DataFrame:
    """The usage feature table in long form, nulls kept and zero-filled."""
    return to_long(usage_feature_table(usage, **kw), USAGE_FEATURE_NAMES,
                   filled=True)


def feature_coverage(table: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Number of rows holding a value, per feature column: one aggregate
    over the table, unpivoted to one row per feature."""
    features = features or [c for c in table.columns if c != "id"]
    counts = table.agg(*[F.expr(f"count(`{c}`) AS `{c}`") for c in features])
    return counts.unpivot([], features, "feature", "cnt")


def popular_apps(wa: DataFrame, threshold: int = 200) -> DataFrame:
    """App names with more than ``threshold`` usage rows (rows, not visits)."""
    apps = wa.where((F.col("wa_type") == 1) & F.col("wa_name").isNotNull())
    return (apps.groupBy("wa_name").agg(F.count(F.lit(1)).alias("cnt"))
            .where(F.col("cnt") > threshold))
