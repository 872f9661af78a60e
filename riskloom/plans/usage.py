"""Usage-log jobs over a folder holding the ``wa`` table.

The SQL constants state the same results over a table ``wa`` (DuckDB
dialect), the literal way: rows unpivoted per segment and metric, daily sums,
a two-pass variance with the missing days added, and a real six-period grid.
"""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from riskloom.operators import change_points, neighbours, usage as ops
from riskloom.session import shared_dir
from riskloom.sources.sinks import stored, write_gbk_csv
from riskloom.sources.logs import LogTables, load_usage_log as _load_usage


def _usage(spark, data_dir):
    return _load_usage(LogTables(spark, data_dir).wa())


def load_usage_log(spark, data_dir):
    """Typed usage rows, empty records dropped."""
    return _usage(spark, data_dir)


def usage_totals(spark, data_dir):
    """Totals and daily means of visits, time and flows for web, app and all usage."""
    return ops.usage_totals(_usage(spark, data_dir))


def usage_daily_variances(spark, data_dir):
    """Variance over the 45 days of each daily usage total, quiet days as zero."""
    return ops.usage_daily_variances(_usage(spark, data_dir))


def usage_flow_ratios(spark, data_dir):
    """Upload over download volume for web, app and all usage."""
    return ops.usage_flow_ratios(_usage(spark, data_dir))


def usage_web_app_ratios(spark, data_dir):
    """Web total over app total for visits, time, upload and download."""
    return ops.usage_web_app_ratios(_usage(spark, data_dir))


def keyword_usage_stats(spark, data_dir):
    """Daily mean and variance of usage on the carrier's own sites and apps."""
    return ops.keyword_usage_stats(_usage(spark, data_dir))


def usage_period_totals(spark, data_dir):
    """Usage totals in six seven-day periods counted back from the last day."""
    return ops.usage_period_totals(_usage(spark, data_dir))


def usage_period_variances(spark, data_dir):
    """Variance of the six seven-day usage totals."""
    return ops.usage_period_variances(_usage(spark, data_dir))


def usage_feature_table(spark, data_dir):
    """The 71 usage features per subscriber as (id, feature, position,
    value, value_filled) rows."""
    return ops.usage_feature_rows(_usage(spark, data_dir))


def feature_coverage(spark, data_dir):
    """Subscribers holding a value, per usage feature."""
    return ops.feature_coverage(ops.usage_feature_table(_usage(spark, data_dir)),
                                ops.USAGE_FEATURE_NAMES)


def usage_change_points(spark, data_dir):
    """The day on which each subscriber's daily usage shifts most, with the daily means before and after."""
    return change_points.usage_change_points(_usage(spark, data_dir))


def similar_subscribers(spark, data_dir, out_dir: str | None = None):
    """The ten subscribers whose usage is most like that of each subscriber, by the distance of their standardised features.

    Missing features count as 0.  The standardised features go below ``out_dir``, by
    default a new folder below the shared one."""
    folder = out_dir or f"{shared_dir(spark)}/similar_subscribers/{uuid.uuid4().hex}"
    names = ops.USAGE_FEATURE_NAMES
    features = stored(ops.usage_feature_table(_usage(spark, data_dir)).fillna(0).select(
        "id", *[F.col(n).cast("double").alias(n) for n in names]), f"{folder}/features")
    spread = features.agg(*[F.struct(F.avg(n).alias("mean"), F.stddev_pop(n).alias("sd"), (F.min(n) < F.max(n)).alias("varies")).alias(n)
                            for n in names]).first()
    scaled = [f"({n} - {spread[n]['mean']!r}D) / {spread[n]['sd']!r}D" if spread[n]["varies"] else "0D" for n in names]
    return neighbours.nearest_rows(stored(features.selectExpr("id", f"array({', '.join(scaled)}) AS x"), f"{folder}/vectors"))


def popular_apps(spark, data_dir, threshold: int = 200):
    """App names with more usage rows than the threshold."""
    return ops.popular_apps(LogTables(spark, data_dir).wa(), threshold)


def approx_popular_apps(spark, data_dir, threshold: int = 200):
    """Heavily used app names.  Rows are summed within each task before the
    shuffle, so exact counts also suit very large logs."""
    return ops.popular_apps(LogTables(spark, data_dir).wa(), threshold)


def export_popular_apps(spark, data_dir, out_dir, threshold: int = 200) -> str:
    """Write the popular apps as GBK-encoded CSV with header; a rerun replaces it."""
    path = f"{out_dir}/popular_apps_gbk"
    write_gbk_csv(popular_apps(spark, data_dir, threshold), path)
    return path


# --------------------------------------------------------------------------
# the same results as SQL (DuckDB dialect) over table wa
# --------------------------------------------------------------------------

USAGE_ROWS_SQL = """
SELECT id, wa_name, visit_cnt, visit_dura, up_flow, down_flow, wa_type, date FROM wa
WHERE visit_cnt IS NOT NULL OR visit_dura IS NOT NULL OR up_flow IS NOT NULL OR down_flow IS NOT NULL
"""

_SEGMENTS_SQL = [
    ("wa_web_", "wa_type = 0"),
    ("wa_app_", "wa_type = 1"),
    ("wa_", "true"),
    ("wa_lt_web_", "wa_type = 0 AND coalesce(contains(wa_name, '联通'), false)"),
    ("wa_lt_app_", "wa_type = 1 AND coalesce(contains(wa_name, '联通'), false)"),
    ("wa_lt_", "coalesce(contains(wa_name, '联通'), false)"),
]
_STEMS = ["times", "time", "bu", "bd"]
_PERIOD_STEMS = ["times", "time", "up", "down"]

_seg_union = "\n  UNION ALL ".join(
    f"SELECT id, date, '{p}' AS p, visit_cnt, visit_dura, up_flow, down_flow FROM u WHERE {cond}"
    for p, cond in _SEGMENTS_SQL)

USAGE_BASE_SQL = f"""
WITH u AS ({USAGE_ROWS_SQL}),
ids AS (SELECT DISTINCT id FROM u),
segs AS ({_seg_union}),
long AS (SELECT id, date, p, stem, v FROM (
  UNPIVOT segs ON visit_cnt AS 'times', visit_dura AS 'time', up_flow AS 'bu', down_flow AS 'bd'
  INTO NAME stem VALUE v)),
daily AS (SELECT id, p, stem, date, CAST(sum(v) AS DOUBLE) AS s FROM long GROUP BY id, p, stem, date),
tot AS (SELECT id, p, stem, sum(s) AS total, count(*) AS k FROM daily GROUP BY id, p, stem),
dv AS (
  SELECT d.id, d.p, d.stem,
    (sum((d.s - t.total / 45.0) * (d.s - t.total / 45.0))
     + greatest(45 - t.k, 0) * (t.total / 45.0) * (t.total / 45.0)) / 45.0 AS v
  FROM daily d JOIN tot t ON d.id = t.id AND d.p = t.p AND d.stem = t.stem
  GROUP BY d.id, d.p, d.stem, t.k, t.total),
fl AS (
  SELECT id, p, sum(up_flow) AS up, sum(down_flow) AS down FROM segs
  WHERE up_flow IS NOT NULL AND down_flow IS NOT NULL GROUP BY id, p),
per AS (
  SELECT id, (45 - date) // 7 + 1 AS period, visit_cnt, visit_dura, up_flow, down_flow
  FROM u WHERE date BETWEEN 4 AND 45),
pids AS (SELECT DISTINCT id FROM per),
pl AS (SELECT id, period, stem, v FROM (
  UNPIVOT per ON visit_cnt AS 'times', visit_dura AS 'time', up_flow AS 'up', down_flow AS 'down'
  INTO NAME stem VALUE v)),
pt AS (SELECT id, stem, period, sum(v) AS s FROM pl GROUP BY id, stem, period),
phas AS (SELECT DISTINCT id, stem FROM pl),
pgrid AS (SELECT phas.id, phas.stem, g.period FROM phas CROSS JOIN range(1, 7) g(period)),
pv AS (SELECT pgrid.id, pgrid.stem, pgrid.period, coalesce(pt.s, 0) AS s
       FROM pgrid LEFT JOIN pt ON pgrid.id = pt.id AND pgrid.stem = pt.stem AND pgrid.period = pt.period),
pvar AS (SELECT id, stem, var_pop(CAST(s AS DOUBLE)) AS v, sum(s) / 6.0 AS m FROM pv GROUP BY id, stem)
"""


def _tot(p, stem):
    return (f"(SELECT CAST(total AS BIGINT) FROM tot WHERE tot.id = ids.id "
            f"AND tot.p = '{p}' AND tot.stem = '{stem}')")


def _usage_select_exprs() -> dict[str, str]:
    e: dict[str, str] = {}

    def mean(p, stem):
        return (f"(SELECT total / 45.0 FROM tot WHERE tot.id = ids.id "
                f"AND tot.p = '{p}' AND tot.stem = '{stem}')")

    def var(p, stem):
        return (f"(SELECT v FROM dv WHERE dv.id = ids.id "
                f"AND dv.p = '{p}' AND dv.stem = '{stem}')")

    def ratio(p):
        return (f"(SELECT up / (down + 1e-4) FROM fl WHERE fl.id = ids.id "
                f"AND fl.p = '{p}')")

    for p in ("wa_web_", "wa_app_"):
        for stem in _STEMS:
            e[f"{p}{stem}"] = _tot(p, stem)
            e[f"{p}{stem}a"] = mean(p, stem)
            e[f"{p}{stem}v"] = var(p, stem)
        e[f"{p}ratio"] = ratio(p)
    for stem in _STEMS:
        w, a = _tot("wa_web_", stem), _tot("wa_app_", stem)
        e[f"wa_{stem}_ratio"] = (f"CASE WHEN {w} IS NULL AND {a} IS NULL THEN NULL "
                                 f"ELSE coalesce({w}, 0) / (coalesce({a}, 0) + 1e-4) END")
        e[f"wa_{stem}"] = _tot("wa_", stem)
        e[f"wa_{stem}a"] = mean("wa_", stem)
        e[f"wa_{stem}v"] = var("wa_", stem)
    e["wa_ratio"] = ratio("wa_")
    for p in ("wa_lt_web_", "wa_lt_app_", "wa_lt_"):
        for stem in _STEMS:
            e[f"{p}{stem}a"] = mean(p, stem)
            e[f"{p}{stem}v"] = var(p, stem)
    for stem in _PERIOD_STEMS:
        e[f"{stem}_v"] = (f"(SELECT v FROM pvar WHERE pvar.id = ids.id "
                          f"AND pvar.stem = '{stem}')")
    return e


_EXPRS = _usage_select_exprs()


def _usage_sql(cols: list[str]) -> str:
    return (USAGE_BASE_SQL + "SELECT ids.id, "
            + ", ".join(f"{_EXPRS[c]} AS {c}" for c in cols) + " FROM ids")


def _cols_totals():
    cols = []
    for p in ("wa_web_", "wa_app_", "wa_"):
        for stem in _STEMS:
            cols += [f"{p}{stem}", f"{p}{stem}a"]
    return cols


USAGE_TOTALS_SQL = _usage_sql(_cols_totals())
USAGE_DAILY_VARIANCES_SQL = _usage_sql(
    [f"{p}{stem}v" for p in ("wa_web_", "wa_app_", "wa_") for stem in _STEMS])
USAGE_FLOW_RATIOS_SQL = _usage_sql(["wa_web_ratio", "wa_app_ratio", "wa_ratio"])
USAGE_WEB_APP_RATIOS_SQL = _usage_sql([f"wa_{stem}_ratio" for stem in _STEMS])
KEYWORD_USAGE_STATS_SQL = _usage_sql(
    [f"{p}{stem}{x}" for p in ("wa_lt_web_", "wa_lt_app_", "wa_lt_")
     for stem in _STEMS for x in ("a", "v")])
USAGE_FEATURES_WIDE_SQL = _usage_sql(ops.USAGE_FEATURE_NAMES)

_positions = ", ".join(f"('{n}', {i})" for i, n in enumerate(ops.USAGE_FEATURE_NAMES, 1))
USAGE_FEATURE_TABLE_SQL = f"""
WITH w AS ({USAGE_FEATURES_WIDE_SQL}),
l AS (SELECT id, feature, value FROM (
      SELECT id, {", ".join(f"CAST({n} AS DOUBLE) AS {n}" for n in ops.USAGE_FEATURE_NAMES)} FROM w)
      UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(ops.USAGE_FEATURE_NAMES)}))),
pos AS (SELECT * FROM (VALUES {_positions}) t(feature, position))
SELECT l.id, l.feature, CAST(pos.position AS INTEGER) AS position, l.value,
       coalesce(l.value, 0.0) AS value_filled
FROM l JOIN pos ON l.feature = pos.feature
"""

FEATURE_COVERAGE_SQL = f"""
WITH w AS ({USAGE_FEATURES_WIDE_SQL})
SELECT feature, CAST(cnt AS BIGINT) AS cnt FROM (
  UNPIVOT (SELECT {", ".join(f"count({n}) AS {n}" for n in ops.USAGE_FEATURE_NAMES)} FROM w)
  ON {", ".join(ops.USAGE_FEATURE_NAMES)} INTO NAME feature VALUE cnt)
"""


def _period_cols():
    out = []
    for stem in _PERIOD_STEMS:
        for p in range(1, 7):
            out.append(f"(SELECT CAST(s AS BIGINT) FROM pv WHERE pv.id = pids.id "
                       f"AND pv.stem = '{stem}' AND pv.period = {p}) AS {stem}_{p}")
        out.append(f"(SELECT m FROM pvar WHERE pvar.id = pids.id AND pvar.stem = '{stem}') AS {stem}_m")
    return out


USAGE_PERIOD_TOTALS_SQL = (USAGE_BASE_SQL + "SELECT pids.id, " + ", ".join(_period_cols())
                           + " FROM pids")
USAGE_PERIOD_VARIANCES_SQL = (
    USAGE_BASE_SQL + "SELECT pids.id, "
    + ", ".join(f"(SELECT v FROM pvar WHERE pvar.id = pids.id AND pvar.stem = '{s}') AS {s}_v"
                for s in _PERIOD_STEMS) + " FROM pids")

LOAD_USAGE_LOG_SQL = USAGE_ROWS_SQL

POPULAR_APPS_SQL = """
SELECT wa_name, count(*) AS cnt FROM wa
WHERE wa_type = 1 AND wa_name IS NOT NULL
GROUP BY wa_name HAVING count(*) > 200
"""

USAGE_CHANGE_POINTS_SQL = f"""
WITH u AS ({USAGE_ROWS_SQL}),
l AS (SELECT * FROM (UNPIVOT (SELECT id, date, visit_cnt, visit_dura, up_flow, down_flow FROM u WHERE date BETWEEN 1 AND 45)
      ON visit_cnt AS 'times', visit_dura AS 'time', up_flow AS 'up', down_flow AS 'down' INTO NAME metric VALUE v)),
m AS (SELECT unnest(['times', 'time', 'up', 'down']) AS metric),
x AS (SELECT i.id, m.metric, d.d, coalesce(sum(l.v), 0) AS x FROM (SELECT DISTINCT id FROM u) i CROSS JOIN m CROSS JOIN range(1, 46) d(d)
      LEFT JOIN l ON l.id = i.id AND l.metric = m.metric AND l.date = d.d GROUP BY ALL),
p AS (SELECT *, coalesce(sum(x) OVER (PARTITION BY id, metric ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS p,
        sum(x) OVER (PARTITION BY id, metric) AS s FROM x),
r AS (SELECT *, abs(45 * p - (d - 1) * s) AS shift, row_number() OVER (PARTITION BY id, metric ORDER BY abs(45 * p - (d - 1) * s) DESC, d) AS k
      FROM p WHERE d >= 2)
SELECT id, metric, CASE WHEN shift > 0 THEN CAST(d AS INTEGER) END AS change_day,
  CASE WHEN shift > 0 THEN p / (d - 1) END AS before_mean, CASE WHEN shift > 0 THEN (s - p) / (46 - d) END AS after_mean
FROM r WHERE k = 1
"""

SIMILAR_SUBSCRIBERS_SQL = f"""
WITH f AS ({USAGE_FEATURE_TABLE_SQL}),
z AS (SELECT id, position, CASE WHEN min(value_filled) OVER w = max(value_filled) OVER w THEN 0
        ELSE (value_filled - avg(value_filled) OVER w) / stddev_pop(value_filled) OVER w END AS z
      FROM f WINDOW w AS (PARTITION BY feature)),
v AS (SELECT id, list(z ORDER BY position) AS x FROM z GROUP BY id),
d AS (SELECT a.id, b.id AS neighbour, list_distance(a.x, b.x) AS distance FROM v a JOIN v b ON a.id <> b.id)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY distance, neighbour) AS INTEGER) AS rank, neighbour, distance
FROM d QUALIFY rank <= 10
"""
