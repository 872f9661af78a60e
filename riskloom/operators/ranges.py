"""Call profiles restricted to day ranges.

A range profile is one filtered aggregate; several ranges (all weeks of the
period) are one aggregate keyed by ``(id, range)`` over a single scan, with
the range index computed per row.  Caller-defined aggregate columns ride in
the same aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.sources.logs import with_call_seconds

RANGE_COLUMNS = ["cnt", "in", "inoutratio", "maxtime", "mintime", "record",
                 "time", "time_avg", "time_in", "time_inoutratio", "time_var"]
OPEN_RANGE_COLUMNS = ["cnt", "in", "inoutratio", "record", "time", "time_avg",
                      "time_in", "time_inoutratio", "time_var"]

WEEKLY_RANGES = [(1, 7), (8, 14), (15, 21), (22, 28), (29, 35), (36, 42),
                 (43, 45)]


def in_range(day: Column, start: int, end: int, inclusive: bool = True) -> Column:
    return day.between(start, end) if inclusive else (day > start) & (day < end)


def _range_aggs(extra: dict[str, Column] | None = None) -> list[Column]:
    aggs = [F.expr(a) for a in (
        "count(1) AS r_cnt",
        "count_if(in_out = 1) AS r_in",
        "max(dur_s) AS r_max",
        "min(dur_s) AS r_min",
        "sum(dur_s) AS r_dur",
        "sum(CASE WHEN in_out = 1 THEN dur_s END) AS r_dur_in",
        "var_pop(d) AS r_var",
    )]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(f"x_{name}"))
    return aggs


def _range_values(has: str) -> dict[str, str]:
    """SQL text per range column, given a boolean expression telling whether
    the subscriber has calls in the range."""
    time = "(r_dur / 60.0D)"
    time_in = "coalesce(r_dur_in / 60.0D, 0.0D)"
    return {
        "cnt": f"CASE WHEN {has} THEN r_cnt END",
        "in": f"CASE WHEN {has} THEN r_in ELSE CAST(0 AS BIGINT) END",
        "inoutratio": f"CASE WHEN {has} THEN r_in / r_cnt END",
        "maxtime": f"CASE WHEN {has} THEN r_max / 60.0D END",
        "mintime": f"CASE WHEN {has} THEN r_min / 60.0D END",
        "record": f"CASE WHEN {has} THEN 1 ELSE 0 END",
        "time": f"CASE WHEN {has} THEN {time} END",
        "time_avg": f"CASE WHEN {has} THEN {time} / r_cnt END",
        "time_in": f"CASE WHEN {has} THEN {time_in} ELSE 0.0D END",
        "time_inoutratio": f"CASE WHEN {has} THEN try_divide({time_in}, {time}) END",
        "time_var": f"CASE WHEN {has} THEN r_var END",
    }


def call_range_features(calls: DataFrame, roster: DataFrame | None,
                        start: int = 1, end: int = 7, inclusive: bool = True,
                        prefix: str | None = None,
                        extra: dict[str, Column] | None = None) -> DataFrame:
    """Call profile over days ``start``..``end`` (bounds included unless
    ``inclusive`` is false), one row per roster id or id with a call in the
    range.  Inclusive ranges are named ``call_day{start}today{end}_*`` and
    carry max/min minutes; exclusive ones are unprefixed without them.
    ``extra`` adds caller-defined aggregate columns computed over the same
    rows (null for subscribers without calls in the range)."""
    cols = RANGE_COLUMNS if inclusive else OPEN_RANGE_COLUMNS
    if prefix is None:
        prefix = f"call_day{start}today{end}_" if inclusive else ""
    rows = with_call_seconds(calls).where(in_range(F.col("day"), start, end, inclusive))
    agg = rows.groupBy("id").agg(*_range_aggs(extra)).withColumn("_has", F.lit(True))
    if roster is not None:
        agg = roster.select("id").join(agg, "id", "full")
    vals = _range_values("coalesce(_has, false)")
    out = [f"{vals[c]} AS `{prefix}{c}`" for c in cols]
    out += [f"x_{name} AS `{prefix}{name}`" for name in (extra or {})]
    return agg.selectExpr("id", *out)


def call_open_range_features(calls, roster, start: int = 1, end: int = 7):
    """Profile over days strictly between ``start`` and ``end``."""
    return call_range_features(calls, roster, start, end, inclusive=False)


def custom_range_features(calls: DataFrame, roster: DataFrame | None,
                          extra: dict[str, Column], start: int = 1,
                          end: int = 7, inclusive: bool = True) -> DataFrame:
    """A range profile extended with caller-defined aggregates, e.g.
    ``{"night": F.count_if(F.col("hour") >= 18)}``."""
    return call_range_features(calls, roster, start, end, inclusive, extra=extra)


def multi_range_call_features(calls: DataFrame, roster: DataFrame | None,
                              ranges: list[tuple[int, int]] | None = None) -> DataFrame:
    """Inclusive range profiles for many ranges at once: one row per
    (id, range) for every roster id or id with any valid call.

    One scan and one aggregate keyed by ``(id, range index)``; the range
    profiles of a subscriber are then gathered into a map (at most one entry
    per range, so bounded) and expanded over the fixed list of ranges, which
    needs no join except the one onto the roster."""
    ranges = ranges or WEEKLY_RANGES
    day = F.col("day")
    idx = None
    for i, (s, e) in enumerate(ranges):
        idx = F.when(day.between(s, e), F.lit(i)) if idx is None \
            else idx.when(day.between(s, e), F.lit(i))
    rows = with_call_seconds(calls).withColumn("r", idx)
    agg = rows.groupBy("id", "r").agg(*_range_aggs())
    metrics = [c for c in agg.columns if c.startswith("r_")]
    per_id = agg.groupBy("id").agg(F.map_from_entries(F.collect_list(
        F.when(F.col("r").isNotNull(), F.struct("r", F.struct(*metrics))))).alias("m"))
    if roster is not None:
        per_id = roster.select("id").join(per_id, "id", "full")
    grid = per_id.select("id", "m", F.inline(F.array(*[
        F.struct(F.lit(i).alias("ri"), F.lit(s).alias("range_start"),
                 F.lit(e).alias("range_end")) for i, (s, e) in enumerate(ranges)])))
    flat = grid.select("id", "range_start", "range_end",
                       F.col("m")[F.col("ri")].alias("v"))
    flat = flat.select("id", "range_start", "range_end",
                       *[F.col(f"v.{c}").alias(c) for c in metrics],
                       F.col("v").isNotNull().alias("_has"))
    vals = _range_values("_has")
    return flat.selectExpr("id", "range_start", "range_end",
                           *[f"{vals[c]} AS `{c}`" for c in RANGE_COLUMNS])


def growing_range_features(calls: DataFrame, roster: DataFrame, ends: list[int],
                           start: int = 1) -> DataFrame:
    """Profiles of days ``start`` to each of ``ends``, one row per roster id and
    ``last_day``.

    Each call is counted once, in the stretch of days up to the next end;
    running totals over a subscriber's few stretches give the profiles."""
    ends = sorted(ends)
    stretch = F.array_min(F.filter(F.array(*map(F.lit, ends)), lambda end: end >= F.col("day")))
    pieces = (with_call_seconds(calls).where(F.col("day").between(start, ends[-1]))
              .groupBy("id", stretch.alias("last_day")).agg(*_range_aggs()))
    grid = roster.select("id", F.explode(F.array(*map(F.lit, ends))).alias("last_day"))
    so_far = Window.partitionBy("id").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
    totals = {c: F.sum(c).over(so_far) for c in ("r_cnt", "r_in", "r_dur", "r_dur_in")}
    # a stretch's sum of squares follows from its variance and mean
    squares = F.col("r_cnt") * (F.col("r_var") + F.pow(F.col("r_dur") / 60.0 / F.col("r_cnt"), 2))
    merged = grid.join(pieces, ["id", "last_day"], "left").select(
        "id", "last_day", *[total.alias(c) for c, total in totals.items()],
        F.max("r_max").over(so_far).alias("r_max"), F.min("r_min").over(so_far).alias("r_min"),
        F.sum(squares).over(so_far).alias("_squares"))
    variance = F.col("_squares") / F.col("r_cnt") - F.pow(F.col("r_dur") / 60.0 / F.col("r_cnt"), 2)
    vals = _range_values("r_cnt IS NOT NULL")
    return merged.withColumn("r_var", F.greatest(variance, F.lit(0.0))).selectExpr(
        "id", "last_day", *[f"{vals[c]} AS `{c}`" for c in RANGE_COLUMNS])
