"""Per-call outputs: gaps to the previous call, deviation from the mean,
daily call series and subscriber-counterparty pairs.

None of them gathers all calls of a subscriber in one task: gaps order only
the distinct start seconds of a subscriber, whose number the period bounds, and
means join the calls by subscriber, day and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.calls import EPS
from riskloom.sources.logs import with_call_seconds

HORIZON_DAYS = 45


def call_gaps(calls: DataFrame) -> DataFrame:
    """Hours between each call and the subscriber's previous call, with
    seconds cut from both start times; null for the first call.

    Calls are counted per start second, the previous second is looked up among
    these few rows, and the copies of a second are written out again, each 0
    hours after the one before."""
    seconds = (with_call_seconds(calls).groupBy("id", "start_time", "start_minute")
               .agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("id").orderBy("start_time")
    step = (F.col("start_minute") - F.lag("start_minute").over(w)) / 60.0
    copies = seconds.withColumn("_step", step).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
    return copies.select("id", "start_time",
                         F.when(F.col("_copy") == 1, F.col("_step")).otherwise(F.lit(0.0)).alias("gap_hours"))


def call_duration_deviations(calls: DataFrame, eps: float = EPS) -> DataFrame:
    """Each call's minutes against its subscriber's smoothed mean.

    Calls meet the mean by subscriber, day and hour, so that a subscriber with
    a large share of all calls is spread over as many tasks as it has hours."""
    c = with_call_seconds(calls)
    hours = c.groupBy("id", "day", "hour").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("dur_s").alias("_dur_s"))
    whole = Window.partitionBy("id")
    stats = hours.select("id", "day", "hour", F.sum("_n").over(whole).alias("n"),
                         (F.sum("_dur_s").over(whole) / 60.0).alias("_time"))
    stats = stats.select("id", "day", "hour", "n", (F.col("_time") / (F.col("n") + F.lit(eps))).alias("mean"))
    joined = c.join(stats, ["id", "day", "hour"])
    dev = F.col("d") - F.col("mean")
    return joined.select("id", "start_time", "d", "n", "mean",
                         (dev * dev).alias("sq_dev"))


def call_daily_series(calls: DataFrame, horizon: int = HORIZON_DAYS,
                      min_calls: int = 2) -> DataFrame:
    """Calls per day 1..horizon (zeros included) for subscribers with at
    least ``min_calls`` calls on any day.

    Counts per ``(id, day)`` are gathered into a map per id - at most one
    entry per distinct day value, so bounded - and expanded over the fixed
    day sequence."""
    per_day = calls.groupBy("id", "day").agg(F.count(F.lit(1)).alias("calls"))
    per_id = per_day.groupBy("id").agg(
        F.sum("calls").alias("n"),
        F.map_from_entries(F.collect_list(F.struct("day", "calls"))).alias("m"))
    series = per_id.where(F.col("n") >= min_calls).select(
        "id", F.explode(F.transform(
            F.sequence(F.lit(1), F.lit(horizon)),
            lambda d: F.struct(d.alias("day"),
                               F.coalesce(F.col("m")[d], F.lit(0).cast("bigint")).alias("calls"))
        )).alias("s"))
    return series.select("id", F.col("s.day").cast("int").alias("day"),
                         F.col("s.calls").alias("calls"))


def distinct_contact_pairs(calls: DataFrame) -> DataFrame:
    """Distinct (subscriber, counterparty) pairs and their number of calls."""
    return (calls.where(F.col("opp_num").isNotNull())
            .groupBy("id", "opp_num").agg(F.count(F.lit(1)).alias("calls")))


def distinct_pairs(log: DataFrame, column: str) -> DataFrame:
    """Distinct (id, column) pairs, e.g. subscriber-day."""
    return log.select("id", column).distinct()


def preview_log(log: DataFrame, n: int = 100, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows, in a repeatable order when ``order_by`` is given."""
    return (log.orderBy(*order_by) if order_by else log).limit(n)
