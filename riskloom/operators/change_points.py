"""The day on which a subscriber's usage shifts most, from cumulative sums of its daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.usage import HORIZON_DAYS, PERIOD_STEMS


def usage_change_points(usage: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """(id, metric, change_day, before_mean, after_mean) for the daily visits, time, upload and download.

    With P the sum of the days before day c and S that of all days, the shift at c
    is |horizon * P - (c - 1) * S|, a whole number; the largest one decides, the earliest of
    equals.  All three results are null for a metric that is the same every day.
    Rows are summed per day first, so one row of at most ``horizon`` days is left per
    subscriber, and the scan runs inside it."""
    in_period = F.col("date").between(1, horizon)
    daily = usage.groupBy("id", F.when(in_period, F.col("date")).alias("date")).agg(
        *[F.sum(m).alias(stem) for m, stem in PERIOD_STEMS.items()])
    days = daily.groupBy("id").agg(F.map_from_entries(F.collect_list(
        F.when(F.col("date").isNotNull(), F.struct("date", F.struct(*PERIOD_STEMS.values()))))).alias("days"))

    def totals(stem: str):
        return F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda d: F.coalesce(F.col("days")[d][stem], F.lit(0).cast("long")))

    series = days.select("id", F.explode(F.array(*[F.struct(F.lit(s).alias("metric"), totals(s).alias("x")) for s in PERIOD_STEMS.values()])).alias("s")) \
        .select("id", "s.*")
    sums = series.withColumn("sums", F.aggregate("x", F.array(F.lit(0).cast("long")), lambda a, v: F.array_append(a, F.element_at(a, -1) + v)))
    # sums[c - 1] is the sum of the days before day c
    best = F.array_max(F.expr(f"""transform(sequence(2, {horizon}), c -> named_struct(
        'shift', abs({horizon} * sums[c - 1] - (c - 1) * sums[{horizon}]), 'earliest', -c, 'before', sums[c - 1]))"""))
    found = sums.select("id", "metric", F.col("sums")[horizon].alias("total"), best.alias("best")).withColumn(
        "change_day", F.when(F.col("best.shift") > 0, -F.col("best.earliest")))
    return found.select("id", "metric", "change_day", (F.col("best.before") / (F.col("change_day") - 1)).alias("before_mean"),
                        ((F.col("total") - F.col("best.before")) / (horizon + 1 - F.col("change_day"))).alias("after_mean"))
