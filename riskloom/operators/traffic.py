"""Traffic profiles: rows per day, per week and per weekday in each log.

The daily counts are one aggregate over the union of the three logs (each
branch partially aggregated before the shuffle).  Weekly and weekday views
work on the daily counts, which hold at most a few hundred rows, so they can
be broadcast and pivoted freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANNELS = ("voice", "sms", "wa")
HORIZON_DAYS = 45
WEEK_LENGTH = 7


def channel_days(calls: DataFrame, messages: DataFrame,
                 usage: DataFrame) -> DataFrame:
    """(channel, day) per row: start day of valid calls and messages, date
    of usage rows that have one."""
    return (calls.select(F.lit("voice").alias("channel"), F.col("day"))
            .unionByName(messages.select(F.lit("sms").alias("channel"), F.col("day")))
            .unionByName(usage.where(F.col("date").isNotNull())
                         .select(F.lit("wa").alias("channel"),
                                 F.col("date").alias("day"))))


def daily_traffic(calls, messages, usage) -> DataFrame:
    """Rows per (channel, day) for every day value that occurs."""
    return (channel_days(calls, messages, usage).groupBy("channel", "day")
            .agg(F.count(F.lit(1)).alias("cnt")))


def weekly_traffic(daily: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Daily counts for days 1..horizon of every channel (0 for a quiet
    day), placed in weeks counted from day 1."""
    spark = daily.sparkSession
    grid = (spark.range(1)
            .select(F.explode(F.array(*[F.lit(c) for c in CHANNELS])).alias("channel"))
            .select("channel", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("day")))
    # at most len(CHANNELS) * horizon rows after the filter: safe to broadcast
    in_period = daily.where(F.col("day").between(1, horizon))
    joined = grid.join(F.broadcast(in_period), ["channel", "day"], "left")
    return joined.select(
        "channel", "day",
        (F.floor((F.col("day") - 1) / WEEK_LENGTH) + 1).cast("int").alias("week"),
        (F.pmod(F.col("day") - 1, F.lit(WEEK_LENGTH)) + 1).cast("int").alias("day_of_week"),
        F.coalesce(F.col("cnt"), F.lit(0).cast("bigint")).alias("cnt"))


def weekday_traffic(weekly: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """For each weekday position, the counts across the weeks as columns
    ``w1``..``wN``; null where the week has no such day."""
    weeks = list(range(1, (horizon - 1) // WEEK_LENGTH + 2))
    pivoted = (weekly.groupBy("channel", "day_of_week")
               .pivot("week", weeks).agg(F.first("cnt")))
    return pivoted.select("channel", "day_of_week",
                          *[F.col(str(w)).alias(f"w{w}") for w in weeks])
