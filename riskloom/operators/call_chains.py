"""Calls seen in order of time: bursts, the call before a message, and calls held at once.

A subscriber may hold a large share of all rows.  So where rows with the same keys
are many, they are ordered within a day, or reduced to one row for each minute or
second that a subscriber calls, before any of them meet in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.functions.packed_time import elapsed_seconds
from riskloom.sources.logs import with_call_seconds

#: Minutes without a new call that end a session.
SESSION_GAP = 30
#: Calls of a subscriber, and rows of a subscriber and number, that are put in order in one task.
MOST_CALLS, MOST_WITH_NUMBER = 10_000, 100_000
#: Parts in which rows are counted to find keys with more.
COUNT_PARTS = 16_384


def _crowded(keys: list[str], most: int, *tables: DataFrame) -> Column:
    """Whether a row's keys may be shared by more than ``most`` rows of the tables.

    Rows are counted per hash of the keys, so that the counts stay few however many
    keys there are.  Keys are crowded where their part holds over ``most`` rows more
    than the average one; a few others may share such a part."""
    part = F.pmod(F.xxhash64(*keys), F.lit(COUNT_PARTS))
    parts = reduce(DataFrame.union, [t.select(part.alias("part")) for t in tables])
    counts = {r["part"]: r["count"] for r in parts.groupBy("part").count().collect()}
    average = sum(counts.values()) / COUNT_PARTS
    return part.isin([p for p, n in counts.items() if n > average + most])


def _with_session(rows: DataFrame, gap: int) -> DataFrame:
    """Adds the ``session`` of each row: the minute of the call that opens it."""
    earlier = Window.partitionBy("id").orderBy("start_minute")
    opens = F.coalesce(F.col("start_minute") - F.lag("start_minute").over(earlier) >= gap, F.lit(True))
    opened = rows.withColumn("_opens", F.when(opens, F.col("start_minute")))
    return opened.withColumn("session", F.max("_opens").over(earlier)).drop("_opens")


def _session_totals(calls: DataFrame) -> DataFrame:
    contacts = (calls.groupBy("id", "session", "opp_num")
                .agg(F.min("start_time").alias("first"), F.max("start_time").alias("last"),
                     F.count(F.lit(1)).alias("n"), F.sum("dur_s").alias("dur_s")))
    return contacts.groupBy("id", "session").agg(
        F.min("first").alias("first_start"), F.max("last").alias("last_start"), F.sum("n").alias("calls"),
        F.count("opp_num").alias("contacts"), (F.sum("dur_s") / 60.0).alias("minutes")).drop("session")


def call_sessions(calls: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Each subscriber's calls in sessions that start less than ``gap`` minutes after one another.

    Seconds are cut from start times first.  Returns the first and last start,
    the calls, the distinct numbers and the summed minutes of every session.
    A subscriber's calls are put in order and summed in one task.  Where they are
    many, sessions are found among the minutes in which the subscriber calls, and
    calls meet their session by subscriber and minute."""
    timed = with_call_seconds(calls)
    crowded = _crowded(["id"], MOST_CALLS, calls)
    few, many = timed.where(~crowded), timed.where(crowded)
    minutes = _with_session(many.select("id", "start_minute").distinct(), gap)
    return _session_totals(_with_session(few, gap)).unionByName(
        _session_totals(many.join(minutes, ["id", "start_minute"])))


def call_before_message(messages: DataFrame, calls: DataFrame) -> DataFrame:
    """Each message with the latest earlier call between the same subscriber and number.

    Adds ``call_start_time`` and ``gap_s``, the seconds between; null without such a
    call.  Messages and calls of a subscriber and number are merged in order of time.
    Where they are many, each day is merged on its own and begins with the last call
    of the days before it."""
    pair = ["id", "opp_num"]  # packed times sort in order of time
    called = calls.where("opp_num IS NOT NULL").select(*pair, "day", "start_s", F.col("start_time").alias("_call"))
    crowded = _crowded(pair, MOST_WITH_NUMBER, messages, called)
    rows = messages.unionByName(called, allowMissingColumns=True).withColumn("_day", F.when(crowded, F.col("day")))
    days = rows.where(crowded).groupBy(*pair, "_day").agg(F.max("_call").alias("_call"))
    before = Window.partitionBy(*pair).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("_call", F.max("_call").over(before)).where("_call IS NOT NULL")
    # a call in the message's own second does not count; a null time sorts first
    earlier = Window.partitionBy(*pair, "_day").orderBy(F.col("start_s").cast("long")).rangeBetween(Window.unboundedPreceding, -1)
    found = (rows.unionByName(carried, allowMissingColumns=True)
             .withColumn("_before", F.max("_call").over(earlier)).where("_call IS NULL"))
    return found.select(*messages.columns, F.col("_before").alias("call_start_time"),
                        (F.col("start_s") - elapsed_seconds("_before")).cast("long").alias("gap_s"))


def concurrent_calls(calls: DataFrame, roster: DataFrame) -> DataFrame:
    """For every subscriber, the most calls in progress in one second, and the seconds with at least two.

    A call is in progress from its start up to, not including, its end.  Rows equal
    in every column are one call.  Starts and ends are summed per second, so that only
    the seconds in which a subscriber's number of calls changes are put in order."""
    once = calls.distinct()
    held = once.where("end_s > start_s")
    steps = held.select("id", F.explode(F.array(F.struct(F.col("start_s").alias("s"), F.lit(1).alias("n")),
                                                F.struct(F.col("end_s").alias("s"), F.lit(-1).alias("n")))).alias("step"))
    seconds = steps.groupBy("id", "step.s").agg(F.sum("step.n").alias("n"))
    order = Window.partitionBy("id").orderBy("s")
    running = seconds.select("id", F.sum("n").over(order).alias("held"), (F.lead("s").over(order) - F.col("s")).alias("length"))
    most = running.groupBy("id").agg(F.max("held").alias("most"), F.sum(F.when(F.col("held") >= 2, F.col("length"))).alias("overlap"))
    ids = roster.select("id").union(calls.select("id")).distinct()
    return ids.join(most, "id", "left").select("id", F.coalesce("most", F.lit(0)).cast("long").alias("most_at_once"),
                                               F.coalesce("overlap", F.lit(0)).cast("long").alias("overlap_s"))
