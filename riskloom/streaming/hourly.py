"""Calls per hour as a stream: each hour delivered once, when no row for it can still come.

Rows may be late by an allowance, measured from the latest call start seen so far.
An hour that ended longer ago than that is closed: it is delivered, its count
is forgotten, and further rows for it are set aside instead of lost.

Every batch writes four small tables below its own number: the hours it
delivered, those still open, the rows set aside and the latest start.  The next batch
begins with these, so a batch that is repeated after a stop writes the same again,
and the stream's checkpoint says which rows are done.  Only the hours within the
allowance are carried along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.logs import load_call_log
from riskloom.sources.schemas import VOICE_SCHEMA
from riskloom.streaming.counters import _exists, new_location, stream_table, table_glob

#: Longer than day values can span: no row is too late.
ALLOWED_DAYS = 100
HOURS = "day int, hour int, calls long"
DAY_SECONDS, HOUR_SECONDS = 86_400, 3_600


def _hour_end() -> Column:
    """Seconds from the start of day 1 to the end of an hour."""
    return (F.col("day") - 1) * DAY_SECONDS + (F.col("hour") + 1) * HOUR_SECONDS


def _latest(spark: SparkSession, location: str, batch: int) -> int | None:
    """The latest call start seen up to a batch."""
    return spark.read.schema("latest long").parquet(f"{location}/latest/batch={batch}").first()[0] if batch >= 0 else None


def count_hours(location: str, allowed_seconds: int):
    """The function that takes each batch of valid calls, to be given to ``foreachBatch``."""
    def take(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        before = _latest(spark, location, number - 1)
        late = F.lit(False) if before is None else _hour_end() <= before - allowed_seconds
        batch.persist()  # read four times
        try:
            batch.where(late).write.mode("overwrite").parquet(f"{location}/set_aside/batch={number}")
            newest = batch.agg(F.max("start_s")).first()[0]
            latest = max((s for s in (before, newest) if s is not None), default=None)
            counts = batch.where(~late).groupBy("day", "hour").agg(F.count(F.lit(1)).alias("calls"))
            if number > 0:
                counts = counts.union(spark.read.schema(HOURS).parquet(f"{location}/open/batch={number - 1}")) \
                    .groupBy("day", "hour").agg(F.sum("calls").alias("calls"))
            closed = F.lit(False) if latest is None else _hour_end() <= latest - allowed_seconds
            counts = counts.coalesce(1)  # at most one row for each hour within the allowance
            counts.where(closed).write.mode("overwrite").parquet(f"{location}/delivered/batch={number}")
            counts.where(~closed).write.mode("overwrite").parquet(f"{location}/open/batch={number}")
            spark.createDataFrame([(latest,)], "latest long").write.mode("overwrite").parquet(f"{location}/latest/batch={number}")
        finally:
            batch.unpersist()
    return take


def delivered_hours(spark: SparkSession, location: str, ended: bool = False) -> DataFrame:
    """(day, hour, calls) of all hours delivered so far; once the input has ended, also those still open."""
    if not _exists(spark, f"{location}/delivered"):
        return spark.createDataFrame([], HOURS)
    hours = spark.read.schema(HOURS).parquet(f"{location}/delivered").drop("batch")
    if ended:
        last = spark.read.parquet(f"{location}/latest").agg(F.max("batch")).first()[0]
        hours = hours.union(spark.read.schema(HOURS).parquet(f"{location}/open/batch={last}"))
    return hours


def rows_set_aside(spark: SparkSession, location: str) -> DataFrame:
    """The valid calls that came after their hour was delivered."""
    return spark.read.parquet(f"{location}/set_aside")


def hourly_traffic_stream(spark: SparkSession, data_dir: str, location: str | None = None,
                          allowed_days: float = ALLOWED_DAYS, files_per_batch: int | None = None) -> DataFrame:
    """Streams the call log through the hourly counter until all rows are in, and returns every hour's calls.

    Pass the same ``location`` again to go on from where a run stopped."""
    location = location or new_location(spark, "hourly_traffic")
    calls = load_call_log(stream_table(spark, table_glob(data_dir, "voice"), VOICE_SCHEMA, files_per_batch))
    query = (calls.writeStream.option("checkpointLocation", f"{location}/checkpoint")
             .foreachBatch(count_hours(location, int(allowed_days * DAY_SECONDS))).trigger(availableNow=True).start())
    query.awaitTermination()
    return delivered_hours(spark, location, ended=True)


# The same result as SQL (DuckDB dialect) over the call log, if no row is too late.
def _hourly_traffic_sql() -> str:
    from riskloom.plans.calls import VALID_CALLS_SQL
    return f"SELECT day, hour, count(*) AS calls FROM ({VALID_CALLS_SQL}) GROUP BY day, hour"


HOURLY_TRAFFIC_SQL = _hourly_traffic_sql()
