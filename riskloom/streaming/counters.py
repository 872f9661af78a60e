"""Running per-key counters with Structured Streaming.

Each counter is a streaming aggregate (state kept in the checkpoint's state
store) in ``update`` mode.  After every micro-batch ``foreachBatch`` writes
the keys that changed to ``<output>/updates/batch=<id>`` with overwrite, so a
batch replayed after a restart rewrites its own folder instead of adding
rows.  The current table is the latest row per key across batches
(``max_by`` on the batch number), an ordinary distributed aggregate;
:func:`snapshot_table` writes it down so later reads start from the snapshot
and only look at the batches after it.

No watermark is set: the keys (subscribers, or channel and day) are not
event-time windows, so late rows - days 0 and 46 included - always update
their key, and the state grows with the number of keys only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.usage import HORIZON_DAYS, STEMS
from riskloom.session import shared_dir
from riskloom.sources.logs import (load_call_log, load_sms_log, load_usage_log,
                                   with_call_seconds)
from riskloom.sources.schemas import SMS_SCHEMA, USAGE_SCHEMA, VOICE_SCHEMA

EPS = 1e-4


def table_glob(base_dir: str, name: str) -> str:
    """A glob matching one table, ``<base>/<name>.parquet``, whether that is
    a single file or a folder of part files (a file stream source needs a
    folder or a glob, not a bare file)."""
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


def stream_table(spark: SparkSession, path: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or file) read as a stream of rows; all files that
    are there go into one batch unless ``max_files_per_trigger`` is given."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def new_location(spark: SparkSession, name: str) -> str:
    """A new location below the shared folder.  To resume a counter, keep its
    location and pass it again: state kept under the input's path would count
    the rows of a rewritten table twice."""
    return f"{shared_dir(spark)}/streams/{name}/{uuid.uuid4().hex}"


def run_update_stream(agg: DataFrame, location: str, query_name: str | None = None,
                      available_now: bool = True):
    """Starts the aggregate in update mode, writing each batch's changed
    keys below ``location``; with ``available_now`` it processes what is
    there and stops."""
    updates = f"{location}/updates"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch={batch_id}")

    writer = (agg.writeStream.outputMode("update")
              .option("checkpointLocation", f"{location}/checkpoint")
              .foreachBatch(write_batch))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _latest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in keys + ["batch"]]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def current_table(spark: SparkSession, location: str, keys: list[str]) -> DataFrame:
    """Latest row per key: the newest snapshot (if any) combined with the
    batches written after it, so a read touches only the batches since the
    last snapshot."""
    updates = spark.read.parquet(f"{location}/updates")
    snapshots = f"{location}/snapshots"
    if not _exists(spark, snapshots):
        return _latest_rows(updates, keys)
    snaps = spark.read.parquet(snapshots)
    upto = snaps.agg(F.max("upto")).first()[0]  # one number
    base = snaps.where(F.col("upto") == upto).withColumnRenamed("upto", "batch")
    newer = updates.where(F.col("batch") > upto)
    return _latest_rows(base.unionByName(newer), keys)


def snapshot_table(spark: SparkSession, location: str, keys: list[str]) -> int | None:
    """Writes the current table as ``snapshots/upto=<last batch>`` and
    returns that batch number (None before the first batch).  Rerunning it
    rewrites the same snapshot."""
    if not _exists(spark, f"{location}/updates"):
        return None
    last = spark.read.parquet(f"{location}/updates").agg(F.max("batch")).first()[0]
    table = current_table(spark, location, keys)
    table.write.mode("overwrite").parquet(f"{location}/snapshots/upto={last}")
    return last


# --------------------------------------------------------------------------
# the three counters
# --------------------------------------------------------------------------

def call_volume_aggregate(voice_stream: DataFrame, eps: float = EPS) -> DataFrame:
    """Per id: calls, incoming calls, minutes and the incoming shares."""
    calls = with_call_seconds(load_call_log(voice_stream))
    incoming = F.col("in_out") == 1
    agg = calls.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(incoming).alias("n_in"),
        F.sum("dur_s").alias("dur"), F.sum(F.when(incoming, F.col("dur_s"))).alias("dur_in"))
    time = F.col("dur") / 60.0
    time_in = F.coalesce(F.col("dur_in") / 60.0, F.lit(0.0))
    return agg.select(
        "id", F.lit(1).alias("call_record"), F.col("n").alias("call_cnt"),
        F.col("n_in").alias("call_cnt_in"),
        (F.col("n_in") / (F.col("n") + F.lit(eps))).alias("call_inoutratio"),
        time.alias("call_time"), time_in.alias("call_time_in"),
        (time_in / (time + F.lit(eps))).alias("call_time_inoutratio"))


def daily_traffic_aggregate(voice_stream: DataFrame, sms_stream: DataFrame,
                            wa_stream: DataFrame) -> DataFrame:
    """Rows per (channel, day) over the three logs."""
    rows = (load_call_log(voice_stream).select(F.lit("voice").alias("channel"), "day")
            .unionByName(load_sms_log(sms_stream).select(F.lit("sms").alias("channel"), "day"))
            .unionByName(load_usage_log(wa_stream).where(F.col("date").isNotNull())
                         .select(F.lit("wa").alias("channel"), F.col("date").alias("day"))))
    return rows.groupBy("channel", "day").agg(F.count(F.lit(1)).alias("cnt"))


def usage_totals_aggregate(wa_stream: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per id: totals and daily means per segment (web, app, all) and
    metric, null where the segment has no value of the metric."""
    usage = load_usage_log(wa_stream)
    segs = {"wa_web_": F.col("wa_type") == 0, "wa_app_": F.col("wa_type") == 1,
            "wa_": F.lit(True)}
    aggs = []
    for p, cond in segs.items():
        for m, stem in STEMS.items():
            v = F.when(F.coalesce(cond, F.lit(False)), F.col(m))
            aggs += [F.sum(v).alias(f"{p}{stem}__S"), F.count(v).alias(f"{p}{stem}__k")]
    agg = usage.groupBy("id").agg(*aggs)
    out = []
    for p in segs:
        for stem in STEMS.values():
            has = F.col(f"{p}{stem}__k") > 0
            out += [F.when(has, F.col(f"{p}{stem}__S")).alias(f"{p}{stem}"),
                    F.when(has, F.col(f"{p}{stem}__S") / float(horizon)).alias(f"{p}{stem}a")]
    return agg.select("id", *out)


def call_volume_stream(spark: SparkSession, data_dir: str,
                       location: str | None = None) -> DataFrame:
    """Streams the call log through the per-subscriber counter until all
    rows are in, then returns the current per-subscriber table."""
    path = table_glob(data_dir, "voice")
    location = location or new_location(spark, "call_volume")
    q = run_update_stream(call_volume_aggregate(stream_table(spark, path, VOICE_SCHEMA)), location)
    q.awaitTermination()
    return current_table(spark, location, ["id"])


def daily_traffic_stream(spark: SparkSession, data_dir: str,
                         location: str | None = None) -> DataFrame:
    """Streams the three logs through the rows-per-day counter and returns the current counts."""
    paths = [table_glob(data_dir, n) for n in ("voice", "sms", "wa")]
    location = location or new_location(spark, "daily_traffic")
    agg = daily_traffic_aggregate(stream_table(spark, paths[0], VOICE_SCHEMA),
                                  stream_table(spark, paths[1], SMS_SCHEMA),
                                  stream_table(spark, paths[2], USAGE_SCHEMA))
    q = run_update_stream(agg, location)
    q.awaitTermination()
    return current_table(spark, location, ["channel", "day"])


def usage_totals_stream(spark: SparkSession, data_dir: str,
                        location: str | None = None) -> DataFrame:
    """Streams the usage log through the per-subscriber totals and returns the current table."""
    path = table_glob(data_dir, "wa")
    location = location or new_location(spark, "usage_totals")
    q = run_update_stream(usage_totals_aggregate(stream_table(spark, path, USAGE_SCHEMA)), location)
    q.awaitTermination()
    return current_table(spark, location, ["id"])


def _call_volume_stream_sql() -> str:
    from riskloom.plans.calls import CALL_VOLUME_FEATURES_SQL
    return f"SELECT * FROM ({CALL_VOLUME_FEATURES_SQL}) WHERE call_record = 1"


# The same result as SQL (DuckDB dialect) for the final call-volume table: the batch
# call-volume features of the subscribers that have valid calls.
CALL_VOLUME_STREAM_SQL = _call_volume_stream_sql()
