"""Streaming counters end equal to the batch jobs and survive a restart."""

import tempfile

import pytest

from riskloom.plans import calls, profiles, usage
from riskloom.streaming import counters
from tests.conftest import assert_frames_match


@pytest.mark.parametrize("stream,batch,keys", [
    (counters.call_volume_stream, calls.call_volume_features, ["id"]),
    (counters.daily_traffic_stream, profiles.daily_traffic, ["channel", "day"]),
    (counters.usage_totals_stream, usage.usage_totals, ["id"]),
])
def test_stream_equals_batch(spark, odd, stream, batch, keys):
    location = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    got = stream(spark, odd, location).toPandas()
    want = batch(spark, odd)
    if "call_record" in want.columns:
        want = want.where("call_record = 1")
    want = want.toPandas()
    assert_frames_match(got, want, keys, rel=1e-9, abs_tol=1e-9)
    # a restart on the same checkpoint neither loses nor double-counts rows
    again = stream(spark, odd, location).toPandas()
    assert_frames_match(again, want, keys, rel=1e-9, abs_tol=1e-9)


def test_snapshot_keeps_the_table(spark, odd):
    location = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    want = counters.call_volume_stream(spark, odd, location).toPandas()
    last = counters.snapshot_table(spark, location, ["id"])
    assert last is not None
    assert_frames_match(counters.current_table(spark, location, ["id"]).toPandas(), want,
                        ["id"], rel=1e-9, abs_tol=1e-9)
    # a restart after the snapshot reads the snapshot and any later batches
    again = counters.call_volume_stream(spark, odd, location).toPandas()
    assert_frames_match(again, want, ["id"], rel=1e-9, abs_tol=1e-9)


def test_rewritten_table_is_counted_once(spark, odd, tmp_path):
    voice = spark.read.parquet(f"{odd}/voice.parquet")
    path = f"{tmp_path}/voice.parquet"
    voice.repartition(5).write.parquet(path)
    want = counters.call_volume_stream(spark, odd).toPandas()
    for parts in (1, 3):  # several files, then the same rows in new files
        assert_frames_match(counters.call_volume_stream(spark, str(tmp_path)).toPandas(), want, ["id"])
        voice.repartition(parts).write.mode("overwrite").parquet(path)


def test_files_added_later_continue_the_count(spark, odd, tmp_path):
    voice = spark.read.parquet(f"{odd}/voice.parquet")
    first, second = voice.randomSplit([0.5, 0.5], seed=3)
    location, path = f"{tmp_path}/state", f"{tmp_path}/voice.parquet"
    first.write.parquet(path)
    counters.call_volume_stream(spark, str(tmp_path), location)
    second.write.mode("append").parquet(path)
    got = counters.call_volume_stream(spark, str(tmp_path), location).toPandas()
    whole = counters.call_volume_stream(spark, odd).toPandas()
    assert_frames_match(got, whole, ["id"])
