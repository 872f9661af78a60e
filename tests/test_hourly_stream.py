"""The hourly counter: batches of any size, late rows, state that is forgotten, and restarts."""

import pytest
from pyspark.sql import functions as F

from riskloom.streaming import hourly
from tests.conftest import assert_frames_match, duck


@pytest.mark.parametrize("parts", [1, 4])
def test_hours_match_sql(spark, odd, tmp_path, parts):
    spark.read.parquet(f"{odd}/voice.parquet").repartition(parts).write.parquet(f"{tmp_path}/voice.parquet")
    got = hourly.hourly_traffic_stream(spark, str(tmp_path), files_per_batch=1)
    assert_frames_match(got.toPandas(), duck(odd, hourly.HOURLY_TRAFFIC_SQL))


def add_calls(spark, path, starts):
    """Appends a file of made-up calls with these start times to the log."""
    rows = [("u1", "9", "1", 11, s, s, 1, 0) for s in starts]
    spark.createDataFrame(rows, "id string, opp_num string, opp_head string, opp_len int, start_time string, end_time string,"
                                " call_type int, in_out int").coalesce(1).write.mode("append").parquet(f"{path}/voice.parquet")


def test_late_rows_count_until_their_hour_is_delivered(spark, tmp_path):
    location = f"{tmp_path}/state"

    def run(starts, ended=False):
        add_calls(spark, tmp_path, starts)
        hourly.hourly_traffic_stream(spark, str(tmp_path), location, allowed_days=1 / 12)  # two hours
        hours = hourly.delivered_hours(spark, location, ended).collect()
        assert len({(r.day, r.hour) for r in hours}) == len(hours)  # each once
        return {(r.day, r.hour): r.calls for r in hours}

    assert run(["01080000", "01085959", "01100000"]) == {}  # the hour ends at nine, and two hours have not passed
    assert run(["01081000", "01110000"]) == {(1, 8): 3}  # a late row counts, then the hour is delivered
    assert run(["01082000", "01100500", "02000000"]) == {(1, 8): 3, (1, 10): 2, (1, 11): 1}  # too late for eight o'clock
    aside = hourly.rows_set_aside(spark, location)
    assert [r.start_time for r in aside.collect()] == ["01082000"]
    still_open = spark.read.parquet(f"{location}/open").where("batch = 2")
    assert [(r.day, r.hour) for r in still_open.collect()] == [(2, 0)]  # delivered hours are forgotten
    final = hourly.delivered_hours(spark, location, ended=True)
    assert final.agg(F.sum("calls")).first()[0] + aside.count() == spark.read.parquet(f"{tmp_path}/voice.parquet").count()
    # nothing new: a restart changes nothing
    again = hourly.hourly_traffic_stream(spark, str(tmp_path), location, allowed_days=1 / 12)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, final.collect()))


def test_a_repeated_batch_writes_the_same(spark, tmp_path):
    take = hourly.count_hours(str(tmp_path), 3600)
    add_calls(spark, tmp_path, ["01080000", "01120000"])
    calls = hourly.load_call_log(spark.read.parquet(f"{tmp_path}/voice.parquet"))
    for number in (0, 1, 1):  # the stream stopped before it noted that batch 1 was done
        take(calls, number)
    assert sorted(map(tuple, hourly.delivered_hours(spark, str(tmp_path), ended=True).collect())) == [(1, 8, 1), (1, 12, 2)]
    assert hourly.rows_set_aside(spark, str(tmp_path)).count() == 1
