"""Ingest jobs keep every row exactly once, also when run twice."""

import tempfile

from riskloom.plans import ingest
from riskloom.sources.logs import LogTables, load_roster
from riskloom.sources.schemas import ROSTER_SCHEMA, SMS_SCHEMA, USAGE_SCHEMA, VOICE_SCHEMA
from tests.conftest import assert_frames_match, duck


def test_ingest_twice_keeps_one_copy(spark, odd):
    out = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    for _ in range(2):
        calls = ingest.ingest_call_log(spark, odd, out)
        msgs = ingest.ingest_sms_log(spark, odd, out)
        use = ingest.ingest_usage_log(spark, odd, out)
    t = LogTables(spark, odd)
    assert (spark.read.parquet(calls["calls"]).count()
            + spark.read.parquet(calls["call_rejects"]).count()) == t.voice().count()
    assert (spark.read.parquet(msgs["messages"]).count()
            + spark.read.parquet(msgs["sms_rejects"]).count()) == t.sms().count()
    assert spark.read.parquet(use["usage"]).count() <= t.wa().count()
    days = spark.read.parquet(calls["calls"]).where("day BETWEEN 1 AND 7")
    assert "PartitionFilters" in days._jdf.queryExecution().executedPlan().toString()


def test_audit_matches_sql_and_reruns_agree(spark, odd, tmp_path):
    first = ingest.ingest_logs(spark, odd, str(tmp_path))
    again = ingest.ingest_logs(spark, odd, str(tmp_path))
    assert sorted(first.collect()) == sorted(again.collect())
    assert_frames_match(again.toPandas(), duck(odd, ingest.INGEST_LOGS_SQL), ["log"])
    assert all(r.row_cnt == r.valid_cnt + r.rejected_cnt for r in again.collect())


def test_audit_of_repeats_odd_rows_and_empty_logs(spark, tmp_path):
    # made-up calls: one twice, one without a time, one without an id, one of an unknown subscriber on a late day
    call = ("u1", None, None, None, "01000000", "01000100", 1, 0)
    calls = [call, call, ("u1", "a", "1", 11, None, "01000100", 1, 0), (None, *call[1:]), ("u2", "a", "1", 11, "46000000", "46000100", 1, 0)]
    for name, rows, schema in (("voice", calls, VOICE_SCHEMA), ("sms", [], SMS_SCHEMA), ("subscribers", [("u1", None)], ROSTER_SCHEMA)):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    (tmp_path / "wa.parquet").mkdir()  # a log without any file
    got = ingest.ingest_logs(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert sorted(tuple(r) for r in got) == [("sms", 0, 0, 0, 0, 0, 0), ("voice", 5, 3, 2, 1, 1, 1), ("wa", 0, 0, 0, 0, 0, 0)]


def test_audit_reads_only_written_rows_and_the_roster(spark, odd, tmp_path, capsys):
    t, paths = LogTables(spark, odd), ingest.ingest_sms_log(spark, odd, str(tmp_path))
    valid, rejects = (spark.read.parquet(paths[name]) for name in ("messages", "sms_rejects"))
    ingest._audit("sms", t.sms(), valid, rejects, load_roster(t.subscribers()), "day").explain()
    assert capsys.readouterr().out.count("FileScan") == 3


def test_logs_handed_on_as_text_come_back_whole(spark, odd, tmp_path):
    back = ingest.delimited_log_round_trip(spark, odd, str(tmp_path))
    assert_frames_match(back.toPandas(), duck(odd, ingest.DELIMITED_LOG_SQL))
    t = LogTables(spark, odd)
    aside = sum(spark.read.parquet(f"{tmp_path}/set_aside/{log}").count() for log in ("voice", "sms", "wa"))
    assert back.count() + aside == t.voice().count() + t.sms().count() + t.wa().count()


def test_text_that_lines_cannot_hold_is_set_aside(spark, tmp_path):
    # invented site names with characters that matter to text formats
    names = ["", " qq ", '"qq', "a\\tb", "null", None, "微信", " ", "a\tb", "a\nb", "a\rb", "NULL"]
    rows = [(f"u{i}", n, None, i, 0, 5_000_000_000, 1, 5) for i, n in enumerate(names)]
    spark.createDataFrame(rows, USAGE_SCHEMA).write.parquet(f"{tmp_path}/wa.parquet")
    spark.createDataFrame([], VOICE_SCHEMA).write.parquet(f"{tmp_path}/voice.parquet")
    spark.createDataFrame([], SMS_SCHEMA).write.parquet(f"{tmp_path}/sms.parquet")
    back = ingest.delimited_log_round_trip(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted(tuple(r) for r in back.select(*USAGE_SCHEMA.names).collect()) == sorted(rows[:8])
    aside = spark.read.parquet(f"{tmp_path}/out/set_aside/wa").collect()
    assert {r.wa_name for r in aside} == set(names[8:])
