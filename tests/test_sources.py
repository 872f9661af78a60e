"""Readers and writers: delimited round trips, quarantines, GBK export."""

import os
import tempfile

from pyspark.sql import functions as F

from riskloom.operators.usage import popular_apps
from riskloom.plans import messages, usage
from riskloom.sources.logs import (LogTables, load_sms_log, read_delimited,
                                   sms_log_rejects)
from riskloom.sources.schemas import SMS_SCHEMA, USAGE_SCHEMA, VOICE_SCHEMA
from riskloom.sources.sinks import write_gbk_csv
from tests.conftest import assert_frames_match, duck


def _as_text(df, null_text=None):
    cols = [F.coalesce(F.col(c).cast("string"), F.lit(null_text)) if null_text
            else F.col(c).cast("string") for c in df.columns]
    return df.select(F.concat_ws("\t", *cols).alias("value"))


def test_delimited_logs_round_trip(spark, odd):
    t = LogTables(spark, odd)
    for name, df, schema, null_text in [("voice", t.voice(), VOICE_SCHEMA, None),
                                        ("wa", t.wa(), USAGE_SCHEMA, "NULL")]:
        # rows with a null are left out of the unquoted voice text: an empty
        # field reads back as null only through the NULL marker
        src = df if null_text else df.na.drop()
        folder = tempfile.mkdtemp(prefix=f"tsv-{name}-", dir="/tmp")
        _as_text(src, null_text).write.mode("overwrite").text(folder)
        back = read_delimited(spark, folder, schema, null_text)
        assert_frames_match(back.toPandas(), src.toPandas())


def test_quoted_names_stay_whole(spark):
    folder = tempfile.mkdtemp(prefix="tsv-quote-", dir="/tmp")
    # an invented usage line whose site name starts with a double quote
    with open(os.path.join(folder, "part.txt"), "w", encoding="utf-8") as fh:
        fh.write('u0000000001\t"联通营业厅\t3\t40\tNULL\t77\t1\t05\n')
    row = read_delimited(spark, folder, USAGE_SCHEMA, "NULL").collect()[0]
    assert row.wa_name == '"联通营业厅'
    assert row.up_flow is None and row.down_flow == 77 and row.date == 5


def test_sms_quarantine_partitions_the_log(spark, odd):
    sms = LogTables(spark, odd).sms()
    assert load_sms_log(sms).count() + sms_log_rejects(sms).count() == sms.count()
    assert_frames_match(messages.sms_log_rejects(spark, odd).toPandas(),
                        duck(odd, messages.SMS_LOG_REJECTS_SQL))


def test_popular_apps_export_in_gbk(spark, sf001):
    apps = popular_apps(LogTables(spark, sf001).wa(), threshold=50)
    folder = tempfile.mkdtemp(prefix="gbk-", dir="/tmp") + "/apps"
    write_gbk_csv(apps, folder)
    back = (spark.read.option("header", "true").option("encoding", "GBK")
            .schema("wa_name string, cnt bigint").csv(folder))
    assert sorted(back.collect()) == sorted(apps.collect())


def test_generated_roster_pads_without_truncating(spark):
    from riskloom.sources.logs import subscriber_roster
    ids = [r.id for r in subscriber_roster(1, 12, width=1, spark=spark).orderBy("id").collect()]
    assert ids[:3] == ["u1", "u10", "u11"] and len(ids) == 12
    four = [r.id for r in subscriber_roster(9, 10, spark=spark).orderBy("id").collect()]
    assert four == ["u0009", "u0010"]


def test_feature_table_csv_reader(spark):
    from riskloom.sources.logs import read_feature_table
    folder = tempfile.mkdtemp(prefix="matrix-", dir="/tmp")
    # an invented two-row matrix with a leftover index column
    with open(os.path.join(folder, "m.csv"), "w") as fh:
        fh.write(",id,f001,f002,lable\n0,u0001,1.5,,1\n1,u0002,2,3,0\n")
    df = read_feature_table(spark, folder)
    assert df.columns == ["id", "f001", "f002", "lable"]
    rows = {r.id: r for r in df.collect()}
    assert rows["u0001"].f001 == 1.5 and rows["u0001"].f002 is None and rows["u0002"].lable == 0.0


def test_popular_apps_job_replaces_its_export(spark, sf001, tmp_path):
    for threshold in (20, 50):
        path = usage.export_popular_apps(spark, sf001, str(tmp_path), threshold)
    got = spark.read.option("header", "true").option("encoding", "GBK").csv(path)
    assert got.count() == usage.popular_apps(spark, sf001, 50).count()
