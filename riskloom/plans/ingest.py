"""Ingest jobs: read each raw log once, write the valid rows as a table and
set the invalid ones aside with their reason.

Valid calls are partitioned by start day, so later day-range jobs read only
the days they need (partition pruning).  Outputs go to subfolders of the
given folder and are replaced on a rerun, so a job stopped half-way and run
again leaves one copy of every row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import shared_dir
from riskloom.sources.logs import (LogTables, call_log_rejects, load_call_log, load_roster,
                                   load_sms_log, load_usage_log, read_delimited,
                                   sms_log_rejects, usage_log_rejects)
from riskloom.sources.schemas import SMS_SCHEMA, USAGE_SCHEMA, VOICE_SCHEMA
from riskloom.sources.sinks import fits_delimited, write_delimited, write_table

PERIOD_DAYS = 45


def ingest_call_log(spark: SparkSession, data_dir: str, out_dir: str,
                    fmt: str = "parquet") -> dict[str, str]:
    """Writes the valid call rows partitioned by start day, and the rejected rows with their reason."""
    voice = LogTables(spark, data_dir, fmt).voice()
    out = out_dir.rstrip("/")
    paths = {"calls": f"{out}/calls", "call_rejects": f"{out}/call_rejects"}
    write_table(load_call_log(voice), paths["calls"], partition_by=["day"])
    write_table(call_log_rejects(voice), paths["call_rejects"])
    return paths


def ingest_sms_log(spark: SparkSession, data_dir: str, out_dir: str,
                   fmt: str = "parquet") -> dict[str, str]:
    """Writes the valid message rows and the rejected rows with their reason."""
    sms = LogTables(spark, data_dir, fmt).sms()
    out = out_dir.rstrip("/")
    paths = {"messages": f"{out}/messages", "sms_rejects": f"{out}/sms_rejects"}
    write_table(load_sms_log(sms), paths["messages"])
    write_table(sms_log_rejects(sms), paths["sms_rejects"])
    return paths


def ingest_usage_log(spark: SparkSession, data_dir: str, out_dir: str,
                     fmt: str = "parquet") -> dict[str, str]:
    """Writes the usage rows that carry at least one metric, and the empty records."""
    wa = LogTables(spark, data_dir, fmt).wa()
    out = out_dir.rstrip("/")
    paths = {"usage": f"{out}/usage", "usage_rejects": f"{out}/usage_rejects"}
    write_table(load_usage_log(wa), paths["usage"])
    write_table(usage_log_rejects(wa), paths["usage_rejects"])
    return paths


def _audit(log: str, raw: DataFrame, valid: DataFrame, rejects: DataFrame,
           roster: DataFrame, day: str) -> DataFrame:
    """One row of counts for a log.  Equal rows are counted together first, then
    per subscriber, so a heavy subscriber reaches the roster join as one row.
    Every input row is written either as valid or as rejected, so their counts add
    up to those of the input, and ``raw`` only names the columns."""
    off_period = ~F.coalesce(F.col(day).between(1, PERIOD_DAYS), F.lit(False))
    per_id = (valid.groupBy(*{*raw.columns, day}).agg(F.count(F.lit(1)).alias("n"))
              .groupBy("id").agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("repeats"),
                                 F.sum(F.when(off_period, F.col("n"))).alias("off_period")))
    known = roster.select("id", F.lit(True).alias("known"))

    def total(column):
        return F.coalesce(F.sum(column), F.lit(0)).cast("long")

    return (per_id.join(known, "id", "left")
            .agg(total("n").alias("valid_cnt"), total("repeats").alias("repeat_cnt"),
                 total(F.when(F.col("known").isNull(), F.col("n"))).alias("off_roster_cnt"),
                 total("off_period").alias("off_period_cnt"))
            .withColumn("rejected_cnt", rejects.select(F.count(F.lit(1))).scalar())
            .select(F.lit(log).alias("log"), (F.col("valid_cnt") + F.col("rejected_cnt")).alias("row_cnt"),
                    "valid_cnt", "rejected_cnt", "repeat_cnt", "off_roster_cnt", "off_period_cnt"))


def ingest_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Brings in all three logs and returns an audit row for each: input, valid
    and rejected rows, and among the valid ones repeated rows, rows of ids that
    are not on the roster and rows dated outside the period.

    Writes to ``out_dir``, by default ``ingested_logs`` in the shared folder.
    The three audit rows are held by the result, so a rerun that replaces the
    written tables does not change it."""
    out = out_dir or f"{shared_dir(spark)}/ingested_logs"
    tables = LogTables(spark, data_dir, fmt)
    paths = {**ingest_call_log(spark, data_dir, out, fmt),
             **ingest_sms_log(spark, data_dir, out, fmt),
             **ingest_usage_log(spark, data_dir, out, fmt)}
    written = {name: spark.read.parquet(path) for name, path in paths.items()}
    roster = load_roster(tables.subscribers())
    audit = (_audit("voice", tables.voice(), written["calls"], written["call_rejects"], roster, "day")
             .union(_audit("sms", tables.sms(), written["messages"], written["sms_rejects"], roster, "day"))
             .union(_audit("wa", tables.wa(), written["usage"], written["usage_rejects"], roster, "date")))
    return spark.createDataFrame(audit.collect(), audit.schema)


def delimited_log_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hands the three logs on as tab-separated text and returns the rows as
    read back from it, with the name of their ``log``.

    Rows that the format cannot hold are written as tables below ``set_aside``
    instead.  Without ``out_dir`` each run has a new folder below the shared one."""
    out = out_dir or f"{shared_dir(spark)}/delimited_logs/{uuid.uuid4().hex}"
    tables = LogTables(spark, data_dir)
    back = []
    for name, rows in (("voice", tables.voice()), ("sms", tables.sms()), ("wa", tables.wa())):
        fits = fits_delimited(rows)
        write_table(rows.where(~fits), f"{out}/set_aside/{name}")
        write_delimited(rows.where(fits), f"{out}/{name}")
        back.append(read_delimited(spark, f"{out}/{name}", rows.schema, "NULL").select(F.lit(name).alias("log"), "*"))
    voice, sms, usage = back
    return voice.unionByName(sms, allowMissingColumns=True).unionByName(usage, allowMissingColumns=True)


# the same counts as SQL (DuckDB dialect) over voice, sms, wa and subscribers

def _audit_sql(log: str, valid_sql: str, columns: str, day: str) -> str:
    return f"""
SELECT '{log}' AS log, (SELECT count(*) FROM {log}) AS row_cnt, count(*) AS valid_cnt,
  (SELECT count(*) FROM {log}) - count(*) AS rejected_cnt,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT {columns} FROM ({valid_sql}))) AS repeat_cnt,
  count(CASE WHEN id NOT IN (SELECT id FROM subscribers WHERE id IS NOT NULL) THEN 1 END) AS off_roster_cnt,
  count(CASE WHEN {day} IS NULL OR {day} NOT BETWEEN 1 AND {PERIOD_DAYS} THEN 1 END) AS off_period_cnt
FROM ({valid_sql})"""


def _ingest_logs_sql() -> str:
    from riskloom.plans.calls import VALID_CALLS_SQL
    from riskloom.plans.messages import VALID_SMS_SQL
    from riskloom.plans.usage import USAGE_ROWS_SQL
    return " UNION ALL ".join([
        _audit_sql("voice", VALID_CALLS_SQL, ", ".join(VOICE_SCHEMA.fieldNames()), "day"),
        _audit_sql("sms", VALID_SMS_SQL, ", ".join(SMS_SCHEMA.fieldNames()), "day"),
        _audit_sql("wa", USAGE_ROWS_SQL, ", ".join(USAGE_SCHEMA.fieldNames()), "date")])


INGEST_LOGS_SQL = _ingest_logs_sql()


def _delimited_sql(log: str, schema) -> str:
    texts = [f.name for f in schema if f.dataType.simpleString() == "string"]
    fits = " AND ".join(f"coalesce({c} <> 'NULL' AND NOT regexp_matches({c}, '[\\t\\n\\r]'), true)" for c in texts)
    return f"SELECT '{log}' AS log, * FROM {log} WHERE {fits}"


DELIMITED_LOG_SQL = " UNION ALL BY NAME ".join([
    _delimited_sql("voice", VOICE_SCHEMA), _delimited_sql("sms", SMS_SCHEMA), _delimited_sql("wa", USAGE_SCHEMA)])
