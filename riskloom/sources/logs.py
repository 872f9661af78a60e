"""Readers, validation and quarantine for the subscriber logs.

Each log is read with its fixed schema.  Validation is one column expression
that names the first failed check, so the valid rows and the quarantine are
two filters over the same scan and every input row lands in exactly one of
them.  Derived columns (day, hour, elapsed seconds, call minutes) are plain
column arithmetic computed only on valid rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.packed_time import (day_of, elapsed_minutes,
                                            elapsed_seconds, hour_of,
                                            is_packed_time)
from riskloom.sources.schemas import (MATRIX_FEATURES, MATRIX_LABEL,
                                      MATRIX_SCHEMA, ROSTER_SCHEMA, SMS_SCHEMA,
                                      USAGE_SCHEMA, VOICE_SCHEMA)

USAGE_METRICS = ("visit_cnt", "visit_dura", "up_flow", "down_flow")


# --------------------------------------------------------------------------
# raw readers
# --------------------------------------------------------------------------

def read_delimited(spark: SparkSession, path: str, schema,
                   null_text: str | None = None) -> DataFrame:
    """Tab-separated text with no header, quoting or escaping.

    ``null_text`` (``NULL`` in the logs) is read as a SQL null and empty text
    stays as it is; without it, empty text is null.  Numbers that cannot be
    read and fields missing at the end of a line are null; blank lines are
    skipped.
    """
    parts = F.split("value", "\t", -1)
    return spark.read.text(path).where("value <> ''").select(*[
        F.nullif(F.get(parts, F.lit(i)), F.lit(null_text or "")).try_cast(f.dataType).alias(f.name)
        for i, f in enumerate(schema)])


def read_table(spark: SparkSession, path: str, schema,
               fmt: str = "parquet", null_text: str | None = None) -> DataFrame:
    """Reads a log or table from Parquet (default) or tab-separated text."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt in ("tsv", "text", "csv"):
        return read_delimited(spark, path, schema, null_text)
    raise ValueError(f"unknown format {fmt!r}")


class LogTables:
    """The subscriber tables found in one folder, one file or folder per
    table (``voice``, ``sms``, ``wa``, ``subscribers``, ``risk_matrix``)."""

    def __init__(self, spark: SparkSession, base_dir: str,
                 fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        suffix = ".parquet" if self.fmt == "parquet" else ""
        return f"{self.base_dir}/{name}{suffix}"

    def voice(self) -> DataFrame:
        return read_table(self.spark, self.path("voice"), VOICE_SCHEMA, self.fmt)

    def sms(self) -> DataFrame:
        return read_table(self.spark, self.path("sms"), SMS_SCHEMA, self.fmt)

    def wa(self) -> DataFrame:
        return read_table(self.spark, self.path("wa"), USAGE_SCHEMA, self.fmt,
                          null_text="NULL")

    def subscribers(self) -> DataFrame:
        return read_table(self.spark, self.path("subscribers"), ROSTER_SCHEMA,
                          self.fmt)

    def risk_matrix(self) -> DataFrame:
        if self.fmt == "parquet":
            return self.spark.read.schema(MATRIX_SCHEMA).parquet(
                self.path("risk_matrix"))
        return read_feature_table(self.spark, self.path("risk_matrix"))


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """A comma-separated feature table with header: ``id`` stays a string,
    a leftover unnamed index column is dropped, every other column becomes a
    double."""
    raw = spark.read.option("header", "true").csv(path)
    keep = [c for c in raw.columns if c not in ("", "_c0", "Unnamed: 0")]
    return raw.select(
        *[F.col(c) if c == "id" else F.col(c).cast("double").alias(c)
          for c in keep])


# --------------------------------------------------------------------------
# calls
# --------------------------------------------------------------------------

def call_reject_reason(voice: DataFrame) -> Column:
    """Name of the first failed check of a call row, null for a valid row."""
    return (
        F.when(F.col("id").isNull(), F.lit("id"))
        .when(~is_packed_time("start_time"), F.lit("start_time"))
        .when(~is_packed_time("end_time"), F.lit("end_time"))
        .when(~F.coalesce(F.col("call_type").between(1, 5), F.lit(False)),
              F.lit("call_type"))
        .when(~F.coalesce(F.col("in_out").isin(0, 1), F.lit(False)),
              F.lit("in_out"))
    )


def load_call_log(voice: DataFrame) -> DataFrame:
    """Valid call rows with parsed day, hour, elapsed seconds and minutes.

    ``d`` is the call length in minutes, negative when the end precedes the
    start; calls crossing midnight are measured correctly because both ends
    are counted from the start of day 1.
    """
    valid = voice.where(call_reject_reason(voice).isNull())
    return valid.select(
        *[F.col(c) for c in VOICE_SCHEMA.fieldNames()],
        day_of("start_time").alias("day"),
        hour_of("start_time").alias("hour"),
        elapsed_seconds("start_time").alias("start_s"),
        elapsed_seconds("end_time").alias("end_s"),
        ((elapsed_seconds("end_time") - elapsed_seconds("start_time")) / 60.0)
        .alias("d"),
    )


def call_log_rejects(voice: DataFrame) -> DataFrame:
    """Call rows that fail validation, with the first failed check."""
    return (voice.withColumn("reason", call_reject_reason(voice))
            .where(F.col("reason").isNotNull()))


def with_call_seconds(calls: DataFrame) -> DataFrame:
    """Adds ``dur_s`` (whole seconds) and ``start_minute`` to valid calls.

    Sums are taken over whole seconds and divided once, so minute totals
    carry no accumulated rounding."""
    return calls.withColumn("dur_s", F.col("end_s") - F.col("start_s")) \
                .withColumn("start_minute", elapsed_minutes("start_time"))


# --------------------------------------------------------------------------
# messages
# --------------------------------------------------------------------------

def sms_reject_reason(sms: DataFrame) -> Column:
    return (
        F.when(F.col("id").isNull(), F.lit("id"))
        .when(~is_packed_time("start_time"), F.lit("start_time"))
        .when(~F.coalesce(F.col("in_out").isin(0, 1), F.lit(False)),
              F.lit("in_out"))
    )


def load_sms_log(sms: DataFrame) -> DataFrame:
    """Valid message rows with day, hour and elapsed seconds."""
    valid = sms.where(sms_reject_reason(sms).isNull())
    return valid.select(
        *[F.col(c) for c in SMS_SCHEMA.fieldNames()],
        day_of("start_time").alias("day"),
        hour_of("start_time").alias("hour"),
        elapsed_seconds("start_time").alias("start_s"),
    )


def sms_log_rejects(sms: DataFrame) -> DataFrame:
    return (sms.withColumn("reason", sms_reject_reason(sms))
            .where(F.col("reason").isNotNull()))


# --------------------------------------------------------------------------
# web / app usage
# --------------------------------------------------------------------------

def load_usage_log(wa: DataFrame) -> DataFrame:
    """Usage rows with at least one metric present; empty records dropped.

    Dates keep any value (also outside the period, or null)."""
    return wa.where(_has_metric()).select(*USAGE_SCHEMA.fieldNames())


def usage_log_rejects(wa: DataFrame) -> DataFrame:
    """Usage rows without any metric, set aside as empty records."""
    return wa.where(~_has_metric()).withColumn("reason", F.lit("metrics"))


def _has_metric() -> Column:
    return F.coalesce(*[F.col(m) for m in USAGE_METRICS]).isNotNull()


# --------------------------------------------------------------------------
# roster and training matrix
# --------------------------------------------------------------------------

def load_roster(subscribers: DataFrame) -> DataFrame:
    """One row per subscriber id with its label; repeated rows collapse.

    Copies of an id are identical, so ``max`` merely picks the one label;
    the aggregate is partial on the map side, so a heavily repeated id does
    not end up whole in one task."""
    return (subscribers.where(F.col("id").isNotNull())
            .groupBy("id").agg(F.max("label").cast("int").alias("label")))


def subscriber_roster(first: int = 1, last: int = 4999, width: int = 4,
                      spark: SparkSession | None = None) -> DataFrame:
    """Generated roster ``u0001`` .. ``u4999`` for logs that come without a
    subscriber list.  ``format_string`` pads without truncating wider ids."""
    spark = spark or SparkSession.getActiveSession()
    return spark.range(first, last + 1).select(
        F.format_string(f"u%0{width}d", F.col("id")).alias("id"))


def load_training_matrix(matrix: DataFrame,
                         feature_cols: list[str] | None = None,
                         label_col: str = MATRIX_LABEL) -> DataFrame:
    """Features as one ordered array of doubles (nulls as 0.0) and the label.

    Rows without a label are left out; feature values are not filtered."""
    feature_cols = feature_cols or [c for c in matrix.columns
                                    if c not in ("id", label_col)]
    return matrix.where(F.col(label_col).isNotNull()).select(
        "id",
        F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0))
                  for c in feature_cols]).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )


def matrix_feature_names(matrix: DataFrame,
                         label_col: str = MATRIX_LABEL) -> list[str]:
    return [c for c in matrix.columns if c not in ("id", label_col)]


__all__ = [
    "LogTables", "read_table", "read_delimited", "read_feature_table",
    "load_call_log", "call_log_rejects", "call_reject_reason",
    "with_call_seconds", "load_sms_log", "sms_log_rejects",
    "load_usage_log", "usage_log_rejects", "load_roster", "subscriber_roster",
    "load_training_matrix", "matrix_feature_names", "MATRIX_FEATURES",
    "USAGE_METRICS",
]
