"""Writers for feature tables, matrices and quarantines.

Every writer replaces its target (``mode("overwrite")``): the output is
committed by Spark's file commit protocol, so rerunning a job after a stop
replaces the earlier attempt instead of adding rows to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Writes the table; with ``partition_by`` the rows of one folder are first
    brought together (large folders in several parts), so that tasks do not
    each leave a small file in every folder."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Writes the table as Parquet and returns it as read back."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _held(name: str, encoding: str) -> Column:
    """The column, or an error that shows the value which ``encoding`` cannot hold."""
    text = F.col(f"`{name}`")
    back = F.decode(F.encode(text, encoding), encoding)
    return F.when(back.eqNullSafe(text), text).otherwise(
        F.raise_error(F.concat(F.lit(f"{encoding} cannot hold this value of {name}: "), text)))


def write_csv(df: DataFrame, path: str, header: bool = True,
              encoding: str = "UTF-8") -> None:
    """CSV with header.  Encodings other than UTF-8 (GBK for spreadsheet
    users) need ``spark.sql.legacy.javaCharsets``, which is switched on for
    the time of writing; text that the encoding cannot hold stops the job.
    White space around values is kept."""
    settings, name = df.sparkSession.conf, "spark.sql.legacy.javaCharsets"
    before = settings.get(name)
    if encoding.upper() not in ("UTF-8", "UTF8"):
        settings.set(name, "true")
        df = df.withColumns({c: _held(c, encoding) for c, kind in df.dtypes if kind == "string"})
    try:
        _write_csv(df, path, header, encoding)
    finally:
        settings.set(name, before)


def _write_csv(df: DataFrame, path: str, header: bool, encoding: str) -> None:
    (df.write.mode("overwrite").option("header", str(header).lower())
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("encoding", encoding).csv(path))


def write_gbk_csv(df: DataFrame, path: str) -> None:
    write_csv(df, path, header=True, encoding="GBK")


def fits_delimited(df: DataFrame, null_text: str = "NULL") -> Column:
    """Whether tab-separated lines can hold a row: none of its texts has a tab
    or line end, or equals the text that stands for null."""
    fits = F.lit(True)
    for name, kind in df.dtypes:
        if kind == "string":
            lost = F.col(name).rlike(r"[\t\n\r]") | (F.col(name) == null_text)
            fits = fits & ~F.coalesce(lost, F.lit(False))
    return fits


def write_delimited(df: DataFrame, path: str, null_text: str = "NULL") -> None:
    """Tab-separated text with no header, quoting or escaping, as the logs
    arrive; rows must pass :func:`fits_delimited`."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in df.columns]
    df.select(F.concat_ws("\t", *fields).alias("value")).write.mode("overwrite").text(path)
