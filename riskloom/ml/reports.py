"""Measures that model jobs report, such as validation AUCs.

Each is logged and, where the session has a shared folder, added to a small
table there, so that runs can be compared later.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import shared_dir

log = logging.getLogger("riskloom")

SCHEMA = "job string, measure string, value double"


def report(spark: SparkSession, job: str, measures: dict[str, float | None]) -> None:
    """Logs the measures of a job and adds them to the table of measures."""
    log.info("%s: %s", job, measures)
    try:
        path = f"{shared_dir(spark)}/measures"
    except RuntimeError:  # no shared folder is set
        return
    # as literals, which need no Python process on an executor
    rows = [F.struct(F.lit(job).alias("job"), F.lit(name).alias("measure"), F.lit(None if value is None else float(value)).cast("double").alias("value"))
            for name, value in measures.items()]
    (spark.range(1).coalesce(1).select(F.inline(F.array(*rows))).withColumn("reported_at", F.current_timestamp())
     .write.mode("append").parquet(path))


def reported_measures(spark: SparkSession) -> DataFrame:
    """(job, measure, value, reported_at) of all runs that share the session's folder."""
    return spark.read.schema(f"{SCHEMA}, reported_at timestamp").parquet(f"{shared_dir(spark)}/measures")
