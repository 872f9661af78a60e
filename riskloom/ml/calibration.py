"""Scores that read as probabilities."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calibrated(scored: DataFrame, learn_from: str = "split = 'validation'") -> DataFrame:
    """Adds ``calibrated``: the never falling function of ``score`` that comes closest to ``label`` on the chosen rows.

    Between two of their scores it runs straight, and beyond them it stays level.
    Rows of equal score are merged to one weighted row before the fit."""
    points = scored.where(learn_from).groupBy("score").agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("rows"))
    model = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="rows", predictionCol="calibrated").fit(points)
    return model.transform(scored).withColumn("calibrated", F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)))


def brier_score(scored: DataFrame, score: str) -> float | None:
    """Mean squared difference between a score and the label."""
    return scored.agg(F.avg(F.pow(F.col(score) - F.col("label"), 2))).first()[0]


def reliability_table(scored: DataFrame, score: str, bands: int = 10) -> DataFrame:
    """(band, rows, predicted, observed): in bands of equal width, the mean score beside the share of label 1."""
    band = F.least(F.floor(F.col(score) * bands), F.lit(bands - 1)).cast("int").alias("band")
    return scored.groupBy(band).agg(F.count(F.lit(1)).alias("rows"), F.avg(score).alias("predicted"), F.avg("label").alias("observed"))
