"""Feature importance from a small forest, and selection by a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.ml.data import select_indices
from riskloom.ml.models import fit_probabilistic, random_forest

IMPORTANCE_THRESHOLD = 0.004


def feature_importance(spark: SparkSession, train: DataFrame, names: list[str],
                       num_trees: int = 4, max_depth: int = 10, seed: int = 0) -> DataFrame:
    """(rank, feature, importance): the forest's mean impurity decrease,
    normalised to sum to 1; rank 1 is the largest, ties by name.  The
    importances are a model attribute of one value per feature."""
    trained = fit_probabilistic(random_forest(num_trees, max_depth, seed), train)
    imp = trained.model.featureImportances.toArray().tolist()
    rows = [(n, float(v)) for n, v in zip(names, imp)]
    df = spark.createDataFrame(rows, T.StructType([
        T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())]))
    # one row per feature: the ordered window is small by construction
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return df.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")


def select_features(spark: SparkSession, rows: DataFrame, names: list[str],
                    threshold: float = IMPORTANCE_THRESHOLD, num_trees: int = 4,
                    max_depth: int = 10, seed: int = 0):
    """Features with importance of at least ``threshold`` (sorted by rank)
    and the forest refitted on them (None when nothing is kept).

    Returns (kept features DataFrame, refitted model or None, rows restricted
    to the kept features)."""
    train = rows.where(F.col("split") == "train")
    ranked = feature_importance(spark, train, names, num_trees, max_depth, seed)
    kept = ranked.where(F.col("importance") >= threshold).orderBy("rank")
    # at most one name per matrix column comes back to the driver
    kept_names = [r["feature"] for r in kept.select("feature").collect()]
    if not kept_names:
        return kept.select("feature", "importance"), None, None
    idx = [names.index(n) for n in kept_names]
    narrowed = select_indices(rows, idx)
    model = fit_probabilistic(random_forest(num_trees, max_depth, seed),
                              narrowed.where(F.col("split") == "train"))
    return kept.select("feature", "importance"), model, narrowed
