"""Exact and binned ROC measures as distributed DataFrame jobs.

Exact ROC points and AUC need, for every distinct score, the number of
positives and negatives with a lower score - a running sum in score order.
A running sum over a window with no partition key runs in one task, so the
scores are first cut into approximately equal-frequency buckets (bounds from
``percentile_approx``, at most ``buckets - 1`` per group): bucket totals give
each bucket's offset (a window over at most ``buckets`` rows per group), and
the running sum inside a bucket is a window partitioned by bucket.  Ties
count one half throughout.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256
_ACCURACY = 10_000


def _grouped(df: DataFrame, groups: list[str]) -> tuple[DataFrame, list[str]]:
    if groups:
        return df, list(groups)
    return df.withColumn("_all", F.lit(0)), ["_all"]


def _bucketed(df: DataFrame, score: str, groups: list[str], buckets: int) -> DataFrame:
    """Adds ``_bucket``: how many of the group's quantile bounds lie below
    the score (monotone in the score).  The bounds are quantiles of the rows
    given: of distinct scores for exact measures, of all rows for bins."""
    if buckets <= 1:
        return df.withColumn("_bucket", F.lit(0))
    qs = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*groups).agg(
        F.percentile_approx(F.col(score), qs, _ACCURACY).alias("_bounds"))
    # one array of at most buckets - 1 doubles per group: bounded, broadcast
    tagged = df.join(F.broadcast(bounds), groups)
    return tagged.withColumn("_bucket", _rank_in_bounds("_bounds", score, buckets - 1)) \
                 .drop("_bounds")


def with_score_buckets(df: DataFrame, score: str, groups: list[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Adds ``_bucket``, a number that never falls as the score rises and is equal for equal scores.

    Bounds are quantiles of the rows."""
    return _bucketed(df, score, groups, buckets)


def _rank_in_bounds(bounds: str, score: str, n: int):
    """Number of the sorted ``bounds`` strictly below ``score``, found by
    binary search: ceil(log2(n + 1)) halving steps instead of n comparisons
    per row, all inside one JVM-side ``aggregate``."""
    steps = max(1, math.ceil(math.log2(n + 1)) + 1)
    return F.expr(
        f"aggregate(sequence(1, {steps}), named_struct('lo', 0, 'hi', size({bounds})), "
        f"(acc, i) -> IF(acc.lo < acc.hi, "
        f"IF(element_at({bounds}, CAST((acc.lo + acc.hi) DIV 2 AS INT) + 1) < `{score}`, "
        f"named_struct('lo', CAST((acc.lo + acc.hi) DIV 2 AS INT) + 1, 'hi', acc.hi), "
        f"named_struct('lo', acc.lo, 'hi', CAST((acc.lo + acc.hi) DIV 2 AS INT))), acc), "
        f"acc -> acc.lo)")


def score_counts(df: DataFrame, score: str, label: str,
                 groups: list[str] | None = None,
                 buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row per (groups, distinct score) with ``pos``/``neg`` at that
    score, ``pos_below``/``neg_below`` strictly below it and the group
    totals ``P``/``N``.  Rows with a null score are left out."""
    df, groups = _grouped(df.where(F.col(score).isNotNull()), list(groups or []))
    agg = df.groupBy(*groups, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"))
    tagged = _bucketed(agg, score, groups, buckets)
    btot = tagged.groupBy(*groups, "_bucket").agg(
        F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    before = (Window.partitionBy(*groups).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy(*groups)
    offsets = btot.select(
        *groups, "_bucket",
        F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_pos_off"),
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_neg_off"),
        F.sum("_bp").over(whole).alias("P"),
        F.sum("_bn").over(whole).alias("N"))
    # at most (number of groups) * buckets rows: bounded, broadcast
    joined = tagged.join(F.broadcast(offsets), groups + ["_bucket"])
    inside = (Window.partitionBy(*groups, "_bucket").orderBy(score)
              .rowsBetween(Window.unboundedPreceding, -1))
    out = joined.select(
        *groups, score, "pos", "neg", "P", "N",
        (F.col("_pos_off") + F.coalesce(F.sum("pos").over(inside), F.lit(0))).alias("pos_below"),
        (F.col("_neg_off") + F.coalesce(F.sum("neg").over(inside), F.lit(0))).alias("neg_below"))
    return out.drop("_all") if groups == ["_all"] else out


def exact_auc(df: DataFrame, score: str, label: str,
              groups: list[str] | None = None,
              buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Area under the ROC curve per group: the share of (positive, negative)
    pairs where the positive scores higher, ties one half; null when a class
    is absent.  Also returns ``n``, the rows with a score."""
    groups = list(groups or [])
    counts = score_counts(df, score, label, groups, buckets)
    pairs = F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))
    res = counts.groupBy(*groups).agg(
        F.sum(pairs).alias("_wins"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    return res.select(
        *groups, (F.col("P") + F.col("N")).cast("bigint").alias("n"),
        F.when((F.col("P") > 0) & (F.col("N") > 0),
               F.col("_wins") / (F.col("P") * F.col("N"))).alias("auc"))


def roc_curve(df: DataFrame, score: str, label: str,
              buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score: shares of negatives
    and positives scoring at least the threshold."""
    c = score_counts(df, score, label, None, buckets)
    return c.select(
        F.col(score).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, (F.col("N") - F.col("neg_below")) / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, (F.col("P") - F.col("pos_below")) / F.col("P")).alias("tpr"))


def binned_auc(df: DataFrame, score: str, label: str, bins: int = 1000) -> DataFrame:
    """AUC from scores grouped into at most ``bins`` equal-frequency bins
    (pairs inside one bin count one half).  One row: n, auc."""
    rows, groups = _grouped(df.where(F.col(score).isNotNull()), [])
    tagged = _bucketed(rows, score, groups, bins)
    per_bin = tagged.groupBy("_bucket").agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"))
    # at most `bins` rows: the ordered window over them is small
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    c = per_bin.select("pos", "neg", F.coalesce(F.sum("neg").over(before), F.lit(0)).alias("nb"))
    res = c.agg(F.sum(F.col("pos") * (F.col("nb") + 0.5 * F.col("neg"))).alias("w"),
                F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return res.select(
        F.coalesce(F.col("P") + F.col("N"), F.lit(0)).cast("bigint").alias("n"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("w") / (F.col("P") * F.col("N"))).alias("auc"))


def confusion_report(df: DataFrame, label: str, prediction: str,
                     groups: list[str] | None = None) -> DataFrame:
    """Confusion counts and the measures derived from them, one row per group.
    Divisions by zero give null; the F1 of such a class counts 0."""
    groups = list(groups or [])
    y, p = F.col(label), F.col(prediction)
    counts = df.groupBy(*groups).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"))
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    p1, r1 = F.try_divide(tp, tp + fp), F.try_divide(tp, tp + fn)
    p0, r0 = F.try_divide(tn, tn + fn), F.try_divide(tn, tn + fp)

    def f1(p_, r_):
        return F.coalesce(F.try_divide(2 * p_ * r_, p_ + r_), F.lit(0.0))

    n = tp + fp + tn + fn
    return counts.select(
        *groups, "tp", "fp", "tn", "fn",
        p1.alias("precision_1"), r1.alias("recall_1"),
        p0.alias("precision_0"), r0.alias("recall_0"),
        F.try_divide(tp + tn, n).alias("accuracy"),
        F.try_divide(f1(p1, r1) * (tp + fn) + f1(p0, r0) * (tn + fp), n).alias("weighted_f1"),
        ((r1 + r0) / 2).alias("auc_hard"))


def classification_report(df: DataFrame, score: str, label: str,
                          threshold: float = 0.5,
                          prediction: str | None = None,
                          groups: list[str] | None = None) -> DataFrame:
    """Measures of hard predictions (score above ``threshold`` unless a
    prediction column is given) plus the exact AUC of the scores, one row per group."""
    rows = df.where(F.col(score).isNotNull())
    if prediction is None:
        rows = rows.withColumn("_pred", (F.col(score) > threshold).cast("int"))
        prediction = "_pred"
    rep = confusion_report(rows, label, prediction, groups)
    if groups:
        return rep.join(exact_auc(rows, score, label, groups).drop("n"), groups)
    auc = exact_auc(rows, score, label).select(F.lit(1).alias("_one"), "auc")
    # both sides hold exactly one row; joined on a constant key
    return (rep.withColumn("_one", F.lit(1))
            .join(F.broadcast(auc), "_one").drop("_one"))


def univariate_feature_auc(matrix: DataFrame, features: list[str],
                           label: str = "lable") -> DataFrame:
    """AUC of every raw feature as a score for the label, over the rows
    where that feature is present; a feature without values has n = 0."""
    long = matrix.unpivot([label], features, "feature", "value")
    names = matrix.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(exact_auc(long, "value", label, ["feature"]), "feature", "left") \
        .select("feature", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "auc")


def auc_value(df: DataFrame, score: str = "score", label: str = "label") -> float | None:
    """The exact AUC as a Python number (one aggregated row)."""
    row = exact_auc(df, score, label).first()
    return None if row is None else row["auc"]
