"""How sure an AUC is: the spread over resampled rows, all replicates in one pass.

In a replicate each row counts k times, with k drawn from a Poisson distribution of
mean 1, which stands for drawing as many rows with replacement.  k follows from
the row's id, the replicate and a seed alone, so all models share the draws and the
order of rows does not matter.

Scores are cut into buckets as for the exact AUC.  A task ranks the rows of its
bucket once and counts, for all replicates together, positives, negatives and pairs won;
sums over the buckets below complete the pairs.
"""

from __future__ import annotations

from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.ml.metrics import exact_auc, with_score_buckets

#: Replicates whose weights are held at once.
TOGETHER = 50
#: Chances of at most 0, 1, 2, ... draws.
POISSON = np.cumsum([np.exp(-1) / factorial(k) for k in range(18)])


def mixed(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """A 64-bit number for each pair, as if drawn at random but always the same."""
    with np.errstate(over="ignore"):
        x = ids.astype(np.uint64)[:, None] + (others.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
        return x ^ (x >> np.uint64(31))


def draws(ids: np.ndarray, replicates: np.ndarray) -> np.ndarray:
    """How often each row (a 64-bit number) counts in each replicate."""
    chance = (mixed(ids, replicates) >> np.uint64(11)) * 2.0**-53
    found = np.zeros(chance.shape, np.int64)
    for bound in POISSON:  # a handful of comparisons are faster than a search for each number
        above = chance >= bound
        if not above.any():
            break
        found += above
    return found


def _bucket_counts(replicates: int):
    def count(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("score", kind="stable")
        positive = rows["label"].to_numpy() == 1
        first = np.flatnonzero(np.diff(rows["score"].to_numpy(), prepend=np.nan) != 0)  # where each score begins
        out = []
        for at in range(0, replicates, TOGETHER):
            numbers = np.arange(at, min(at + TOGETHER, replicates))
            weights = draws(rows["code"].to_numpy().view(np.uint64), numbers)
            pos = np.add.reduceat(np.where(positive[:, None], weights, 0), first, axis=0)
            neg = np.add.reduceat(np.where(positive[:, None], 0, weights), first, axis=0)
            below = np.cumsum(neg, axis=0) - neg
            out.append(pd.DataFrame({"replicate": numbers, "pos": pos.sum(axis=0), "neg": neg.sum(axis=0), "won": (pos * (below + neg / 2)).sum(axis=0)}))
        return pd.concat(out).assign(model=rows["model"].iloc[0], bucket=rows["_bucket"].iloc[0])
    return count


def auc_intervals(scored: DataFrame, replicates: int = 1000, seed: int = 0, level: float = 0.95) -> DataFrame:
    """(model, auc, lower, upper) for rows (id, model, label, score).

    The bounds are quantiles over the replicates that hold both classes; all three
    are null for a model whose rows lack one."""
    rows = with_score_buckets(scored.where("score IS NOT NULL AND label IS NOT NULL").withColumn("code", F.xxhash64(F.lit(seed), "id")), "score", ["model"])
    parts = rows.groupBy("model", "_bucket").applyInPandas(_bucket_counts(replicates),
                                                           "replicate int, pos long, neg long, won double, model string, bucket int")
    earlier = Window.partitionBy("model", "replicate").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    pairs = parts.withColumn("won", F.col("won") + F.col("pos") * F.coalesce(F.sum("neg").over(earlier), F.lit(0)))
    areas = pairs.groupBy("model", "replicate").agg(F.try_divide(F.sum("won"), F.sum("pos") * F.sum("neg")).alias("area"))
    bounds = areas.groupBy("model").agg(F.percentile("area", [(1 - level) / 2, (1 + level) / 2]).alias("q"))
    whole = exact_auc(scored, "score", "label", ["model"])
    return whole.join(bounds, "model", "left").select(
        "model", "auc", F.when(F.col("auc").isNotNull(), F.col("q")[0]).alias("lower"), F.when(F.col("auc").isNotNull(), F.col("q")[1]).alias("upper"))
