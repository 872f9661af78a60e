"""Mixing sources to target weights with exact quotas.

Each source's documents are dealt into blocks by a seeded hash.  A source that
is to give more than it has gives every block once and then some again, at most
``max_repeats`` times.  The quota of blocks of every source is split among the
output shards by a tree: at each node a multivariate hypergeometric draw decides
how many of each source's blocks go left, so every shard gets a random share of
each source while the totals stay exact.  The shards then take disjoint ranges
of the blocks in their permuted order and shuffle their own rows.

Everything follows from the seed and the rows: reruns agree.

Defined results for odd rows: a null source is a source of its own, ordered
last; a null or empty text has size 0 and is in every copy of its source's mix
that is complete; repeated rows are separate rows; a row without an id is not
drawn; an empty table mixes to nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.llm.staging import staged


#: Blocks of a source whose shards are looked up together.
RUN = 1024


def count_words(text: Column) -> Column:
    """Words separated by spaces and the ASCII controls 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \x09-\x0D]+")), F.lit(0)).cast("long")


def fill_targets(sizes: dict, weights: dict, total: float, max_repeats: float) -> dict:
    """Share ``total`` by weight, no source above ``max_repeats`` times its size.

    What a full source cannot take is shared again among the others.
    """
    out, rest = {}, {s: w for s, w in weights.items() if sizes[s] > 0}
    while rest:
        left = total - sum(out.values())
        share = left / sum(rest.values())
        full = [s for s, w in rest.items() if share * w > max_repeats * sizes[s]]
        for s in full or list(rest):
            out[s] = float(max_repeats * sizes[s]) if full else share * rest[s]
            del rest[s]
    return {s: out.get(s, 0.0) for s in sizes}


def split_quotas(quotas: list[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows), by recursive hypergeometric splits."""
    out = np.zeros((shards, len(quotas)), np.int64)
    stack = [(0, shards, np.array(quotas, np.int64))]
    while stack:
        low, high, have = stack.pop()
        if high - low == 1:
            out[low] = have
            continue
        middle = (low + high) // 2
        draws = int(have.sum()) * (middle - low) // (high - low)
        rng = np.random.default_rng([seed, low, high])
        left = rng.multivariate_hypergeometric(have, draws, method="marginals") if have.sum() else have
        stack += [(low, middle, left), (middle, high, have - left)]
    return out


def permuted_before(rows: DataFrame, place: Column, tie: list[str], value: Column, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all earlier rows of the same source ``no``, in the order of a hash ``place``.

    Each of 4,096 ranges of the hash is summed on its own, and what lies before it is added.
    """
    rows = rows.withColumn("_place", place).withColumn("_range", F.shiftright("_place", 52))
    earlier = Window.partitionBy("no").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("no", "_range").orderBy("_place", *tie).rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("no", "_range").agg(F.sum(value).alias("_sum")).select("no", "_range", F.sum("_sum").over(earlier).alias("_earlier"))
    return rows.join(ranges, ["no", "_range"]).withColumn(
        name, F.coalesce("_earlier", F.lit(0)) + F.coalesce(F.sum(value).over(within), F.lit(0))).drop("_place", "_range", "_earlier")


def mix_sources(docs: DataFrame, weights: list[float], factor: float = 1.5, max_repeats: int = 2,
                block_words: int = 100_000, shard_words: int = 50_000_000, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``docs`` (doc_id, text, source): (sized, drawn).

    ``weights`` repeat over the sources in code point order; together they give
    ``factor`` times all words.  ``sized`` has every row with its size, its
    source's size and target.  ``drawn`` has a row for each copy in the mix:
    doc_id, ``copy``, ``taken`` (words; the last document of a source may give
    only its beginning), ``shard`` and ``place``, the order within the shard.
    The driver handles a few numbers per source; documents are never gathered.
    """
    sized = staged(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "mix_sizes")
    names = [(r.source, r.n, r.size) for r in sized.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("size")).collect()]
    names.sort(key=lambda r: (r[0] is None, r[0] or ""))
    sizes = {i: int(size) for i, (_, _, size) in enumerate(names)}
    targets = fill_targets(sizes, {i: weights[i % len(weights)] for i in sizes}, factor * sum(sizes.values()), max_repeats)
    spark = docs.sparkSession
    plan = spark.createDataFrame([(i, names[i][0], sizes[i], targets[i], 1 + sizes[i] // block_words) for i in sizes],
                                 "no int, source string, source_size long, target double, n_blocks long")
    sized = sized.join(F.broadcast(plan), sized.source.eqNullSafe(plan.source)).drop(plan.source)  # a row per source

    # Words before each block and each row of its source, in permuted order.
    blocks_of = sized.withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("n_blocks")))
    blocks = staged(blocks_of.groupBy("no", "source_size", "target", "block").agg(F.sum("size").alias("words")), "mix_blocks")
    ordered = permuted_before(blocks, F.xxhash64(F.lit(seed + 1), "no", "block"), ["block"], F.col("words"), "before")
    copies = ordered.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))).withColumn(
        "left", F.round("target").cast("long") - F.col("copy") * F.col("source_size") - F.col("before")).where("left > 0")

    # Quotas of drawn blocks, split among the shards; ranks say which blocks a shard takes.
    ranked = staged(permuted_before(copies.select("no", "block", "copy", "left"), F.xxhash64(F.lit(seed + 2), "no", "block", "copy"),
                                    ["block", "copy"], F.lit(1), "rank"), "mix_draws")
    quotas = {r.no: r.n for r in ranked.groupBy("no").agg(F.count("*").alias("n")).collect()}
    shards = max(1, round(sum(targets.values()) / shard_words))
    ranges = spark.range(1).select(F.lit(0).alias("seed")).mapInPandas(
        _shard_ranges([quotas.get(i, 0) for i in sizes], shards, seed), "no int, shard int, low long, high long")
    # ranks and the shards' ranges meet in runs of fixed length
    runs = ranges.withColumn("run", F.explode(F.sequence(F.floor(F.col("low") / RUN), F.floor((F.col("high") - 1) / RUN))))
    placed = ranked.withColumn("run", F.floor(F.col("rank") / RUN)).join(runs, ["no", "run"]) \
        .where("rank >= low AND rank < high").select("no", "block", "copy", "left", "shard")

    within = Window.partitionBy("no", "block").orderBy(F.xxhash64(F.lit(seed + 3), "doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = blocks_of.select("no", "block", "doc_id", "size", F.coalesce(F.sum("size").over(within), F.lit(0)).alias("offset"))
    drawn = rows.join(placed, ["no", "block"]).withColumn("taken", F.least("size", F.col("left") - F.col("offset"))) \
        .where("left > offset").select("doc_id", "copy", "taken", "shard", F.xxhash64(F.lit(seed + 4), "doc_id", "copy").alias("place"))
    return sized.select("doc_id", "size", "source_size", "target"), drawn


def _shard_ranges(quotas: list[int], shards: int, seed: int):
    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _ in batches:
            ends = np.cumsum(np.vstack([np.zeros(len(quotas), np.int64), split_quotas(quotas, shards, seed)]), axis=0)
            for k in range(shards):
                yield pd.DataFrame({"no": np.arange(len(quotas)), "shard": k, "low": ends[k], "high": ends[k + 1]}).query("high > low")
    return ranges
