"""Shards of bounded size by extendible hashing.

A directory is indexed by the first bits of a hash of each row's key.  All rows
start in one bucket; only a bucket above the byte limit is split, on one more
bit, until every bucket fits.  A bucket's name is its bits, so rows keep their
shard when other buckets split.

The splits follow from one histogram of bytes by hash prefix, fine enough for
buckets of even size; where a cell of it is still too large, that cell alone is
refined by further bits of the hash.

Defined results for odd rows: null keys hash like a value; a null text has size
0; a single row above the limit has a shard of its own; rows that share a key,
which no bit can part, are dealt into numbered parts of that shard; an empty
table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.llm.staging import staged

#: Bits of the hash.
HASH_BITS = 64


def hash_bits(key: list[str]) -> Column:
    """The hash of a row's key as a string of 64 binary digits."""
    return F.lpad(F.conv(F.hex(F.xxhash64(*key)), 16, 2), HASH_BITS, "0")


def split_buckets(sizes: DataFrame, known: int, depth: int, limit: int) -> DataFrame:
    """The directory at ``depth`` bits: (cell, shard) for every cell whose bytes fit in some bucket.

    ``sizes`` has (bits, bytes) for each key.  A cell's shard is its shortest
    prefix, of at least ``known`` bits, whose keys together fit ``limit``.
    """
    cells = sizes.groupBy(F.substring("bits", 1, depth).alias("cell")).agg(F.sum("bytes").alias("bytes"))
    levels = cells.withColumn("length", F.explode(F.sequence(F.lit(known), F.lit(depth)))) \
        .withColumn("prefix", F.expr("left(cell, length)"))
    fits = levels.groupBy("prefix").agg(F.sum("bytes").alias("total")).where(F.col("total") <= limit)
    return levels.join(fits, "prefix").groupBy("cell").agg(F.min_by("prefix", "length").alias("shard"))


def assign_shards(docs: DataFrame, key: list[str], size: Column, limit: int) -> DataFrame:
    """``docs`` with two more columns: ``row_bytes`` and ``shard``, the bits that name its bucket.

    If everything fits, the one shard's name is the empty string.  No shard has
    more than ``limit`` bytes, except those of a single larger row.
    """
    rows = docs.select(F.struct("*").alias("row"), hash_bits(key).alias("bits"),
                       F.coalesce(size, F.lit(0)).cast("long").alias("bytes"), F.lit(None).cast("string").alias("shard"))
    sizes = staged(rows.groupBy("bits").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n")), "shard_sizes")
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    step = 4 + max(0, math.ceil(math.log2(max(1, total / limit))))
    depth = 0
    while depth < HASH_BITS:
        known, depth = depth, min(HASH_BITS, depth + step)
        cell = F.substring("bits", 1, depth)
        directory = staged(split_buckets(sizes, known, depth, limit), f"shard_directory_{depth}") \
            .withColumnRenamed("shard", "_bucket")
        rows = rows.withColumn("cell", cell).join(directory, "cell", "left").select(
            "row", "bits", "bytes", F.coalesce("shard", "_bucket").alias("shard"))
        sizes = sizes.withColumn("cell", cell).join(directory, "cell", "left_anti").drop("cell")
        if sizes.groupBy(cell).count().where("count > 1").isEmpty():
            break  # what is left are single keys above the limit, which no bit can split
    if not sizes.where("n > 1").isEmpty():
        before = F.sum("bytes").over(Window.partitionBy("bits").orderBy("bytes").rowsBetween(Window.unboundedPreceding, -1))
        # small rows fill half a part before the last of them begins; each larger one has a part of its own
        large = F.when(F.col("bytes") > limit / 2, "large")
        packed = rows.where("shard IS NULL").withColumn("shard", F.concat_ws(
            "-", "bits", F.floor(2 * F.coalesce(before, F.lit(0)) / limit), large))
        rows = rows.where("shard IS NOT NULL").unionByName(packed)
    return rows.select("row.*", F.col("bytes").alias("row_bytes"), F.coalesce("shard", "bits").alias("shard"))
