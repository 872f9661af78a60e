"""Near-duplicate documents by DartMinHash signatures and banded joining.

A text is the weighted set of its word shingles, each weighing its number of
occurrences.  Hashed darts are thrown into the region that each element's weight
covers; the dart of lowest rank in each coordinate is kept.  Two texts agree in
a coordinate with a probability equal to their weighted Jaccard similarity, and
a signature costs time in proportion to the text, not to the coordinates.

Texts whose signatures agree in a whole band are candidates.  Copies are
joined first, by hash, so that bands hold different texts only.  In each bucket
candidates are compared with its three most connected members instead of with
each other.  Members of larger buckets that this has not united meet again by
their rarest elements, which similar texts must share, if they can have enough in
common; so no similar pair of a bucket stays apart, and few others are compared.
Every link rests on the exact similarity of the two texts.

Defined results for odd rows: null texts are documents without copies; texts
with no word are copies only of equal texts; texts shorter than a shingle are
compared whole; repeated rows and rows that share an id are in one class.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.llm.hashing import U64, mixed, shingles
from riskloom.llm.staging import staged

#: Words in a shingle, bands of a signature, coordinates in a band, least similarity.
SHINGLE, BANDS, ROWS, SIMILARITY = 5, 20, 5, 0.8
#: Members of a bucket that the others are compared with.
HUBS = 3
#: Parts in which a large group is counted, and documents in a part when they meet their hubs.
PARTS, PART_ROWS = 64, 1024
#: Characters of text whose signatures are computed together.
CHUNK_CHARS = 1 << 20


def elements(texts: list[str], size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of each text's shingles, the n-th copy of a shingle as an element of its own.

    Plain Jaccard similarity of these sets is the weighted similarity of the shingles.
    """
    owner, codes = shingles(texts, size)
    order = np.lexsort((codes, owner))
    owner, codes = owner[order], codes[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(codes)), 0))
    return owner, mixed(codes + (np.arange(len(codes)) - first).astype(U64) * U64(0xD6E8FEB86659FD93))


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> U64(11)).astype(np.float64) * 2.0**-53


def signatures(owner: np.ndarray, codes: np.ndarray, texts: int, coordinates: int = BANDS * ROWS) -> np.ndarray:
    """The earliest dart of each text (rows) in each coordinate (columns); 0 for texts without elements.

    Ranks are thrown in intervals, [0, 1/8), [1/8, 1/4), [1/4, 1/2) and so on, with one
    dart per unit of rank and element on average; texts take part until each of
    their coordinates is hit, so later darts could not come first.
    """
    best = np.zeros(texts * coordinates, U64)
    low, width, level = 0.0, 0.125, 0
    while len(owner):
        seeds = mixed(codes ^ U64(0xA0761D6478BD642F * (level + 1) & (1 << 64) - 1))
        chance, sure = _unit(seeds), np.exp(-width)  # the number of darts is a Poisson draw
        darts, term, below = np.zeros(len(codes), np.int64), sure, sure
        for n in range(1, 100):  # a width of at most 16 leaves no chance for more
            if not (more := chance >= below).any():
                break
            darts += more
            term *= width / n
            below += term
        source = np.repeat(np.arange(len(codes)), darts)
        number = np.arange(len(source)) - np.repeat(np.cumsum(darts) - darts, darts)
        ids = mixed(seeds[source] + (number + 1).astype(U64) * U64(0x9FB21C651E98DF25))
        place = owner[source] * coordinates + (mixed(ids) % U64(coordinates)).astype(np.int64)
        rank = low + width * _unit(ids)
        order = np.lexsort((rank, place))
        place, at = np.unique(place[order], return_index=True)
        free = best[place] == 0
        best[place[free]] = np.maximum(ids[order][at][free], U64(1))
        low, width, level = low + width, min(16.0, low + width), level + 1
        open_texts = (best.reshape(texts, coordinates) == 0).any(axis=1)
        keep = open_texts[owner]
        owner, codes = owner[keep], codes[keep]
    return best.reshape(texts, coordinates)


def _chunks(texts: pd.Series):
    start, size = 0, 0
    values = [t or "" for t in texts]
    for i, text in enumerate(values):
        size += len(text)
        if size >= CHUNK_CHARS or i == len(values) - 1:
            yield values[start : i + 1]
            start, size = i + 1, 0


def _band_codes(texts: pd.Series) -> pd.Series:
    out = []
    for part in _chunks(texts):
        owner, codes = elements(part)
        found = signatures(owner, codes, len(part)).reshape(len(part), BANDS, ROWS)
        code = np.zeros((len(part), BANDS), U64)
        for i in range(ROWS):
            code = mixed(code + found[:, :, i])
        some = np.isin(np.arange(len(part)), owner)
        out += [c if s else c[:0] for c, s in zip(code.view(np.int64), some)]
    return pd.Series(out, dtype=object)


def _element_codes(texts: pd.Series) -> pd.Series:
    out = []
    for part in _chunks(texts):
        owner, codes = elements(part)
        cuts = np.searchsorted(owner, np.arange(len(part) + 1))
        codes = codes.view(np.int64)
        out += [np.sort(codes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    return pd.Series(out, dtype=object)


def _similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    def one(x: np.ndarray, y: np.ndarray) -> float:
        both = np.concatenate([x, y])
        both.sort()
        shared = int((both[1:] == both[:-1]).sum())
        return shared / max(1, len(both) - shared)
    return pd.Series([one(x, y) for x, y in zip(a, b)], dtype=float)


def connected(edges: DataFrame, name: str) -> DataFrame:
    """(node, label): the smallest node of each component of ``edges`` (a, b), by label passing with shortcuts."""
    both = staged(edges.select("a", "b").union(edges.select("b", "a")).distinct(), f"{name}_edges")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("label")), f"{name}_0")
    step = 0
    while True:
        step += 1
        heard = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("heard"))
        better = labels.join(heard, labels.node == heard.a).select("node", F.col("label").alias("old"), F.least("label", "heard").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        new = staged(better.join(jump, "label").select("node", "old", F.least("label", "next").alias("label")), f"{name}_{step}")
        labels = new.select("node", "label")
        if new.where("old <> label").isEmpty():
            return labels


def thinned(links: DataFrame) -> DataFrame:
    """Fewer links (doc, hub) with the same components.

    Each document keeps the link to its smallest hub; its other hubs are linked to
    that one instead, and such links are the same for most members of a group.
    """
    hubs = links.groupBy("doc").agg(F.array_sort(F.collect_set("hub")).alias("hubs"))  # at most HUBS in each band
    own = hubs.select(F.col("doc").alias("a"), F.col("hubs")[0].alias("b"))
    between = hubs.where(F.size("hubs") > 1).select(F.col("hubs")[0].alias("a"), F.explode("hubs").alias("b")).where("a <> b").distinct()
    return own.union(between)


def _part(parts: Column) -> Column:
    """Which of ``parts`` parts of its group a document is in."""
    return F.pmod(F.xxhash64("doc"), parts).cast("int")


def _sized(members: DataFrame) -> DataFrame:
    """The members (key, doc) of groups of two or more, with the group's ``size``; a large group is joined in parts."""
    parted = members.withColumn("part", _part(F.lit(PARTS)))
    counts = parted.groupBy("key", "part").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.sum("n").alias("size"), F.collect_list("part").alias("parts")).where("size > 1")
    return parted.join(counts.select("key", "size", F.explode("parts").alias("part")), ["key", "part"]).drop("part")


def _rare_elements(codes: DataFrame, similarity: float) -> DataFrame:
    """(key, doc, len, common) such that any two similar documents share a key: the rarest elements of each.

    Two sets of which n elements, a share ``similarity``, must be common have one
    of them among the first len - n + 1 of each, in any fixed order.  Elements
    of a single document come first in it and are only counted.  ``common`` is the
    number of the others from this key on: two sets cannot share more, if it is
    the first key that they share.
    """
    one = codes.select("doc", F.size("codes").alias("len"), F.explode("codes").alias("key"))
    often = one.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = staged(one.join(often, "key"), "shared_elements")
    lengths = shared.groupBy("doc").agg(F.count("*").alias("common"), F.first("len").alias("_len")) \
        .withColumn("most", F.col("common") - F.ceil(similarity * F.col("_len") - 1e-9) + 1)
    order = Window.partitionBy("doc").orderBy("n", "key")
    return shared.join(lengths.where("most > 0"), "doc").withColumn("place", F.row_number().over(order)) \
        .where("place <= most").select("key", "doc", "len", (F.col("common") - F.col("place") + 1).alias("common"))


def _divided(members: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """The members (key, doc) of groups that links have not united, with their labels."""
    known = members.join(labels.withColumnRenamed("node", "doc"), "doc", "left").withColumn("label", F.coalesce("label", "doc"))
    split = known.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least <> most")
    return staged(known.join(split.select("key"), "key", "left_semi"), name)


def group_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) for every row of ``docs`` (doc_id, text).

    ``class_id`` is the smallest id among the documents linked, directly or
    through others, by a similarity of at least ``similarity``.
    """
    # a null text is equal to no other document's
    key = F.when(F.col("text").isNull(), F.xxhash64(F.lit("null"), "doc_id")).otherwise(F.xxhash64("text", F.length("text")))
    copies = staged(docs.select("doc_id", key.alias("h")), "copies")
    firsts = staged(copies.groupBy("h").agg(F.min("doc_id").alias("rep")), "firsts")
    unique = docs.where("text IS NOT NULL").join(firsts.select(F.col("rep").alias("doc_id")).distinct(), "doc_id", "left_semi")
    signed = staged(unique.select(F.col("doc_id").alias("doc"), F.posexplode(F.pandas_udf(_band_codes, "array<long>")("text")).alias("band", "code"))
                    .select(F.xxhash64("band", "code").alias("key"), "doc").distinct(), "band_codes")
    members = staged(_sized(signed), "band_members")
    codes = staged(unique.join(members.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_semi")
                   .select(F.col("doc_id").alias("doc"), F.pandas_udf(_element_codes, "array<long>")("text").alias("codes")), "element_codes")
    same = F.pandas_udf(_similarity, "double")

    def similar(pairs: DataFrame, a: str, b: str, name: str) -> DataFrame:
        return staged(pairs.join(codes.select(F.col("doc").alias(a), F.col("codes").alias("s")), a)
                      .join(codes.select(F.col("doc").alias(b), F.col("codes").alias("t")), b)
                      .where(same("s", "t") >= similarity).select(a, b), name)

    # Each member of a bucket is compared with those of its documents that meet the most others.
    fame = members.groupBy("doc").agg(F.sum("size").alias("fame"))
    known = staged(members.join(fame, "doc").select("key", "doc", "size", "fame", F.ceil(F.col("size") / PART_ROWS).alias("parts")), "band_fame")
    order = Window.partitionBy("key").orderBy(F.desc("fame"), "doc")
    hubs = known.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= HUBS).select(
        "key", F.col("doc").alias("hub"), F.col("fame").alias("hub_fame"),
        F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)).alias("part"))
    pairs = known.withColumn("part", _part(F.col("parts"))).join(hubs, ["key", "part"]) \
        .where("hub_fame > fame OR hub_fame = fame AND hub < doc").select("doc", "hub").distinct()
    links = staged(thinned(similar(pairs, "doc", "hub", "links")), "thin_links")
    labels = connected(links, "classes")

    # Members of larger buckets that this leaves apart meet again by their rarest elements.
    apart = _divided(known.where(F.col("size") > HUBS + 1).select("key", "doc"), labels, "apart")
    rare = _rare_elements(codes.join(apart.select("doc").distinct(), "doc", "left_semi"), similarity)
    rest = _divided(staged(_sized(rare), "rare_members"), labels, "rare_apart")
    main = rest.groupBy("key").agg(F.mode("label").alias("main"))
    m, o = rest.join(main, "key").where("label <> main").alias("m"), rest.alias("o")
    enough = F.least("m.common", "o.common") * (1 + similarity) >= similarity * (F.col("m.len") + F.col("o.len")) - 1e-6
    more = similar(m.join(o, (F.col("m.key") == F.col("o.key")) & (F.col("m.label") != F.col("o.label")) & enough)
                   .select(F.least("m.doc", "o.doc").alias("a"), F.greatest("m.doc", "o.doc").alias("b")).distinct(), "a", "b", "more_links")
    if not more.isEmpty():
        labels = connected(links.union(more), "all_classes")
    return copies.join(firsts, "h").join(labels, F.col("rep") == F.col("node"), "left").select(
        "doc_id", F.coalesce("label", "rep").alias("class_id"))
