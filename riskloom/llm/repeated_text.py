"""Removal of repeated passages, found by hashes at anchors.

A passage is removed wherever the same ``LENGTH`` bytes start earlier: in a
document with a smaller id, or earlier in the same one.  Comparing every
suffix would move many times the corpus, so passages meet at anchors: in any
``LENGTH`` bytes the ``GRAM`` bytes of smallest hash are the anchor, and equal
passages have equal anchors.

1. Anchors are partitioned by their bytes' hash, so that equal ones share a
   partition: a bucket for each hash.
2. Anchors whose whole surroundings are equal are copies: all but the first
   are repeats.  Where surroundings differ, one of each kind goes on.
3. These are compared passage by passage, at every start, within their bucket;
   a bucket with very many of them is spread by passage instead.
4. Each document loses the bytes that repeated passages cover.

Bytes are those of UTF-8.  Comparisons are made by 64-bit hashes.

Defined results for odd rows: a null text is empty; texts shorter than
``LENGTH`` keep everything; of equal texts the one with the smallest id stays;
very long texts are read in pieces that overlap by ``LENGTH`` - 1 bytes; a row
without an id keeps everything; rows that share an id must be copies and get
the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.llm.hashing import U64, prefix_hashes, range_hashes
from riskloom.llm.staging import staged

#: Bytes of a repeated passage, bytes of an anchor, and anchor positions in a passage.
LENGTH, GRAM = 100, 32
SPAN = LENGTH - GRAM + 1
#: Bytes handled at once, and surroundings of one anchor compared within one task.
CHUNK_BYTES, CROWD = 1 << 20, 20_000


def _window_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive numbers, from minima towards the ends of fixed blocks."""
    blocks = np.concatenate([x, np.full(-len(x) % width, np.iinfo(U64).max, U64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def anchors(pieces: list[bytes]) -> tuple[np.ndarray, ...]:
    """(piece, start, count, gram, surroundings) of every anchor.

    ``count`` passages from ``start`` on share the anchor; ``gram`` is the hash
    of its bytes and ``surroundings`` that of all these passages together.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
    prefix = prefix_hashes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = range_hashes(prefix, at, at + GRAM)
    bits = U64(len(data).bit_length())
    place = _window_minimum(grams >> bits << bits | at.astype(U64), SPAN) & ((U64(1) << bits) - U64(1))
    starts = np.flatnonzero(owner[: len(place)] == owner[LENGTH - 1 : LENGTH - 1 + len(place)])
    if not len(starts):
        return anchors([])
    place = place[starts].astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    low, count = starts[first], np.diff(np.append(first, len(starts)))
    around = range_hashes(prefix, low, low + count + LENGTH - 1) + (place[first] - low).astype(U64)
    offset = np.cumsum([0, *map(len, pieces)])[owner[low]]
    return owner[low], low - offset, count, grams[place[first]].view(np.int64), around.view(np.int64)


def _pieces(docs: pd.DataFrame) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Ids, offsets and bytes of texts in groups of about CHUNK_BYTES."""
    ids, offsets, parts, size = [], [], [], 0
    for doc, text in zip(docs["doc_id"], docs["text"]):
        data = text.encode("utf-8", "replace")
        for at in range(0, max(1, len(data) - LENGTH + 1), CHUNK_BYTES):
            ids.append(doc)
            offsets.append(at)
            parts.append(data[at : at + CHUNK_BYTES + LENGTH - 1])
            size += len(parts[-1])
            if size >= CHUNK_BYTES:
                yield ids, offsets, parts
                ids, offsets, parts, size = [], [], [], 0
    if parts:
        yield ids, offsets, parts


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for ids, offsets, parts in _pieces(batch):
            piece, start, count, gram, around = anchors(parts)
            yield pd.DataFrame({"gram": gram, "around": around, "doc": np.array(ids, np.int64)[piece],
                                "start": np.array(offsets, np.int64)[piece] + start, "count": count})


def _bodies(texts: pd.Series, marks: pd.Series) -> pd.Series:
    """The bytes of all passages of each marked anchor."""
    out = []
    for text, found in zip(texts, marks):
        data = text.encode("utf-8", "replace")
        out.append([{"gram": m["gram"], "crowd": m["crowd"], "start": m["start"],
                     "body": data[m["start"] : m["start"] + m["count"] + LENGTH - 1]} for m in found])
    return pd.Series(out, dtype=object)


def passages(bodies: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(body number, start in it, hash) of every passage."""
    sizes = np.array([len(b) - LENGTH + 1 for b in bodies], np.int64)
    row = np.repeat(np.arange(len(bodies)), sizes)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = inside + row * (LENGTH - 1) + np.repeat(np.cumsum(sizes) - sizes, sizes)
    return row, inside, range_hashes(prefix_hashes(np.frombuffer(b"".join(bodies), np.uint8)), at, at + LENGTH)


def _repeats_in_buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(doc, start, count) of passages with an earlier equal one; rows come sorted by gram, doc and start."""
    kept = None
    for batch in batches:
        rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
        cut = int(np.searchsorted(rows["gram"].to_numpy(), rows["gram"].iloc[-1])) if len(rows) else 0
        kept = rows.iloc[cut:]
        yield from _later(rows.iloc[:cut])
    if kept is not None:
        yield from _later(kept)


def _later(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    grams = rows["gram"].to_numpy()
    low = 0
    while low < len(rows):  # whole buckets, about 16,000 rows at a time
        high = int(np.searchsorted(grams, grams[min(low + 16_000, len(rows)) - 1], side="right"))
        part = rows.iloc[low:high]
        row, inside, code = passages(part["body"].tolist())
        order = np.lexsort((np.arange(len(row)), code))
        repeat = np.zeros(len(row), bool)
        repeat[order[1:]] = code[order[1:]] == code[order[:-1]]
        found = np.flatnonzero(repeat)
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1] + 1) | (row[found[1:]] != row[found[:-1]])
        first = np.flatnonzero(new)
        at = found[first]
        yield pd.DataFrame({"doc": part["doc"].to_numpy()[row[at]], "start": part["start"].to_numpy()[row[at]] + inside[at],
                            "count": np.diff(np.append(first, len(found)))})
        low = high


def _codes(bodies: pd.Series) -> pd.Series:
    return pd.Series([passages([b])[2].view(np.int64) for b in bodies], dtype=object)


def find_repeats(docs: DataFrame) -> DataFrame:
    """(doc, start, count): the passages of ``docs`` (doc_id, text, no equal texts) that also start earlier.

    ``count`` passages from byte ``start`` on are repeats.
    """
    spark = docs.sparkSession
    rows = docs.mapInPandas(_anchor_rows, "gram long, around long, doc long, start long, count long")
    buckets = rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "gram")
    alike = Window.partitionBy("gram", "around").orderBy("doc", "start")
    bucket = Window.partitionBy("gram")
    marks = staged(buckets.withColumn("copy", F.row_number().over(alike)).withColumn("kinds", F.min("around").over(bucket) != F.max("around").over(bucket))
                   .withColumn("crowd", F.count("*").over(bucket)).where("copy > 1 OR kinds"), "anchor_marks")
    copies = marks.where("copy > 1").select("doc", "start", "count")
    mixed = marks.where("copy = 1").groupBy("doc").agg(F.collect_list(F.struct("gram", "crowd", "start", "count")).alias("marks"))
    body = "array<struct<gram: bigint, crowd: bigint, start: bigint, body: binary>>"
    around = staged(docs.join(mixed, F.col("doc_id") == F.col("doc")).select(
        "doc", F.explode(F.pandas_udf(_bodies, body)("text", "marks")).alias("m")).select("doc", "m.*"), "anchor_surroundings")
    few = around.where(F.col("crowd") <= CROWD).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "gram") \
        .sortWithinPartitions("gram", "doc", "start").select("gram", "doc", "start", "body") \
        .mapInPandas(_repeats_in_buckets, "doc long, start long, count long")
    many = around.where(F.col("crowd") > CROWD).select("doc", "start", F.posexplode(F.pandas_udf(_codes, "array<long>")("body")).alias("i", "code")) \
        .select("doc", (F.col("start") + F.col("i")).alias("start"), "code") \
        .withColumn("copy", F.row_number().over(Window.partitionBy("code").orderBy("doc", "start"))) \
        .where("copy > 1").select("doc", "start", F.lit(1).cast("long").alias("count"))
    return copies.union(few).union(many)


def _without(texts: pd.Series, copy: pd.Series, starts: pd.Series, counts: pd.Series) -> pd.DataFrame:
    out = []
    for text, whole, start, count in zip(texts, copy, starts, counts):
        data = (text or "").encode("utf-8", "replace")
        gone = np.zeros(len(data) + 1, bool)
        if whole and len(data) >= LENGTH:
            gone[:-1] = True
        elif start is not None:
            edge = np.zeros(len(data) + 2, np.int64)
            np.add.at(edge, np.asarray(start), 1)
            np.add.at(edge, np.asarray(start) + np.asarray(count) + LENGTH - 1, -1)
            gone[:-1] = np.cumsum(edge)[: len(data)] > 0
        edges = np.flatnonzero(np.diff(gone, prepend=False))
        kept = np.frombuffer(data, np.uint8)[~gone[:-1]].tobytes()
        out.append((len(data), [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])], kept))
    return pd.DataFrame(out, columns=["n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (byte ranges) and ``kept`` (the remaining bytes) for each row of ``docs`` (doc_id, text)."""
    docs = docs.select("doc_id", "text")
    keyed = staged(docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text", F.length("text")).alias("h")), "text_keys")
    firsts = keyed.groupBy("h").agg(F.min("doc_id").alias("first"))
    later = staged(keyed.join(firsts, "h").where("doc_id <> first").select("doc_id").distinct(), "later_copies")
    repeats = find_repeats(docs.where(f"doc_id IS NOT NULL AND octet_length(text) >= {LENGTH}").join(later, "doc_id", "left_anti"))
    info = repeats.groupBy("doc").agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))
    info = info.withColumn("copy", F.lit(False)).unionByName(later.select(
        F.col("doc_id").alias("doc"), F.lit(True).alias("copy")), allowMissingColumns=True)
    found = "struct<n_bytes: bigint, removed: array<struct<start: bigint, end: bigint>>, kept: binary>"
    joined = docs.join(info, F.col("doc_id") == F.col("doc"), "left")
    return joined.select("doc_id", F.pandas_udf(_without, found)(
        "text", F.coalesce("copy", F.lit(False)), "starts", "counts").alias("f")).select("doc_id", "f.*")
