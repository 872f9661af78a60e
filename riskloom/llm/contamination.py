"""Benchmark decontamination by a prefix-filtered join.

An item is cut into windows of ``window`` consecutive words (a shorter item is
one window).  A text contains a window only if it has all of its words, so it
is enough to look up one of them: the one that is rarest in the corpus.  Where a
text has that word, the item is laid over it at that place; placements that
cannot hold a whole window are skipped by their length and position, and the
rest are compared word by word, which makes the result exact.

Words are runs of ASCII letters, digits and non-ASCII characters; A-Z match a-z.

Defined results for odd rows: null texts and items without words match nothing;
an item without an id marks words but is not listed; rows that share an id
share their findings; very long texts are read whole.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.staging import staged

FOUND = "struct<n_words: bigint, spans: array<struct<start: int, end: int>>, items: array<string>>"
_WORD_BYTES = bytes(b if chr(b).isalnum() and b < 128 or b > 127 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, in UTF-8 and with A-Z lower-cased."""
    return text.encode("utf-8", "replace").lower().translate(_WORD_BYTES).split() if text else []


def word_counts(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often each word of ``vocabulary`` occurs in all texts.

    Tasks count their own rows; the driver receives a number for each word.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(filter(vocabulary.__contains__, words_of(text)))
        yield pd.DataFrame({"word": list(total.keys()), "n": list(total.values())})

    counted = docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counted.collect()}


def rare_places(items: list[list[bytes]], counts: dict[bytes, int], window: int) -> dict[bytes, list[tuple[int, int]]]:
    """For each word, the (item, position) places where it is the rarest of some window."""
    places = defaultdict(list)
    for i, words in enumerate(items):
        size = min(window, len(words))
        rarest = {min(range(at, at + size), key=lambda p: (counts.get(words[p], 0), words[p], p))
                  for at in range(len(words) - size + 1)} if size else ()
        for p in sorted(rarest):
            places[words[p]].append((i, p))
    return dict(places)


def match_windows(words: list[bytes], items: list[list[bytes]], places: dict, window: int) -> tuple[list[tuple[int, int]], set[int]]:
    """The word ranges of a text that repeat an item's windows, merged, and the items they belong to."""
    runs, found, done = [], set(), {}
    for at, word in enumerate(words):
        for i, p in places.get(word, ()):
            item, shift = items[i], at - p
            size = min(window, len(item))
            low, high = max(0, -shift), min(len(item), len(words) - shift)
            if high - low < size or done.get((i, shift), -1) > at:
                continue
            start = end = p
            while start > low and item[start - 1] == words[shift + start - 1]:
                start -= 1
            while end < high and item[end] == words[shift + end]:
                end += 1
            done[i, shift] = shift + end
            if end - start >= size:
                runs.append((shift + start, shift + end))
                found.add(i)
    merged: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged, found


def _finder(docs: DataFrame, block: pd.DataFrame, window: int):
    ids, items = block["item_id"].tolist(), [words_of(t) for t in block["text"]]
    places = rare_places(items, word_counts(docs, {w for x in items for w in x}), window)

    def find(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            words = words_of(text)
            spans, found = match_windows(words, items, places, window)
            out.append((len(words), [{"start": s, "end": e} for s, e in spans],
                        sorted({ids[i] for i in found if ids[i] is not None})))
        return pd.DataFrame(out, columns=["n_words", "spans", "items"])

    return F.pandas_udf(find, FOUND)


def covered(spans: Column) -> Column:
    """The number of words inside overlapping (start, end) spans."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("last"))
    return F.aggregate(F.array_sort(spans), start, lambda s, x: F.struct(
        (s.n + F.greatest(x.end - F.greatest(x.start, s.last), F.lit(0))).alias("n"),
        F.greatest(s.last, x.end).alias("last")), lambda s: s.n)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                       block_bytes: int = 32 << 20) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its words that repeat windows of ``benchmark`` (item_id, text).

    Returns doc_id, ``n_words``, ``spans`` (word ranges, end exclusive),
    ``items`` (ids as strings, sorted) and ``n_hit``, the words in the spans.
    Items are sent to the tasks in blocks of about ``block_bytes``; a larger
    benchmark takes more passes over the documents.
    """
    docs = docs.select("doc_id", "text")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    numbered = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    copy = F.xxhash64("text").alias("copy")  # with the id, tells all rows apart but equal ones
    found = []
    for k in range(blocks):
        block = numbered.where(F.col("block") == k).toPandas()
        found.append(staged(docs.select("doc_id", copy, _finder(docs, block, window)("text").alias("f"))
                            .select("doc_id", "copy", "f.*"), f"contamination_{k}"))
    if blocks == 1:
        out = found[0].drop("copy")
    else:
        hits = [f.where(F.size("spans") > 0).select("doc_id", "copy", "spans", "items") for f in found]
        union = hits[0]
        for f in hits[1:]:
            union = union.unionByName(f)
        union = union.groupBy(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy")).agg(F.flatten(F.collect_list("spans")).alias("spans"),
                                            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy"))
        out = found[0].select("doc_id", "copy", "n_words").join(union, same, "left").select(
            "doc_id", "n_words", *[F.coalesce(c, F.array().cast(found[0].schema[c].dataType)).alias(c) for c in ("spans", "items")])
    return out.withColumn("n_hit", covered(F.col("spans")))
