"""How filters interact: what each removes at every place in every order.

A document's failures are a mask with a bit for each filter.  All that an audit
needs is how many documents of a part have each mask, so the corpus is reduced to
a table of mask cells, one row per part.

The survivors of every set of active filters follow from a walk in Gray code,
which visits all sets and toggles one filter at a time.  Each cell counts the
active filters that it fails; when that count leaves or reaches zero, the cell's
documents leave or join the running survivors.  The survivors of all 32 sets are
stored, and any step of any order is a difference between two of them.

Defined results for odd rows: a null text is empty; a null part is the empty
string; a document without an id is no copy and has no labels; rows that
share an id are not copies of each other, and each has the largest label of that
id; an empty table has an empty audit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.staging import staged

#: What separates words: the space and the ASCII controls 9 to 13.
SPACES = r" \x09-\x0D"
#: Each filter's letter, in the order of the mask's bits.
FILTERS = "ABCDE"
#: Fewest words, least percentage of distinct words, and largest percentage of capitals.
MIN_WORDS, MIN_DISTINCT_PCT, MAX_CAPITALS_PCT = 50, 65, 5
#: What is counted in each cell.
COUNTS = ("documents", "good", "toxic")

AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
         "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> Column:
    """The mask of the filters that need only the text: A too short, B repetitive, C shouting, D symbols."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, f"[{SPACES}]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long")
    fails = [F.size(words) < MIN_WORDS, 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PCT * F.size(words),
             100 * capitals > MAX_CAPITALS_PCT * F.length(text), text.rlike(r"[#$%&*|]")]
    return sum((F.when(f, 1 << bit).otherwise(0) for bit, f in enumerate(fails)), F.lit(0))


def failure_cells(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """(part, mask, documents, good, toxic) for ``docs`` (doc_id, text and ``part``) and ``labels`` (doc_id, quality, toxic).

    Filter E fails copies: documents with the text of one with a smaller id.
    The first of each text is found by its digest and joined by digest and id,
    so that the copies of one text never meet in one task.
    """
    rows = staged(docs.select("doc_id", F.coalesce(F.col(part), F.lit("")).alias("part"), text_failures(F.col("text")).alias("mask"),
                              F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")), "filter_failures")
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return rows.join(firsts, ["digest", "doc_id"], "left").join(known, "doc_id", "left") \
        .groupBy("part", (F.col("mask") + F.when(copy, 16).otherwise(0)).alias("mask")) \
        .agg(F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))


def survivors(cells: np.ndarray) -> np.ndarray:
    """For every set of active filters, the counts of documents that fail none of them.

    ``cells`` has a row for each mask; so has the result for each set.
    """
    filters = len(cells).bit_length() - 1
    failed = np.zeros(len(cells), np.int64)  # active filters that each cell fails
    running = cells.sum(axis=0)
    states = np.zeros_like(cells)
    states[0] = running
    active = 0
    for step in range(1, len(cells)):
        bit = (step & -step).bit_length() - 1  # Gray code: the lowest set bit of the step is toggled
        active ^= 1 << bit
        touched = np.arange(len(cells)) >> bit & 1 == 1
        if active >> bit & 1:
            running = running - cells[touched & (failed == 0)].sum(axis=0)
            failed[touched] += 1
        else:
            failed[touched] -= 1
            running = running + cells[touched & (failed == 0)].sum(axis=0)
        states[active] = running
    assert active == 1 << filters - 1  # the walk ends one toggle from its start
    return states


def audit_orders(part: str, states: np.ndarray) -> pd.DataFrame:
    """A row for each order of the filters and step in it, from the survivors of every set."""
    everything = len(states) - 1
    rows, shares = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        active = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            lost = states[active] - states[active | bit]
            shares[name] += int(lost[0])
            fails = states[0, 0] - states[bit, 0]
            alone = states[everything ^ bit, 0] - states[everything, 0]
            active |= bit
            rows.append((part, "".join(order), step, states[active, 0], lost[0], fails - lost[0], alone, lost[1], lost[2], name))
    out = pd.DataFrame(rows, columns=["part", "filter_order", "step", "kept", "removed", "redundant",
                                      "unique_fails", "good_lost", "toxic_lost", "shapley"])
    return out.assign(shapley=out["shapley"].map(shares))


def audit_filters(cells: DataFrame) -> DataFrame:
    """The audit of every part: one row for each order of the filters and step.

    ``kept`` documents are left after the step, which removed ``removed``;
    ``redundant`` ones fail its filter but were removed before; ``unique_fails`` fail
    no other filter.  ``good_lost`` and ``toxic_lost`` are removed documents with such a
    label, and ``shapley`` sums what the filter removes over all orders.
    """
    masks = F.collect_list(F.struct("mask", *COUNTS)).alias("cells")  # at most one for each mask

    def audited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, found in zip(batch["part"], batch["cells"]):
                table = np.zeros((1 << len(FILTERS), len(COUNTS)), np.int64)
                for cell in found:
                    table[cell["mask"]] = [cell[c] for c in COUNTS]
                yield audit_orders(part, survivors(table))

    return cells.groupBy("part").agg(masks).mapInPandas(audited, AUDIT)
