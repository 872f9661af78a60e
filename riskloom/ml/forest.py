"""Random forests whose cost follows the rows and not the number of tree nodes.

Counting every node's rows per feature over the whole table costs a table of counts
for each node, which in deep trees is far larger than the rows in the node.  So only nodes with
many rows are split by counts summed over the tasks.  The rows of each smaller node are
brought together, a bounded number, and the tree below it is grown there.  If the whole table
is within that bound, a task gets its rows once and grows several trees from them.

Features are cut into at most 32 bins.  A row's weight in a tree and the features that a
node may choose from follow from the seed, the row and the node alone, so the forest does
not depend on the order of the rows, on partitions or on which nodes count as large.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol, HasSeed
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.ml.intervals import draws, mixed

BINS = 32
#: Rows of a node, each counted as often as it was drawn, up to which the tree below is grown in one task.
NODE_ROWS = 1_000_000
#: Rows that are packed into one block, trees for which a task reads a block at once, and nodes that are split at once.
BLOCK_ROWS, TREES_TOGETHER, NODES_TOGETHER = 10_000, 10, 1024
#: Rows from which a node is counted by itself and not together with the others of its level.
ALONE_ROWS = 1000

#: A tree's nodes: feature to compare (negative in a leaf), last bin that goes left, place of the left
#: child (the right one follows) and share of class 1.
NODE = np.dtype([("feature", "i2"), ("cut", "u1"), ("child", "i4"), ("share", "f4")])
#: Instead of a feature: a leaf, and a leaf of the upper part of a tree that stays one.
LEAF, CLOSED = -1, -2


def _choices(seed: int, tree: int, numbers: np.ndarray, features: int) -> np.ndarray:
    """The features that each node may choose from: as many as the root of their number, rounded up.

    A node's number is 1 at the root; the children of n have the numbers 2n and 2n + 1."""
    nodes = mixed(mixed(np.array([seed]), np.array([tree]))[0], numbers)[0]
    width = math.ceil(math.sqrt(features))
    return np.argpartition(mixed(nodes, np.arange(features)), width - 1, axis=1)[:, :width]


def _node_counts(cells: np.ndarray, rows: np.ndarray, weight: np.ndarray, classes: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """Rows and positive rows (2, choices, bins) of one node, given its ``rows`` of ``cells``; ``classes`` is ``BINS`` for positive ones.

    Two features are counted at once, by the pairs of their bins: adding up the weights takes longer than pairing."""
    counts = np.empty((2, len(choices), BINS))
    for i in range(0, len(choices), 2):
        slots = cells[:, choices[i]].take(rows) + classes
        if i + 1 < len(choices):
            slots = np.multiply(cells[:, choices[i + 1]].take(rows), 2 * BINS, dtype="u2") + slots
            pairs = np.bincount(slots, weight, 2 * BINS * BINS).reshape(BINS, 2, BINS)
            counts[:, i], counts[:, i + 1] = pairs.sum(axis=0), pairs.sum(axis=2).T
        else:
            counts[:, i] = np.bincount(slots, weight, 2 * BINS).reshape(2, BINS)
    counts[0] += counts[1]
    return counts


def _counts(cells: np.ndarray, rows: np.ndarray, weight: np.ndarray, positive: np.ndarray, at: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """Rows and positive rows (2, nodes, choices, bins) of the nodes ``at`` which the chosen ``rows`` of ``cells`` are."""
    nodes, width = choices.shape
    counts = np.empty((2, nodes, width, BINS))
    size = np.bincount(at, minlength=nodes)
    alone, few = np.flatnonzero(size >= ALONE_ROWS), np.flatnonzero(size < ALONE_ROWS)
    classes = positive.astype("u1") * BINS
    if len(alone):
        order, end = np.argsort(at.astype("u2"), kind="stable"), size.cumsum()
        rows, weight, classes, at = rows[order], weight[order], classes[order], at[order]
        for node in alone:
            own = slice(end[node] - size[node], end[node])
            counts[:, node] = _node_counts(cells, rows[own], weight[own], classes[own], choices[node])
        left = size[at] < ALONE_ROWS
        rows, weight, classes, at = rows[left], weight[left], classes[left], at[left]
    if len(few):
        place = np.zeros(nodes, "i8")
        place[few] = np.arange(len(few))
        start = place[at] * 2 * BINS + classes
        for i in range(width):
            slots = start + cells[rows, choices[:, i].take(at)]
            found = np.bincount(slots, weight, len(few) * 2 * BINS).reshape(-1, 2, BINS)
            counts[0, few, i], counts[1, few, i] = found.sum(axis=1), found[:, 1]
    return counts


def _best_splits(counts: np.ndarray, choices: np.ndarray):
    """(feature, cut, rows and positive rows left of it) for each node by the fall in Gini impurity.

    The feature is ``LEAF`` if no split lowers it."""
    (n, p), (left, left_p) = counts[:, :, 0].sum(axis=-1), counts.cumsum(axis=-1)[..., :-1]
    right, right_p = n[:, None, None] - left, p[:, None, None] - left_p
    valid = (left > 0) & (right > 0)
    worth = np.where(valid, left_p**2 / np.maximum(left, 1) + right_p**2 / np.maximum(right, 1), -1.0).reshape(len(n), -1)
    best, each = worth.argmax(axis=1), np.arange(len(n))
    splits = worth[each, best] > p**2 / n * (1 + 1e-12) + 1e-12
    which, cut = np.divmod(best, BINS - 1)
    return np.where(splits, choices[each, which], LEAF), cut, left.reshape(len(n), -1)[each, best], left_p.reshape(len(n), -1)[each, best]


def grow(cells: np.ndarray, weight: np.ndarray, seed: int, tree: int, number: int, max_depth: int) -> np.ndarray:
    """The nodes below and including node ``number``, given the rows that reach it: bins, and the label last.

    Rows of weight 0 are left out.  Nodes of many rows are split one by one, each with its rows side by side;
    the others follow together."""
    cells, positive, weight = np.asfortranarray(cells), cells[:, -1].astype("i8"), weight.astype("f8")
    drawn = np.flatnonzero(weight)
    grown, size, small = [], 1, []
    level = [(number, 0, drawn, weight[drawn], cells[drawn, -1] * np.uint8(BINS))]
    while level:
        small += [node for node in level if len(node[2]) < ALONE_ROWS or node[0] >= 2**max_depth]
        level = [node for node in level if len(node[2]) >= ALONE_ROWS and node[0] < 2**max_depth]
        if not level:
            break
        numbers, places, *_ = zip(*level)
        choices = _choices(seed, tree, np.array(numbers), cells.shape[1] - 1)
        counts = np.stack([_node_counts(cells, *node[2:], own) for node, own in zip(level, choices)], axis=1)
        nodes, below = np.zeros(len(level), NODE), []
        nodes["feature"], cuts, _, _ = _best_splits(counts, choices)
        n, p = counts[:, :, 0].sum(axis=-1)
        nodes["share"] = p / n
        for i in np.flatnonzero(nodes["feature"] >= 0):
            nodes["cut"][i], nodes["child"][i] = cuts[i], size
            right = cells[:, nodes["feature"][i]].take(level[i][2]) > cuts[i]
            for side, own in enumerate((np.flatnonzero(~right), np.flatnonzero(right))):
                below.append((2 * numbers[i] + side, size + side, *(values.take(own) for values in level[i][2:])))
            size += 2
        grown.append((np.array(places), nodes))
        level = below
    waiting = []
    if small:
        numbers, places, rows, *_ = zip(*small)
        waiting.append((np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.array(numbers), np.array(places)))
    while waiting:
        rows, at, numbers, places = waiting.pop()
        if len(numbers) > NODES_TOGETHER:
            half = len(numbers) // 2
            low = at < half
            waiting += [(rows[low], at[low], numbers[:half], places[:half]), (rows[~low], at[~low] - half, numbers[half:], places[half:])]
            continue
        w, y = weight[rows], positive[rows]
        nodes = np.zeros(len(numbers), NODE)
        n, p = np.bincount(at, w, len(numbers)), np.bincount(at, w * y, len(numbers))
        nodes["share"], nodes["feature"] = p / n, LEAF
        open_ = np.flatnonzero((p > 0) & (p < n) & (numbers < 2**max_depth))
        if len(open_):
            new = np.full(len(numbers), -1)
            new[open_] = np.arange(len(open_))
            kept = new[at] >= 0
            rows, at = rows[kept], new[at[kept]]
            choices = _choices(seed, tree, numbers[open_], cells.shape[1] - 1)
            feature, cut, _, _ = _best_splits(_counts(cells, rows, w[kept], y[kept], at, choices), choices)
            split = feature >= 0
            child = np.cumsum(split) - split  # place among the nodes that are split
            done = open_[split]
            nodes["feature"][done], nodes["cut"][done] = feature[split], cut[split]
            nodes["child"][done] = size + 2 * np.arange(len(done))
            kept = split[at]
            rows, at = rows[kept], at[kept]
            if len(done):
                at = 2 * child[at] + (cells[rows, feature[at]] > cut[at])
                waiting.append((rows, at, (2 * numbers[done][:, None] + [0, 1]).ravel(), size + np.arange(2 * len(done))))
                size += 2 * len(done)
        grown.append((places, nodes))
    out = np.empty(size, NODE)
    for places, nodes in grown:
        out[places] = nodes
    return out


def descend(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Place of the leaf that each row reaches."""
    leaf = nodes["feature"] < 0
    feature, cut = np.where(leaf, 0, nodes["feature"]).astype("i8"), np.where(leaf, 255, nodes["cut"]).astype("u1")
    child = np.where(leaf, np.arange(len(nodes)), nodes["child"])  # a row stays in its leaf
    values, start = bins.ravel(), np.arange(len(bins)) * bins.shape[1]
    at = np.zeros(len(bins), "i8")
    while True:
        below = child.take(at) + (values.take(start + feature.take(at)) > cut.take(at))
        if (below == at).all():
            return at
        at = below


def binned(features: pd.Series, bounds: list[np.ndarray]) -> np.ndarray:
    """How many of its feature's bounds lie below each value."""
    values = np.stack(features.to_numpy())
    return np.stack([np.searchsorted(b, values[:, i]) for i, b in enumerate(bounds)], axis=1).astype("u1")


def _summary(rows: DataFrame) -> tuple[list[np.ndarray], int, int]:
    """The bounds of each feature's bins, the number of rows, and that of positive rows."""
    size = rows.select(F.size("features")).first()
    if size is None:
        raise ValueError("a forest needs at least one row to learn from")
    shares = [i / BINS for i in range(1, BINS)]
    *found, count, positive = rows.agg(*[F.percentile_approx(F.col("features")[i], shares, 1000).alias(f"b{i}") for i in range(size[0])],
                                       F.count(F.lit(1)), F.sum("positive")).first()
    return [np.unique(b) for b in found], count, positive


def _blocks(rows: DataFrame, bounds: list[np.ndarray]) -> DataFrame:
    """(codes, cells): rows packed together, a byte for each feature's bin and one for the label."""
    def pack(parts):
        for part in parts:
            for at in range(0, len(part), BLOCK_ROWS):
                some = part.iloc[at:at + BLOCK_ROWS]
                cells = np.column_stack([binned(some["features"], bounds), some["positive"].to_numpy("u1")])
                yield pd.DataFrame({"codes": [some["code"].to_numpy("i8").tobytes()], "cells": [cells.tobytes()]})
    return rows.mapInPandas(pack, "codes binary, cells binary")


class _Top:
    """The upper part of a tree: its nodes, their numbers, and the rows in each."""

    def __init__(self, rows: float, positive: float):
        self.nodes, self.numbers, self.rows = np.array([(LEAF, 0, 0, positive / max(rows, 1))], NODE), [1], [rows]

    def large(self) -> list[int]:
        return [i for i, n in enumerate(self.rows) if n > NODE_ROWS and self.nodes["feature"][i] == LEAF]

    def split(self, place: int, feature: int, cut: int, children: list[tuple[float, float]], max_depth: int) -> None:
        if feature < 0:
            self.nodes["feature"][place] = CLOSED
            return
        self.nodes[place] = (feature, cut, len(self.nodes), 0)
        for side, (rows, positive) in enumerate(children):
            number = 2 * self.numbers[place] + side
            ends = number >= 2**max_depth or positive in (0, rows)
            self.nodes = np.append(self.nodes, np.array([(CLOSED if ends else LEAF, 0, 0, positive / rows)], NODE))
            self.numbers.append(number)
            self.rows.append(rows)


def _drawn(parts, width: int, wanted=lambda tree: True):
    """For each block and wanted tree: the tree, its drawn rows' cells, and their weights."""
    for part in parts:
        for first, last, codes, cells in zip(part["first"], part["last"], part["codes"], part["cells"]):
            cells = np.frombuffer(cells, "u1").reshape(-1, width)
            codes = np.frombuffer(codes, "i8")
            for tree in filter(wanted, range(first, last)):
                weight = draws(codes, np.array([tree]))[:, 0]
                rows = np.flatnonzero(weight)
                if len(rows):
                    yield tree, cells[rows], weight[rows]


def _split_large(blocks: DataFrame, tops: list[_Top], large: list[list[int]], width: int, max_depth: int, seed: int) -> None:
    """Splits each large node by counts summed over all blocks."""
    shared = blocks.sparkSession.sparkContext.broadcast([(t.nodes, np.array(t.numbers)[l], l) for t, l in zip(tops, large)])

    def count(parts):
        for tree, cells, weight in _drawn(parts, width, lambda tree: shared.value[tree][2]):
            nodes, numbers, places = shared.value[tree]
            which = np.full(len(nodes), -1)
            which[places] = np.arange(len(places))
            at = which[descend(nodes, cells)]
            rows = np.flatnonzero(at >= 0)
            counts = _counts(np.asfortranarray(cells), rows, weight[rows], cells[rows, -1].astype("i8"), at[rows], _choices(seed, tree, numbers, width - 1))
            yield pd.DataFrame({"tree": tree, "place": places, "counts": [counts[:, i].tobytes() for i in range(len(places))]})

    def choose(part: pd.DataFrame) -> pd.DataFrame:
        tree, place = int(part["tree"].iloc[0]), int(part["place"].iloc[0])
        _, numbers, places = shared.value[tree]
        choices = _choices(seed, tree, numbers[[places.index(place)]], width - 1)
        counts = sum(np.frombuffer(c) for c in part["counts"]).reshape(2, 1, -1, BINS)
        feature, cut, left, left_p = _best_splits(counts, choices)
        rows, positive = counts[:, 0, 0].sum(axis=-1)
        return pd.DataFrame({"tree": tree, "place": place, "feature": feature, "cut": cut, "left": left, "left_p": left_p,
                             "right": rows - left, "right_p": positive - left_p})

    found = (blocks.mapInPandas(count, "tree int, place int, counts binary").groupBy("tree", "place")
             .applyInPandas(choose, "tree int, place int, feature int, cut int, left double, left_p double, right double, right_p double"))
    for r in sorted(found.collect()):
        tops[r.tree].split(r.place, r.feature, r.cut, [(r.left, r.left_p), (r.right, r.right_p)], max_depth)
    shared.unpersist()


def _whole_trees(blocks: DataFrame, trees: int, width: int, max_depth: int, seed: int) -> list[np.ndarray]:
    """The nodes of each tree; a task gets the rows once for all trees of a range."""
    def grow_range(parts):
        parts = [part for part in parts if len(part)]
        if not parts:
            return
        codes = np.concatenate([np.frombuffer(c, "i8") for part in parts for c in part["codes"]])
        cells = np.empty((len(codes), width), "u1", order="F")
        at = 0
        for block in (np.frombuffer(c, "u1").reshape(-1, width) for part in parts for c in part["cells"]):
            cells[at:at + len(block)] = block
            at += len(block)
        for tree in range(parts[0]["first"].iloc[0], parts[0]["last"].iloc[0]):
            weight = draws(codes, np.array([tree]))[:, 0]
            # few rows may all be left out: such a tree is a leaf with the share of class 1 in the table
            nodes = grow(cells, weight, seed, tree, 1, max_depth) if weight.any() else _Top(len(cells), cells[:, -1].sum()).nodes
            yield pd.DataFrame({"tree": [tree], "nodes": [nodes.tobytes()]})

    ranges = math.ceil(trees / TREES_TOGETHER)
    dealt = blocks.repartitionById(ranges, (F.col("first") / TREES_TOGETHER).cast("int"))
    grown = dealt.mapInPandas(grow_range, "tree int, nodes binary").collect()
    return [np.frombuffer(r.nodes, NODE) for r in sorted(grown, key=lambda r: r.tree)]


def fit_trees(rows: DataFrame, trees: int, max_depth: int, seed: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The bounds of the features' bins, and the nodes of each tree, for rows (code, features, positive)."""
    spark = rows.sparkSession
    rows = rows.persist()
    bounds, count, positive = _summary(rows)
    width = len(bounds) + 1
    ranges = F.explode(F.array(*[F.struct(F.lit(i).alias("first"), F.lit(min(i + TREES_TOGETHER, trees)).alias("last"))
                                 for i in range(0, trees, TREES_TOGETHER)])).alias("range")
    packed = _blocks(rows, bounds)
    if count <= NODE_ROWS:
        grown = _whole_trees(packed.select("codes", "cells", ranges).select("codes", "cells", "range.*"), trees, width, max_depth, seed)
        rows.unpersist()
        return bounds, grown
    packed = packed.persist()
    pairs = packed.count() * math.ceil(trees / TREES_TOGETHER)
    rows.unpersist()
    blocks = packed.select("codes", "cells", ranges).select("codes", "cells", "range.*").repartition(max(4 * spark.sparkContext.defaultParallelism, pairs // 64))
    tops = [_Top(count, positive) for _ in range(trees)]
    while any(large := [t.large() for t in tops]):
        _split_large(blocks, tops, large, width, max_depth, seed)
    shared = spark.sparkContext.broadcast([(t.nodes, t.numbers) for t in tops])

    def deal(parts):
        for tree, cells, weight in _drawn(parts, width):
            nodes = shared.value[tree][0]
            cells[:, -1] += (2 * weight).astype("u1")
            at = descend(nodes, cells)
            places = np.flatnonzero(np.bincount(at, minlength=len(nodes)) * (nodes["feature"] == LEAF))
            yield pd.DataFrame({"tree": tree, "place": places, "cells": [cells[at == i].tobytes() for i in places]})

    def grow_below(part: pd.DataFrame) -> pd.DataFrame:
        tree, place = int(part["tree"].iloc[0]), int(part["place"].iloc[0])
        cells = np.concatenate([np.frombuffer(c, "u1").reshape(-1, width) for c in part["cells"]])
        weight = cells[:, -1] // 2
        cells[:, -1] %= 2
        nodes = grow(cells, weight, seed, tree, shared.value[tree][1][place], max_depth)
        return pd.DataFrame({"tree": [tree], "place": [place], "nodes": [nodes.tobytes()]})

    grown = (blocks.mapInPandas(deal, "tree int, place int, cells binary").groupBy("tree", "place")
             .applyInPandas(grow_below, "tree int, place int, nodes binary"))
    parts = [[t.nodes] for t in tops]
    for r in sorted(grown.collect(), key=lambda r: (r.tree, r.place)):
        below, whole = np.frombuffer(r.nodes, NODE).copy(), parts[r.tree]
        # the first node takes the place it was grown for, the others follow at the end
        below["child"] += sum(map(len, whole)) - 1
        whole[0][r.place] = below[0]
        whole.append(below[1:])
    packed.unpersist()
    shared.unpersist()
    return bounds, [np.concatenate(p) for p in parts]


class _ForestParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol, HasSeed):
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "most splits between the root and a leaf", TypeConverters.toInt)


class Forest(Estimator, _ForestParams):
    """Learns a random forest for labels 0 and 1 from rows with an ``id``."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> ForestModel:
        trees, depth, seed = (self.getOrDefault(p) for p in ("numTrees", "maxDepth", "seed"))
        features = vector_to_array(self.getFeaturesCol())
        rows = dataset.select(F.xxhash64(F.lit(seed), F.lit(trees), F.lit(depth), "id", features).alias("code"), features.alias("features"),
                              (F.col(self.getLabelCol()) == 1).cast("int").alias("positive"))
        return self._copyValues(ForestModel(*fit_trees(rows, trees, depth, seed)))


class ForestModel(Model, _ForestParams, MLWritable, MLReadable):
    """Adds the probabilities of both classes, the mean over the trees, and the likelier class."""

    def __init__(self, bounds: list[np.ndarray] | None = None, trees: list[np.ndarray] | None = None):
        super().__init__()
        self.bounds, self.trees, self._shared = bounds, trees, None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self._shared is None:
            self._shared = dataset.sparkSession.sparkContext.broadcast((self.bounds, self.trees))
        shared = self._shared

        def score(features: pd.Series) -> pd.Series:
            bounds, trees = shared.value
            if not len(features):
                return pd.Series([], dtype="float64")
            bins = binned(features, bounds)
            return pd.Series(sum(t["share"][descend(t, bins)].astype("f8") for t in trees) / len(trees))

        chance = F.pandas_udf(score, "double")(vector_to_array(self.getFeaturesCol()))
        one = self.getProbabilityCol()
        return (dataset.withColumn(one, chance).withColumn(self.getPredictionCol(), (F.col(one) > 0.5).cast("double"))
                .withColumn(one, array_to_vector(F.array(1 - F.col(one), F.col(one)))))

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


class _ForestWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        parts = [("bounds", self.model.bounds), ("tree", self.model.trees)]
        rows = [{"kind": kind, "number": i, "content": x.tobytes()} for kind, values in parts for i, x in enumerate(values)]
        self.sparkSession.createDataFrame(pa.Table.from_pylist(rows), "kind string, number int, content binary").write.parquet(f"{path}/data")


class _ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        rows = sorted(self.sparkSession.read.parquet(f"{path}/data").collect(), key=lambda r: r.number)
        model = ForestModel([np.frombuffer(r.content) for r in rows if r.kind == "bounds"], [np.frombuffer(r.content, NODE) for r in rows if r.kind == "tree"])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
