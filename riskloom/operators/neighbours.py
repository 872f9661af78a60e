"""The nearest rows of every row, by a locality-sensitive join.

Comparing all rows with all others would grow with the square of the table.
Instead the rows are put into several random orders in which near ones tend to
stand close together, each order is cut into blocks of consecutive rows, and rows
are compared within their block.  The best of all orders are kept.

An order comes from random directions: on which side of a cut a row lies along
each of them gives its cell, and a last direction orders the rows within a cell.
Blocks are cut by number of rows, so very many equal rows fill several blocks
instead of one large one.  A few spare rows are compared with everybody, so that
no row has too few neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Random orders, and rows of a block (the last one of a task holds up to twice as many).
ORDERS, BLOCK = 12, 1024
#: Directions that make up a cell, and rows from which the cuts along them are taken.
CUTS, SAMPLE = 16, 20_000


def _as_array(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(float)


def _blocks(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Sorted rows cut into runs of ``size`` to twice as many, none across two orders."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        held = None
        for _, part in rows.groupby("ordering", sort=False):
            if held is not None:
                yield held
            while len(part) >= 2 * size:
                yield part.iloc[:size]
                part = part.iloc[size:]
            held = part
    if held is not None:
        yield held


def nearest_in_block(ids: np.ndarray, x: np.ndarray, spare_ids: np.ndarray, spare: np.ndarray, k: int) -> pd.DataFrame:
    """(id, neighbour, distance) of the ``k`` nearest other rows, of the block and the spare ones; there is at least one."""
    new = ~np.isin(spare_ids, ids)
    others, y = np.concatenate([ids, spare_ids[new]]), np.concatenate([x, spare[new]])
    take = min(2 * k, len(y) - 1)
    a, b = x - x.mean(0), y - x.mean(0)
    rough = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    np.fill_diagonal(rough, np.inf)
    near = np.argpartition(rough, take - 1, axis=1)[:, :take]
    distance = np.sqrt(((x[:, None] - y[near]) ** 2).sum(-1))  # free of the rounding of the products above
    names = np.argsort(np.argsort(others))
    best = np.lexsort((names[near], distance), axis=-1)[:, :k]
    return pd.DataFrame({"id": np.repeat(ids, best.shape[1]), "neighbour": others[np.take_along_axis(near, best, 1)].ravel(),
                         "distance": np.take_along_axis(distance, best, 1).ravel()})


def nearest_rows(vectors: DataFrame, k: int = 10, orders: int = ORDERS, block: int = BLOCK, seed: int = 7) -> DataFrame:
    """(id, rank, neighbour, distance): the ``k`` nearest other rows of each row of ``vectors`` (id, x), x an array of doubles.

    ``vectors`` is read several times, so it should be a written table; ids are
    unique and no entry is null.  Every row has ``k`` neighbours, or all others when there are fewer, at their
    true Euclidean distance.  Tables of less than two blocks are compared whole; in larger ones some of
    the neighbours may be slightly farther away than the nearest.  A table of one row or none gives an empty result."""
    spare = vectors.orderBy("id").limit(k + 1).toPandas()
    result = "id string, neighbour string, distance double"
    if len(spare) < 2:
        return vectors.sparkSession.createDataFrame([], "id string, rank int, neighbour string, distance double")
    spare_ids, spare_x = spare["id"].to_numpy(object), _as_array(spare["x"])
    share = min(1.0, SAMPLE / vectors.count())
    sample = _as_array(pd.concat([spare["x"], vectors.select("x").sample(share, seed=seed).toPandas()["x"]]))
    random = np.random.default_rng(seed)
    directions = random.normal(size=(orders, spare_x.shape[1], CUTS + 1))
    cuts = [[np.quantile(sample @ d[:, i], random.uniform(0.3, 0.7)) for i in range(CUTS)] for d in directions]
    bits = 1 << np.arange(CUTS)[::-1]

    def place(batches):
        for batch in batches:
            if len(batch):
                x = _as_array(batch["x"])
                for ordering in range(orders):
                    along = x @ directions[ordering]
                    yield batch.assign(ordering=ordering, cell=(along[:, :CUTS] > cuts[ordering]) @ bits, place=along[:, CUTS])

    def compare(batches):
        for rows in _blocks((b for b in batches if len(b)), block):
            yield nearest_in_block(rows["id"].to_numpy(object), _as_array(rows["x"]), spare_ids, spare_x, k)

    placed = vectors.select("id", "x").mapInPandas(place, "id string, x array<double>, ordering int, cell long, place double")
    keys = ["ordering", "cell", "place", "id"]
    found = placed.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInPandas(compare, result)
    # one shuffle by id serves both the removal of repeats and the ranking
    pairs = found.repartition("id").groupBy("id", "neighbour").agg(F.min("distance").alias("distance"))
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy("distance", "neighbour")))
    return ranked.where(F.col("rank") <= k).select("id", "rank", "neighbour", "distance")
