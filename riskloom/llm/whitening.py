"""Whitening of embeddings, with components found by contour integration.

Vectors are rounded to a grid, so that equal ones are equal exactly, and each
distinct vector counts once.  Tasks add up sums and centred products; the driver
gets numbers in proportion to the square of the dimension, never rows.

The covariance's components are its eigenvectors.  FEAST finds those in an
interval of eigenvalues: solving the covariance, shifted by complex points on a
circle around the interval, against a block of vectors and adding up the
solutions projects the block onto the wanted space, and the Rayleigh-Ritz
method extracts the components from it.  The signs of the pivots when a
shifted covariance is eliminated (its inertia) count the eigenvalues on either
side of the shift: they say which intervals to search and that none is missed.

Defined results for odd rows: rows without a vector, with a null or non-finite
entry, or of another length than most have no result; repeated rows each have
theirs; components without variance are left out, so a table of one distinct
vector, or an empty one, has no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.staging import staged

#: Steps of the grid in a unit.
GRID = 256
#: Points on the half circle, and most eigenvalues searched for together.
POINTS, TOGETHER = 8, 16
#: Eigenvalues below this share of the variance are rounding; errors must be below this share of the largest entry.
ROUNDING, CONVERGED = 1e-12, 1e-11


class Whitening(NamedTuple):
    """What turns a grid vector into its whitened components."""
    n: int
    sums: np.ndarray  # exact sums of each dimension
    vectors: np.ndarray  # unit columns
    values: np.ndarray  # their eigenvalues, falling
    explained: np.ndarray


def eigenvalues_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are below ``shift``: the negative pivots of its elimination.

    Each step takes out the largest diagonal entry, or a pair of rows if the
    entry between them is much larger; such a pair has one pivot of each sign.
    """
    a = matrix - shift * np.eye(len(matrix))
    below = 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        i = int(diagonal.argmax())
        apart = np.abs(a) - np.diag(diagonal)
        p, q = np.unravel_index(apart.argmax(), a.shape)
        if diagonal[i] >= 0.64 * apart[p, q]:
            taken = [i]
            below += int(a[i, i] < 0)
        else:
            taken = [int(p), int(q)]
            below += 1
        rest = np.delete(np.arange(len(a)), taken)
        if not a[np.ix_(taken, taken)].any():
            break  # what is left is zero
        a = a[np.ix_(rest, rest)] - a[np.ix_(rest, taken)] @ np.linalg.solve(a[np.ix_(taken, taken)], a[np.ix_(taken, rest)])
        a = (a + a.T) / 2
    return below


def interval_components(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, rising, and their unit eigenvectors."""
    size, margin = len(matrix), (high - low) / 4
    # the projection hardly weakens what lies just outside, so there must be room for that too
    room = eigenvalues_below(matrix, high + margin) - eigenvalues_below(matrix, low - margin)
    block = np.random.default_rng(size).standard_normal((size, min(size, max(room, count) + 2)))
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (1 - nodes))  # on the upper half circle
    middle, radius = (low + high) / 2, (high - low) / 2
    best = np.inf
    for _ in range(60):
        projected = sum(w * np.real(radius * t * np.linalg.solve((middle + radius * t) * np.eye(size) - matrix, block + 0j))
                        for w, t in zip(weights, turns))
        base = np.linalg.qr(projected)[0]
        values, turn = np.linalg.eigh(base.T @ matrix @ base)
        block = base @ turn
        inside = (values > low) & (values <= high)
        if inside.sum() == count:
            error = np.abs(matrix @ block[:, inside] - block[:, inside] * values[inside]).max(initial=0)
            if best / 2 <= error < CONVERGED * np.abs(matrix).max():  # no better than before: all that doubles can give
                return values[inside], block[:, inside]
            best = error
    raise ArithmeticError(f"{count} eigenvalues between {low} and {high} were not found")


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues above rounding, falling, and their unit eigenvectors.

    The axis is halved until each interval holds few eigenvalues or has become
    very narrow; intervals are searched from the top.
    """
    size, top = len(matrix), float(np.trace(matrix))
    if not top > 0:
        return np.zeros(0), np.zeros((size, 0))
    scaled = matrix / top
    least = max(ROUNDING, size * np.finfo(float).eps)
    open_parts = [(least, 1 + 1e-9, size - eigenvalues_below(scaled, least))]
    values, vectors = [], []
    while open_parts and sum(map(len, values)) < count:
        low, high, inside = open_parts.pop()
        middle = (low * high) ** 0.5
        if not inside:
            continue
        if high > 4 * low or inside > min(TOGETHER, count) and high - low > 1e-9 * high:
            above = (size - eigenvalues_below(scaled, middle)) - (size - eigenvalues_below(scaled, high))
            open_parts += [(low, middle, inside - above), (middle, high, above)]
            continue
        found = interval_components(scaled, low, high, inside)
        values.append(found[0][::-1] * top)
        vectors.append(found[1][:, ::-1])
    if not values:
        return np.zeros(0), np.zeros((size, 0))
    return np.concatenate(values)[:count], np.concatenate(vectors, axis=1)[:, :count]


def on_grid(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` and ``x``, each entry as the whole number of grid steps below it, of the usable rows."""
    finite = ~F.exists("v", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    kept = rows.select(key, F.col(vector).cast("array<double>").alias("v")).where(F.col("v").isNotNull() & finite)
    usual = kept.agg(F.mode(F.size("v"), deterministic=True)).first()[0]
    return kept.where(F.size("v") == F.lit(usual)).select(key, F.transform("v", lambda c: F.floor(c * GRID)).alias("x"))


def summed(distinct: DataFrame, products) -> np.ndarray:
    """The sum of ``products`` of the vectors, a table of numbers that tasks add up for their own rows first."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + products(np.stack(batch["x"].to_numpy()))
        if np.ndim(total):
            line, place = np.indices(total.shape)
            yield pd.DataFrame({"line": line.ravel(), "place": place.ravel(), "v": total.ravel()})

    found = distinct.mapInPandas(partial, "line int, place int, v double").groupBy("line", "place").agg(F.sum("v").alias("v")).toPandas()
    return found.pivot(index="line", columns="place", values="v").to_numpy()


def fit_whitening(distinct: DataFrame, components: int) -> Whitening | None:
    """The leading components of the vectors ``x``; None if there are no vectors."""
    totals = distinct.select(F.posexplode("x").alias("place", "v")).groupBy("place") \
        .agg(F.count("*").alias("n"), F.sum("v").alias("s")).orderBy("place").collect()
    if not totals:
        return None
    n, sums = totals[0].n, np.array([r.s for r in totals], np.int64)
    mean = sums / n
    covariance = summed(distinct, lambda x: (x - mean).T @ (x - mean)) / n
    values, vectors = leading_components((covariance + covariance.T) / 2, components)
    return Whitening(n, sums, vectors, values, values / np.trace(covariance))


def projected(x: np.ndarray, fit: Whitening) -> np.ndarray:
    """The whitened components of grid vectors."""
    return (x - fit.sums / fit.n) @ fit.vectors / np.sqrt(fit.values)


def deviations(x: np.ndarray, fit: Whitening) -> np.ndarray:
    """The squared distance of each grid vector from the mean, times ``n`` squared: a whole number."""
    if (((x - fit.sums / fit.n) * fit.n) ** 2).sum(axis=1).max(initial=0) > 9e18:
        raise OverflowError("the vectors' squared deviations exceed 64 bits")
    return ((x * fit.n - fit.sums) ** 2).sum(axis=1)


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """One row for each usable row and component, numbered from 1 by falling variance.

    Returns ``key``, ``component``, ``n`` (distinct vectors), ``deviation`` (see
    :func:`deviations`), ``whitened``, ``explained`` (the component's share of the
    variance) and ``identity_error``: how far the covariance of the whitened distinct
    vectors is from the identity at most.
    """
    vectors = staged(on_grid(rows, key, vector), "grid_vectors")
    distinct = staged(vectors.select("x").distinct(), "distinct_vectors")
    fit = fit_whitening(distinct, components)
    error = 0.0
    if fit and len(fit.values):
        error = float(np.abs(summed(distinct, lambda x: projected(x, fit).T @ projected(x, fit)) / fit.n - np.eye(len(fit.values))).max())

    def result(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch) or not fit or not len(fit.values):
                continue
            x, found = np.stack(batch["x"].to_numpy()), len(fit.values)
            yield pd.DataFrame({key: batch[key].repeat(found), "component": np.tile(np.arange(1, found + 1), len(batch)), "n": fit.n,
                                "deviation": deviations(x, fit).repeat(found), "whitened": projected(x, fit).ravel(),
                                "explained": np.tile(fit.explained, len(batch)), "identity_error": error})

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.mapInPandas(result, f"`{key}` {kind}, component int, n long, deviation long, whitened double, "
                               "explained double, identity_error double")
