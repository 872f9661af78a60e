"""Aggregate building blocks shared by the feature operators.

All of them are Spark built-ins combined so that a whole feature table is one
hash aggregate with map-side partial aggregation; none needs a Python UDF.
"""

from __future__ import annotations

# Packed day indexes have two digits, so they take at most 100 values and a
# set of days fits in two 50-bit masks.
_MASK_WIDTH = 50


def day_set_aggs_sql(cond: str | None, name: str, day: str = "day") -> list[str]:
    """Two ``bit_or`` aggregates that together hold the set of day values
    (0..99) seen on rows meeting ``cond``.

    A bit mask keeps distinct-day counting exact, partial on the map side and
    inside the code-generated hash aggregate, without an ``Expand`` for a
    distinct aggregate or a per-group collection."""
    cond = cond or "true"
    w = _MASK_WIDTH
    return [
        f"bit_or(CASE WHEN ({cond}) AND {day} BETWEEN 0 AND {w - 1} "
        f"THEN shiftleft(CAST(1 AS BIGINT), {day}) END) AS {name}_lo",
        f"bit_or(CASE WHEN ({cond}) AND {day} BETWEEN {w} AND {2 * w - 1} "
        f"THEN shiftleft(CAST(1 AS BIGINT), {day} - {w}) END) AS {name}_hi",
    ]


def day_set_size_sql(name: str) -> str:
    """Number of distinct days recorded by :func:`day_set_aggs_sql`."""
    return (f"CAST(bit_count(coalesce({name}_lo, CAST(0 AS BIGINT)))"
            f" + bit_count(coalesce({name}_hi, CAST(0 AS BIGINT))) AS BIGINT)")


def double_literal(x: float) -> str:
    """A double literal for SQL text (a bare ``0.0001`` is a decimal)."""
    return f"{float(x)!r}D"
