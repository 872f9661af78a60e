"""Column expressions for packed ``DDHHMMSS`` times.

``DD`` is a day index inside the observation period (01 is the first day),
not a calendar date, so Spark's timestamp parsers cannot read these values.
Everything here is plain string slicing and integer arithmetic, which stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly eight ASCII digits with hour <= 23, minute <= 59, second <= 59;
# any day value, including 00 and days after the period, is accepted.
# \z is the very end of the text; $ would also match before a final newline.
PACKED_TIME_PATTERN = r"^[0-9]{2}([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_packed_time(c: str | Column) -> Column:
    """True when the value is a well-formed packed time, false otherwise
    (never null)."""
    c = _col(c)
    return F.coalesce(c.rlike(PACKED_TIME_PATTERN), F.lit(False))


def day_of(c: str | Column) -> Column:
    """Day index ``DD`` as an int (only meaningful for valid values)."""
    return F.substring(_col(c), 1, 2).cast("int")


def hour_of(c: str | Column) -> Column:
    """Hour ``HH`` as an int."""
    return F.substring(_col(c), 3, 2).cast("int")


def elapsed_seconds(c: str | Column) -> Column:
    """Seconds since the start of day 1: ``(DD-1)*86400 + HH*3600 + MM*60 + SS``.

    Day ``00`` gives a negative value, which keeps differences right.
    """
    c = _col(c)
    return (
        (F.substring(c, 1, 2).cast("bigint") - 1) * SECONDS_PER_DAY
        + F.substring(c, 3, 2).cast("bigint") * 3600
        + F.substring(c, 5, 2).cast("bigint") * 60
        + F.substring(c, 7, 2).cast("bigint")
    )


def elapsed_minutes(c: str | Column) -> Column:
    """Whole minutes since the start of day 1, seconds cut off.

    Equals ``floor(elapsed_seconds / 60)`` for every valid value, including
    day ``00``, without a division.
    """
    c = _col(c)
    return (
        (F.substring(c, 1, 2).cast("bigint") - 1) * 1440
        + F.substring(c, 3, 2).cast("bigint") * 60
        + F.substring(c, 5, 2).cast("bigint")
    )
