"""Per-subscriber text-message features.

Same plan shape as the call profile: one partial hash aggregate for the
counts, a de-duplicating aggregate for distinct counterparties, and a full
join onto the roster for silent subscribers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.carriers import carrier_sql, person_sql
from riskloom.operators.calls import DAYPARTS

SMS_FEATURE_COLUMNS = [
    "sms_cnt", "sms_in", "sms_out", "sms_inoutratio", "sms_howmanyperson",
    "sms_howmanybusiness", "sms_daytime", "sms_afternoon", "sms_night",
    "sms_beforedawn", "sms_liantong", "sms_dianxin", "sms_yidong",
]


def sms_profile(messages: DataFrame) -> DataFrame:
    """Counts per id with messages: total, by direction, by daypart and by
    carrier, in one partial hash aggregate."""
    aggs = [
        "count(1) AS n",
        "count_if(in_out = 1) AS n_in",
        "count_if(in_out = 0) AS n_out",
        *[f"count_if(hour BETWEEN {lo} AND {hi}) AS part_{name}"
          for name, (lo, hi) in DAYPARTS.items()],
        *[f"count_if({carrier_sql(c)}) AS carrier_{c}" for c in ("liantong", "dianxin", "yidong")],
    ]
    return messages.groupBy("id").agg(*[F.expr(a) for a in aggs])


def sms_contacts(messages: DataFrame) -> DataFrame:
    """Distinct counterparties with eleven-digit numbers and with others."""
    pairs = (messages.where("opp_num IS NOT NULL")
             .selectExpr("id", f"{person_sql()} AS is_person", "opp_num")
             .distinct())
    return pairs.groupBy("id").agg(
        F.expr("count_if(is_person) AS howmanyperson"),
        F.expr("count_if(NOT is_person) AS howmanybusiness"))


def _features() -> dict[str, tuple[str, str]]:
    """name -> (value for an id with messages, value for a silent id)."""
    zero = "CAST(0 AS BIGINT)"
    f = {
        "sms_cnt": ("n", "CAST(NULL AS BIGINT)"),
        "sms_in": ("n_in", zero),
        "sms_out": ("n_out", zero),
        "sms_inoutratio": ("n_in / n", "CAST(NULL AS DOUBLE)"),
        "sms_howmanyperson": (f"coalesce(howmanyperson, {zero})", zero),
        "sms_howmanybusiness": (f"coalesce(howmanybusiness, {zero})", zero),
    }
    f.update({f"sms_{name}": (f"part_{name}", zero) for name in DAYPARTS})
    f.update({f"sms_{c}": (f"carrier_{c}", zero) for c in ("liantong", "dianxin", "yidong")})
    return f


def sms_features(messages: DataFrame, roster: DataFrame | None,
                 columns: list[str]) -> DataFrame:
    """The requested ``sms_*`` columns, one row per roster id or id with
    valid messages."""
    defs = _features()
    unknown = set(columns) - set(defs)
    if unknown:
        raise ValueError(f"unknown message features: {sorted(unknown)}")
    table = sms_profile(messages)
    if any(c in ("sms_howmanyperson", "sms_howmanybusiness") for c in columns):
        table = table.join(sms_contacts(messages), "id", "left")
    table = table.withColumn("_has_rows", F.lit(True))
    if roster is not None:
        table = roster.select("id").join(table, "id", "full")
    return table.selectExpr(
        "id", *[f"CASE WHEN coalesce(_has_rows, false) THEN {defs[c][0]} "
                f"ELSE {defs[c][1]} END AS {c}" for c in columns])


def sms_feature_table(messages, roster):
    return sms_features(messages, roster, SMS_FEATURE_COLUMNS)


def sms_volume_features(messages, roster):
    return sms_features(messages, roster,
                        ["sms_cnt", "sms_in", "sms_out", "sms_inoutratio"])


def sms_distinct_contacts(messages, roster):
    cols = ["sms_howmanyperson", "sms_howmanybusiness"]
    return sms_features(messages, roster, cols).select(*cols, "id")


def sms_daypart_counts(messages, roster):
    cols = [f"sms_{name}" for name in DAYPARTS]
    return sms_features(messages, roster, cols).select(*cols, "id")


def sms_carrier_counts(messages, roster):
    cols = ["sms_liantong", "sms_dianxin", "sms_yidong"]
    return sms_features(messages, roster, cols).select(*cols, "id")
