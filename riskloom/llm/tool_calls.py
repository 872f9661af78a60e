"""Tool calls in chats: linked to their results, ordered, validated and written as canonical JSON.

A message may hold several calls; a call whose arguments cite another one as
``{"$call": "<id>"}`` comes after it.  Calls and results meet in a hash join on
conversation and call id, so a conversation is never gathered in one task.

Defined results for odd rows: calls without a result and results without a call
stay, with a status that says so; of several results of a call the earliest
counts; calls that cite each other in a circle keep their written order and are
reported; arguments are invalid if they are null, malformed, nested more deeply than
Python reads, or hold numbers or characters that JSON in UTF-8 cannot; repeated rows
stay repeated.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.staging import staged

TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None), "integer": int, "number": (int, float)}
CHECKED = "array<struct<id: string, name: string, place: int, arguments: string, errors: array<string>>>"


def schema_errors(value, schema: dict, at: str = "$") -> list[str]:
    """What is wrong with ``value`` under a JSON schema: type, enum, minimum, maximum, required, properties, items."""
    if isinstance(value, dict) and set(value) == {"$call"}:
        return []  # another call's result, known only later
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, TYPES[k]) and not (isinstance(value, bool) and k in ("integer", "number")) for k in kinds):
        return [f"{at}: not of type {' or '.join(kinds)}"]
    out = [f"{at}: not an allowed value"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, (int, float)) and not isinstance(value, bool) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        out.append(f"{at}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        out += [f"{at}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k in sorted(value):
            if k in known:
                out += schema_errors(value[k], known[k], f"{at}.{k}")
            elif schema.get("additionalProperties") is False:
                out.append(f"{at}.{k}: unknown")
    if isinstance(value, list) and "items" in schema:
        out += [e for i, x in enumerate(value) for e in schema_errors(x, schema["items"], f"{at}[{i}]")]
    return out


def canonical(value) -> str:
    """JSON with sorted keys and no spaces: equal values have equal texts."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def cited(value) -> set[str]:
    """The ids of the calls whose results ``value`` uses."""
    if isinstance(value, dict):
        return {str(value["$call"])} if set(value) == {"$call"} else set().union(*map(cited, value.values()))
    return set().union(*map(cited, value)) if isinstance(value, list) else set()


def call_order(ids: list, needs: list[set]) -> tuple[list[int], set[int]]:
    """Positions so that each call follows those it cites, written order otherwise; and those in a circle."""
    order, circle, left = [], set(), list(range(len(ids)))
    while left:
        waiting = {ids[k] for k in left}
        ready = [i for i in left if not needs[i] & waiting]
        if not ready:  # take the circles that lead to no other
            reach = {i: reached(i, left, ids, needs) for i in left}
            ready = [i for i in left if i in reach[i] and all(i in reach[k] for k in reach[i])]
            circle |= set(ready)
        order += ready
        left = [i for i in left if i not in set(ready)]
    return order, circle


def reached(start: int, among: list[int], ids: list, needs: list[set]) -> set[int]:
    """The calls that one cites, directly or through others."""
    found, ahead = set(), [start]
    while ahead:
        cites = needs[ahead.pop()]
        new = {k for k in among if ids[k] in cites} - found
        found |= new
        ahead += new
    return found


def read_arguments(text: str | None) -> tuple[object, set[str]]:
    """The value of a call's arguments and the calls it cites; ValueError if it cannot be written as JSON in UTF-8 again."""
    try:
        value = json.loads(text)
        canonical(value).encode("utf-8")
        return value, cited(value)
    except (TypeError, RecursionError) as error:
        raise ValueError("missing or nested too deeply") from error


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per tool call, and per result without a call.

    ``messages`` has conv_id, turn, role, text, ``tool_calls`` (an array of id,
    name, arguments as JSON) and ``tool_call_id`` (of messages with role tool).
    Returns conv_id, turn, ``place`` in the message's order, call_id, name,
    ``valid``, ``errors``, result_turn, ``status`` (linked, no result, no call)
    and ``record``, the call with its result as canonical JSON.
    """
    def check(batch: pd.Series) -> pd.Series:
        out = []
        for calls in batch:
            values, needs, errors = [], [], []
            for c in calls:
                value, cites, schema = None, set(), schemas.get(c["name"])
                try:
                    value, cites = read_arguments(c["arguments"])
                    errors.append(["unknown tool"] if schema is None else schema_errors(value, schema))
                except ValueError:
                    errors.append(["arguments are not JSON"])
                values.append(value)
                needs.append(cites)
            order, circle = call_order([c["id"] for c in calls], needs)
            out.append([{"id": calls[i]["id"], "name": calls[i]["name"], "place": k, "arguments": canonical(values[i]),
                         "errors": errors[i] + ["cites itself"] * (i in circle)} for k, i in enumerate(order)])
        return pd.Series(out, dtype=object)

    def write(ids: pd.Series, names: pd.Series, arguments: pd.Series, results: pd.Series) -> pd.Series:
        return pd.Series([f'{{"arguments":{a or "null"},{canonical({"id": i, "name": n, "result": r})[1:]}'
                          for i, n, a, r in zip(ids, names, arguments, results)], dtype=object)

    calls = messages.where(F.size("tool_calls") > 0).select("conv_id", "turn", F.explode(F.pandas_udf(check, CHECKED)("tool_calls")).alias("c")) \
        .select("conv_id", "turn", "c.place", F.col("c.id").alias("call_id"), "c.name", "c.arguments", "c.errors")
    results = messages.where("role = 'tool'").select("conv_id", F.col("tool_call_id").alias("call_id"), F.col("turn").alias("result_turn"), F.col("text").alias("result"))
    first = results.groupBy("conv_id", "call_id").agg(F.min(F.struct("result_turn", "result")).alias("r")).select("conv_id", "call_id", "r.*", F.lit(True).alias("_answered"))
    called = messages.select("conv_id", F.explode("tool_calls.id").alias("call_id"))
    stray = results.join(called, ["conv_id", "call_id"], "left_anti")
    linked = staged(calls.withColumn("_called", F.lit(True)).join(first, ["conv_id", "call_id"], "left")
                    .unionByName(stray, allowMissingColumns=True), "tool_links")
    status = F.when(F.col("_called").isNull(), "no call").when(F.col("_answered").isNull(), "no result").otherwise("linked")
    return linked.select("conv_id", "turn", "place", "call_id", "name", (F.size("errors") == 0).alias("valid"), "errors", "result_turn",
                         status.alias("status"), F.pandas_udf(write, "string")("call_id", "name", "arguments", "result").alias("record"))
