"""Chat transcripts with tool calls: linked, ordered, validated and written as canonical JSON.

Results are joined to their calls by identifier.  A call may use another
call's result by naming it in its arguments (``{"$ref": "<call id>"}``); those
references order the calls, level by level.  Arguments are checked against
each tool's schema.  Every message is a row of its own, so a conversation of
any length is formatted without being gathered in one place.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.workfiles import stored
from tidemark.workers import ship_by_value

REFERENCE = "$ref"
IDS = ["conv_id", "call_id"]
KINDS = {"object": dict, "array": list, "string": str, "boolean": bool, "integer": int, "number": (int, float), "null": type(None)}


def canonical(value: Any) -> str:
    """JSON with sorted keys, no spaces and letters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def references(value: Any) -> Iterator[str]:
    """Call ids that arguments refer to."""
    if isinstance(value, dict):
        if value.keys() == {REFERENCE}:
            yield str(value[REFERENCE])
        else:
            for part in value.values():
                yield from references(part)
    elif isinstance(value, list):
        for part in value:
            yield from references(part)


def fault(value: Any, schema: dict, at: str = "arguments") -> str | None:
    """First way in which a value breaks its schema, or None; a reference fits everywhere.

    Understands ``type`` (one or a list), ``enum``, ``minimum``, ``maximum``, ``properties``,
    ``required``, ``additionalProperties`` (false) and ``items``.
    """
    if isinstance(value, dict) and value.keys() == {REFERENCE}:
        return None
    kinds = schema.get("type", ())
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, KINDS[k]) and (k == "boolean" or not isinstance(value, bool)) for k in kinds):
        return f"{at} is not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is not one of the allowed values"
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{at} is out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{at}.{name} is missing"
        for name, part in sorted(value.items()):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{at}.{name} is not known"
            if found := fault(part, known.get(name, {}), f"{at}.{name}"):
                return found
    if isinstance(value, list) and "items" in schema:
        return next(filter(None, (fault(part, schema["items"], f"{at}[{i}]") for i, part in enumerate(value))), None)
    return None


def no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def read_call(name: str | None, arguments: str | None, schemas: dict[str, dict]) -> tuple[str | None, list[str], str | None]:
    """Canonical arguments, the call ids they refer to, and what is wrong with the call."""
    try:
        value = json.loads(arguments or "", parse_constant=no_constant)
        text = canonical(value)
        text.encode()
        wrong = fault(value, schemas[name]) if name in schemas else "unknown tool"
        return text, sorted(set(references(value))), wrong
    except UnicodeEncodeError:
        return None, [], "arguments hold half a character"
    except RecursionError:
        return None, [], "arguments are nested too deeply"
    except ValueError:
        return None, [], "arguments are not JSON"


def levels(calls: DataFrame) -> DataFrame:
    """Topological level of each call: 0 without references, else one above the highest call referred to.

    ``calls`` has ``conv_id``, ``call_id`` and ``needs``.  Calls on a cycle, or
    behind one, are left out.  References to ids that do not exist are ignored.
    """
    nodes = calls.select(*IDS)
    needed = nodes.withColumnRenamed("call_id", "need")
    waits = stored(calls.select(*IDS, F.explode("needs").alias("need")).join(needed, ["conv_id", "need"]), "references")
    level, found = 0, None
    while True:
        done = nodes.join(waits.select(*IDS), IDS, "left_anti").withColumn("level", F.lit(level))
        done = stored(done if found is None else done.join(found, IDS, "left_anti"), "levels")
        found = done if found is None else found.unionByName(done)
        if waits.isEmpty() or done.isEmpty():
            return found
        settled = done.select("conv_id", F.col("call_id").alias("need"))
        waits = stored(waits.join(settled, ["conv_id", "need"], "left_anti"), "references")
        level += 1


def link_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call or unclaimed result, with ``level`` and ``problem`` (null if there is none).

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``name`` and ``arguments``
    (JSON); ``results`` has ``conv_id``, ``call_id`` and ``content``.  Exact
    repeats of a call count once.  Of different calls with one id, the first
    by turn gets the result and the others are a problem; of several results
    with one id the smallest text counts.  Calls without an id link nothing.
    """
    ship_by_value()

    @F.arrow_udf("arguments string, needs array<string>, wrong string")
    def read(name: pa.Array, arguments: pa.Array) -> pa.Array:
        rows = [read_call(n, a, schemas) for n, a in zip(name.to_pylist(), arguments.to_pylist())]
        return pa.array([dict(zip(("arguments", "needs", "wrong"), r)) for r in rows],
                        pa.struct([("arguments", pa.string()), ("needs", pa.list_(pa.string())), ("wrong", pa.string())]))

    every = stored(calls.select("conv_id", "turn", "call_id", "name", "arguments").distinct()
                   .withColumn("_read", read("name", "arguments")), "calls")
    call = F.struct("turn", "name", "arguments", "_read")
    named = every.where("conv_id is not null and call_id is not null")
    first = named.groupBy(*IDS).agg(F.min(call).alias("_call"))
    ordered = first.join(levels(first.select(*IDS, F.col("_call._read.needs").alias("needs"))), IDS, "left")
    answers = results.groupBy(*IDS).agg(F.min("content").alias("content"), F.lit(True).alias("_answered"))
    linked = ordered.join(answers.hint("shuffle_hash"), IDS, "full")
    problem = (F.when(F.col("_call").isNull(), "result without a call").when(F.col("_call._read.wrong").isNotNull(), F.col("_call._read.wrong"))
               .when(F.col("level").isNull(), "circular references").when(F.col("_answered").isNull(), "call without a result"))
    columns = [*IDS, "_call.turn", "_call.name", F.coalesce("_call._read.arguments", "_call.arguments").alias("arguments")]
    others = every.withColumn("_call", call).join(first.withColumnRenamed("_call", "_first"), IDS, "left").where(
        F.col("_first").isNull() | (F.col("_first") != F.col("_call")))
    odd = F.when(F.col("_first").isNull(), "call without an id").otherwise("repeated id")
    return linked.select(*columns, "level", "content", problem.alias("problem")).unionByName(
        others.select(*columns, F.lit(None).cast("int").alias("level"), F.lit(None).cast("string").alias("content"), odd.alias("problem")))


def format_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Every message of every conversation as canonical JSON, one row each.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Reading a
    conversation by ``turn``, ``level``, ``call_id`` and ``part`` gives each
    turn's text, then its calls, each followed by its result and none before a
    call that it refers to.  Rows with a ``problem`` have no message.
    """
    ship_by_value()

    @F.arrow_udf("string")
    def said(role: pa.Array, text: pa.Array) -> pa.Array:
        return pa.array([canonical({"role": r, "content": t or ""}) for r, t in zip(role.to_pylist(), text.to_pylist())], pa.string())

    @F.arrow_udf("array<string>")
    def called(call_id: pa.Array, name: pa.Array, arguments: pa.Array, content: pa.Array) -> pa.Array:
        rows = zip(*(c.to_pylist() for c in (call_id, name, arguments, content)))
        return pa.array([[canonical({"role": "assistant", "tool_calls": [{"id": i, "type": "function", "function": {"name": n, "arguments": a}}]}),
                          canonical({"role": "tool", "tool_call_id": i, "content": c or ""})] for i, n, a, c in rows], pa.list_(pa.string()))

    linked = link_calls(calls, results, schemas)
    good = linked.where("problem is null").select("conv_id", "turn", "level", "call_id", F.posexplode(
        called("call_id", "name", "arguments", "content")).alias("part", "message"), F.lit(None).cast("string").alias("problem"))
    bad = linked.where("problem is not null").select(
        "conv_id", "turn", "level", "call_id", F.lit(0).alias("part"), F.lit(None).cast("string").alias("message"), "problem")
    text = messages.select("conv_id", "turn", F.lit(-1).alias("level"), F.lit(None).cast("string").alias("call_id"), F.lit(0).alias("part"),
                           said("role", "text").alias("message"), F.lit(None).cast("string").alias("problem"))
    return text.unionByName(good).unionByName(bad)
