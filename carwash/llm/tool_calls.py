"""Link the tool calls of conversations to their results, put them in order and
write them as canonical JSON.

Calls and results meet by a hash join on conversation and call id, after the
rows of each id have been folded into one, so an id that is used over and over
costs nothing. A call may use earlier results: ``{"$result": "<call id>"}``
stands anywhere in its arguments. Its step is one more than that of the last
call it waits for. Conversations are ordered in one grouped pass. Those with more
than ``GROUP_LINKS`` calls and references need not fit into one task: their steps
are found by joins, one round for each link of the longest chain.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from carwash.llm.frames import derive
from carwash.session import broadcast_if_small, pin

RESULT = "$result"
GROUP_LINKS = 50_000
_SURROGATE = re.compile("[\ud800-\udfff]")
_TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}
FIELDS = [StructField("needs", ArrayType(StringType())), StructField("errors", ArrayType(StringType())),
          StructField("json", StringType())]


def _is_number(value) -> bool:
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def _has_type(value, kind: str | list[str]) -> bool:
    if isinstance(kind, list):
        return any(_has_type(value, k) for k in kind)
    if kind in ("number", "integer"):
        return _is_number(value) and (kind == "number" or value == int(value))
    return isinstance(value, _TYPES[kind])


def problems(value, schema: dict, path: str = "arguments") -> list[str]:
    """What is wrong with ``value`` by a JSON schema (type, enum, minimum,
    maximum, items, properties, required, additionalProperties). A reference to
    a result may stand for any value."""
    if isinstance(value, dict) and value.keys() == {RESULT}:
        return []
    if "type" in schema and not _has_type(value, schema["type"]):
        kinds = schema["type"]
        return [f"{path}: not of type {' or '.join(kinds) if isinstance(kinds, list) else kinds}"]
    found = []
    if "enum" in schema and value not in schema["enum"]:
        found.append(f"{path}: not an allowed value")
    if "minimum" in schema and _is_number(value) and value < schema["minimum"]:
        found.append(f"{path}: below {schema['minimum']}")
    if "maximum" in schema and _is_number(value) and value > schema["maximum"]:
        found.append(f"{path}: above {schema['maximum']}")
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            found += problems(item, schema["items"], f"{path}[{i}]")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{path}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in known:
                found += problems(value[name], known[name], f"{path}.{name}")
            elif schema.get("additionalProperties") is False:
                found.append(f"{path}.{name}: not known")
    return found


def references(value) -> set[str]:
    """Ids of the calls whose results ``value`` uses."""
    if isinstance(value, dict):
        if value.keys() == {RESULT}:
            return {str(value[RESULT])}
        return set().union(*map(references, value.values()))
    return set().union(*map(references, value)) if isinstance(value, list) else set()


def canonical(value) -> str:
    """JSON with sorted keys, no spaces and no escapes that aren't needed."""
    return _writable(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False))


def _writable(text: str) -> str:
    """``text`` with halves of surrogate pairs, which UTF-8 lacks, as JSON escapes."""
    return _SURROGATE.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def _finite(number: str) -> float:
    """A number of the arguments; JSON allows more than a double can hold."""
    value = float(number)
    if math.isinf(value):
        raise OverflowError(number)
    return value


def _no_constant(name: str):
    raise ValueError(name)


def describe(call_id: str | None, tool: str | None, arguments: str | None, result: str | None,
             schemas: dict[str, dict]) -> tuple[list[str], list[str], str]:
    """Needed calls, errors and canonical JSON of one call."""
    errors, needs = [], set()
    try:
        value = json.loads(arguments or "{}", parse_constant=_no_constant, parse_float=_finite)
        needs = references(value)
        errors += problems(value, schemas[tool]) if tool in schemas else ["tool: not known"]
        text = canonical({"id": call_id, "name": tool, "arguments": value, "result": result})
    except (ValueError, RecursionError, OverflowError) as problem:
        needs, errors = set(), ["arguments: number too large" if isinstance(problem, OverflowError) else "arguments: not JSON"]
        text = canonical({"id": call_id, "name": tool, "arguments": arguments, "result": result})
    return sorted(map(_writable, needs)), [_writable(e) for e in errors], text


def call_steps(needs: dict[str, list[str]]) -> dict[str, int]:
    """The step of each call of a conversation, by the calls it needs. Calls that
    wait for one that isn't there, or for themselves, have none."""
    users, left = defaultdict(list), {call: len(own) for call, own in needs.items()}
    for call, own in needs.items():
        for need in own:
            users[need].append(call)
    steps = {call: 0 for call, n in left.items() if not n}
    ready = list(steps)
    for call in ready:  # grows: each call comes after all it needs, so its last need is its latest
        for user in users[call]:
            left[user] -= 1
            if not left[user]:
                steps[user] = steps[call] + 1
                ready.append(user)
    return steps


def _steps(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``step`` of the calls whose chain of needs ends."""
    links = calls.groupBy("conv_id").agg(F.sum(F.size("needs") + 1).alias("links"))
    large = pin(links.where(F.col("links") > GROUP_LINKS).select("conv_id"))
    known = broadcast_if_small(large)
    grouped = calls.join(known, "conv_id", "left_anti").groupBy("conv_id").agg(
        F.collect_list(F.struct("call_id", "needs")).alias("calls"))
    kind = ArrayType(StructType([StructField("call_id", StringType()), StructField("step", IntegerType())]))

    def compute(column: pa.Array) -> list[pa.Array]:
        found = [call_steps({c["call_id"]: c["needs"] for c in own}) for own in column.to_pylist()]
        return [pa.array([[{"call_id": c, "step": n} for c, n in own.items()] for own in found],
                         pa.list_(pa.struct([("call_id", pa.string()), ("step", pa.int32())])))]

    steps = derive(grouped, "calls", [StructField("steps", kind)], compute).select("conv_id", F.inline("steps"))
    return steps if large.isEmpty() else steps.union(_steps_by_rounds(calls.join(known, "conv_id", "left_semi")))


def _steps_by_rounds(calls: DataFrame) -> DataFrame:
    """The same for conversations of any size. A round settles the calls whose
    needs were settled in earlier ones."""
    waits = calls.select("conv_id", "call_id", F.explode("needs").alias("need"))
    done = pin(calls.where(F.size("needs") == 0).select("conv_id", "call_id", F.lit(0).alias("step")))
    steps, todo = [done], pin(waits.withColumn("ready", F.lit(None).cast("int")))
    while not done.isEmpty() and not todo.isEmpty():
        latest = done.select("conv_id", F.col("call_id").alias("need"), F.col("step").alias("new"))
        todo = pin(todo.join(latest, ["conv_id", "need"], "left")
                   .select("conv_id", "call_id", "need", F.coalesce("ready", "new").alias("ready")))
        done = pin(todo.groupBy("conv_id", "call_id").agg((F.max("ready") + 1).alias("step"),
                                                           F.bool_and(F.col("ready").isNotNull()).alias("all"))
                   .where("all").drop("all"))
        steps.append(done)
        todo = todo.join(done, ["conv_id", "call_id"], "left_anti")
    out = steps[0]
    for more in steps[1:]:
        out = out.union(more)
    return out.select("conv_id", "call_id", "step")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each call id of a conversation.

    ``calls``: conv_id, call_id, turn, tool, arguments (JSON); ``results``:
    conv_id, call_id, turn, content. Returns conv_id, call_id, turn, ``step``
    (order by it, then by turn), ``status``, ``errors`` and ``json``.

    Of repeated calls or results the earliest counts (ties: the smaller text).
    Status: ``ok``; ``invalid`` arguments; ``no_result``; ``no_call`` (a result
    alone); ``blocked``, if what it waits for is missing or never done (step is
    null). Rows without a conversation or call id can't be linked: each null key
    is one call with status ``no_id``.
    """
    key = ["conv_id", "call_id"]
    first_call = calls.groupBy(*key).agg(F.min(F.struct("turn", "tool", "arguments")).alias("call"))
    first_result = results.groupBy(*key).agg(F.min(F.struct("turn", "content")).alias("result"))
    right = first_result.select(F.col("conv_id").alias("conv"), F.col("call_id").alias("id"), "result")
    linked = first_call.join(
        right, F.col("conv_id").eqNullSafe(F.col("conv")) & F.col("call_id").eqNullSafe(F.col("id")), "full"
    ).select(
        F.coalesce("conv_id", "conv").alias("conv_id"), F.coalesce("call_id", "id").alias("call_id"), "call", "result"
    )
    parts = F.struct("call_id", F.col("call.tool").alias("tool"), F.col("call.arguments").alias("arguments"),
                     F.col("result.content").alias("content"))

    def compute(column: pa.Array) -> list[pa.Array]:
        found = [describe(r["call_id"], r["tool"], r["arguments"], r["content"], schemas) for r in column.to_pylist()]
        kinds = (pa.list_(pa.string()), pa.list_(pa.string()), pa.string())
        return [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)]

    described = pin(derive(linked.withColumn("parts", parts), "parts", FIELDS, compute))
    real = described.where("conv_id IS NOT NULL AND call_id IS NOT NULL AND call IS NOT NULL")
    return described.join(_steps(real), key, "left").select(
        *key, F.coalesce("call.turn", "result.turn").alias("turn"), "step",
        F.when(F.col("conv_id").isNull() | F.col("call_id").isNull(), "no_id")
        .when(F.col("call").isNull(), "no_call").when(F.size("errors") > 0, "invalid")
        .when(F.col("step").isNull(), "blocked").when(F.col("result").isNull(), "no_result").otherwise("ok").alias("status"),
        F.when(F.col("call").isNotNull(), F.col("errors")).alias("errors"), "json",
    )
