"""Format chats with tool calls for training: link, order, validate, serialise.

An assistant turn may call several tools at once, and a call may use the result of
another call of its turn: an argument ``"$<id>"`` stands for it.  Each turn's calls are
put in topological order.  Results are joined to their calls by identifier, wherever
they were logged, and take their places.
"""

from __future__ import annotations

import json
from graphlib import CycleError, TopologicalSorter
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.texts import map_rows

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "object": dict, "array": list, "null": type(None)}


def canonical(value: Any) -> str:
    """JSON with sorted keys, no spaces and no escapes that are not needed."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def references(value: Any) -> set[str]:
    """Identifiers of the calls whose results an argument uses."""
    if isinstance(value, str):
        return {value[1:]} if value.startswith("$") else set()
    inner = value.values() if isinstance(value, dict) else value if isinstance(value, list) else ()
    return set().union(*map(references, inner))


def violation(value: Any, schema: dict, calls: set[str], at: str = "arguments") -> str | None:
    """What first breaks a JSON schema (type, enum, properties, required, additionalProperties, items).

    The results of ``calls`` may stand anywhere; other texts with a ``$`` are just texts.
    """
    if isinstance(value, str) and value.startswith("$") and value[1:] in calls:
        return None  # known only when the tools run
    kind = schema.get("type")
    if kind and (not isinstance(value, TYPES[kind]) or (isinstance(value, bool) and kind in ("integer", "number"))):
        return f"{at} is not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{at} lacks {name}"
        for name in sorted(value):
            if name not in known and not schema.get("additionalProperties", True):
                return f"{at} has unknown {name}"
            if found := violation(value[name], known.get(name, {}), calls, f"{at}.{name}"):
                return found
    if isinstance(value, list):
        for i, item in enumerate(value):
            if found := violation(item, schema.get("items", {}), calls, f"{at}[{i}]"):
                return found
    return None


MOST_LEVELS = 200


def parsed_arguments(text: str | None) -> tuple[Any, str | None]:
    """The value of a JSON text, or the text itself and what is wrong with it."""

    def refuse(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        value = json.loads(text or "{}", parse_constant=refuse)
        inner = [value]
        for _ in range(MOST_LEVELS):
            inner = [x for v in inner if isinstance(v, dict | list) for x in (v.values() if isinstance(v, dict) else v)]
        if inner:
            return text, "arguments are nested too deeply"
        canonical(value).encode()  # fails for half a character, as in "\ud800"
        return value, None
    except RecursionError:
        return text, "arguments are nested too deeply"
    except ValueError:
        return text, "arguments are not JSON"


def ordered_calls(calls: list[dict], tools: dict[str, dict]) -> list[tuple[dict, str | None]]:
    """A turn's calls, each after those it uses and else as given, with what is wrong with them."""
    calls = [call or {"id": None, "name": None, "arguments": None} for call in calls]
    parsed: dict[str | int, tuple[dict, str | None]] = {}
    known = {call["id"] for call in calls if call["id"]}
    for place, call in enumerate(calls):
        name = call["name"]
        arguments, problem = parsed_arguments(call["arguments"])
        if name not in tools:
            problem = "unknown tool"
        problem = problem or violation(arguments, tools[name], known) or (None if call["id"] else "no identifier")
        parsed.setdefault(call["id"] or place, ({"id": call["id"], "name": name, "arguments": arguments}, problem))
    uses = {i: sorted(references(call["arguments"]) & parsed.keys()) for i, (call, _) in parsed.items()}
    try:
        return [parsed[i] for i in TopologicalSorter(uses).static_order()]
    except CycleError:
        return [(call, problem or "circular use of results") for call, problem in parsed.values()]


def format_chats(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """One row per message and per tool call, in an order that training can follow.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (array of ``id``,
    ``name``, ``arguments`` as JSON text) and ``tool_call_id`` (on results, whose role is
    ``tool``); ``tools`` maps each tool's name to the JSON schema of its arguments.  Returns
    ``conv_id``, ``turn``, ``step``, ``role``, ``message`` (canonical JSON) and ``problem``.
    Sorting by the first three gives each chat: a message is step 0, and the results of its
    calls follow in topological order.

    A call without result has a NULL ``content``; a result without call keeps its own turn,
    at step -1; arguments that are no proper JSON stay as text, with a ``problem``, and a NULL call has an unknown tool;
    of an identifier used twice in a chat the first call counts; calls without one (NULL
    or empty) all stay, without result and with a ``problem``.  NULL texts stay NULL, repeated results are kept, and other columns are ignored.  No step needs a whole
    chat in one place, so chats may be of any length.
    """

    def write(conv, turn, role, text, calls):
        columns = [], [], [], [], [], []
        for c, t, r, content, given in zip(conv, turn, role, text, calls, strict=True):
            ordered = ordered_calls(given or [], tools)
            message = {"role": r, "content": content} | ({"tool_calls": [call for call, _ in ordered]} if ordered else {})
            rows = [(0, canonical(message), None, None)]
            rows += [(step, call["name"], call["id"] or None, problem) for step, (call, problem) in enumerate(ordered, 1)]
            for step, body, call_id, problem in rows:
                for column, value in zip(columns, (c, t, step, body, call_id, problem), strict=True):
                    column.append(value)
        return columns

    told = messages.where("role IS DISTINCT FROM 'tool'")
    roles = told.select("conv_id", "turn", "role", "text", "tool_calls")
    written = map_rows(roles, write, "conv_id long, turn long, step int, body string, call_id string, problem string")
    spoken = written.where("step = 0").selectExpr(
        "conv_id", "turn", "step", "get_json_object(body, '$.role') AS role", "body AS message", "problem"
    )
    calls = (
        written.where("step > 0")
        .groupBy("conv_id", "call_id", F.expr("IF(call_id IS NULL, struct(turn, step), NULL)").alias("place"))
        .agg(F.min(F.struct("turn", "step", "body", "problem")).alias("call"))
    )
    results = messages.where("role = 'tool'").selectExpr("conv_id", "tool_call_id AS call_id", "turn AS own_turn", "text", "true AS given")
    linked = calls.join(results, ["conv_id", "call_id"], "full").selectExpr(
        "conv_id", "coalesce(call.turn, own_turn) AS turn", "coalesce(call.step, -1) AS step", "call_id", "call.body AS name", "text",
        "CASE WHEN call IS NULL THEN 'no call' WHEN given IS NULL THEN coalesce(call.problem, 'no result') ELSE call.problem END AS problem",
    )

    def answer(conv, turn, step, call_id, name, text, problem):
        parts = zip(call_id, name, text, strict=True)
        body = [canonical({"role": "tool", "tool_call_id": i, "name": n, "content": t}) for i, n, t in parts]
        return conv, turn, step, ["tool"] * len(conv), body, problem

    schema = "conv_id long, turn long, step int, role string, message string, problem string"
    return spoken.union(map_rows(linked, answer, schema))
