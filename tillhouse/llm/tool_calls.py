"""Convert tool-use conversation logs to ordered, validated, canonical JSON. Runs entirely in the JVM.

Messages have ``conv_id``, ``turn``, ``role`` and ``text``. Messages that call tools list them in ``tool_calls``, and
messages with the ``tool`` role reference their call in ``tool_call_id``. Linking and ordering use only ids,
and the text is joined back once at the end. No step collects a whole conversation into one task.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    array_repeat,
    array_sort,
    coalesce,
    col,
    concat,
    explode,
    forall,
    get,
    left,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    transform,
    unhex,
    when,
    zip_with,
)

from tillhouse.llm import json_values
from tillhouse.llm.corpus import let, settle
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import with_row_numbers

# ``arguments`` is a JSON string. ``depends_on`` lists the calls whose results this call needs.
TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
_CALL_KEY = ["conv_id", "call_id"]
# Sort key for logged events. ``slot`` is a call's zero-based index in its message; the message itself sorts first.
_EVENT_ORDER_COLUMNS = ["turn", "message_key", "layer", "slot"]
_MESSAGE_SLOT = -1


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one row per event (message, call or result). ``tools`` maps each tool name to its JSON Schema.

    The columns are ``conv_id``, ``position`` (from 0), ``turn``, ``kind``, ``call_id``, ``json`` and ``problems``.
    Positions form a topological order: messages sort by turn, calls follow their message, a result follows its call
    regardless of where it was logged, and a call comes after the calls and results that it depends on.

    Invalid events are kept, with their validation errors in ``problems``. For a call: ``missing_id``,
    ``duplicate_id``, ``unanswered``, ``cycle`` (in or downstream of a dependency cycle), ``unmet_dependency`` (no such
    call in this or an earlier message), ``unknown_tool``, ``malformed_arguments`` and any schema violations.
    For a result: ``orphan_result`` and ``duplicate_result``.

    Identical rows are deduplicated. Messages with the same turn are ordered by content hash, null turns sort first,
    and a null ``conv_id`` is treated as a regular conversation. A null role or text becomes JSON null, null arguments
    become an empty object, and input without the two tool columns has no calls. Other columns are not read.
    """
    normalized = _normalize_messages(messages)
    events = settle(_extract_events(normalized))
    ordered = _with_positions(settle(_linked(events)))
    contents = normalized.drop("conv_id", "turn").dropDuplicates(["message_key"])
    return _serialize_events(contents.join(settle(ordered), "message_key"), tools)


def _normalize_messages(messages: DataFrame) -> DataFrame:
    optional_columns = {"tool_calls": TOOL_CALLS_TYPE, "tool_call_id": "string"}
    missing = {
        name: lit(None).cast(dtype)
        for name, dtype in optional_columns.items()
        if name not in messages.columns
    }
    df = messages.withColumns(missing).select(
        "conv_id", "turn", "role", "text", *optional_columns
    )
    df = df.withColumn("tool_calls", coalesce(array_compact("tool_calls"), array()))
    return df.withColumn(
        "message_key", unhex(left(sha2(to_json(struct("*")), 256), lit(32)))
    )


def _topological_layers(calls: Column) -> Column:
    """Assign layers to a message's calls using Kahn's algorithm. Calls in or downstream of a cycle get null."""

    def compute_layers(dependencies: Column) -> Column:
        def assign_layer(layers: Column, layer: Column) -> Column:
            def assign_if_ready(current: Column, dep_slots: Column) -> Column:
                return coalesce(
                    current,
                    when(
                        forall(dep_slots, lambda slot: layers[slot].isNotNull()), layer
                    ),
                )

            made_progress = (layer == 0) | coalesce(
                array_contains(layers, layer - 1), lit(False)
            )
            return when(
                made_progress, zip_with(layers, dependencies, assign_if_ready)
            ).otherwise(layers)

        initial_layers = array_repeat(lit(None).cast("int"), size(dependencies))
        return aggregate(
            sequence(lit(0), size(dependencies)), initial_layers, assign_layer
        )

    def resolve_dependencies(ids: Column) -> Column:
        def get_dependency_slots(call: Column) -> Column:
            slots = transform(
                coalesce(call["depends_on"], array()),
                lambda dep: array_position(ids, dep) - 1,
            )
            return F.filter(slots, lambda slot: slot >= 0)

        return transform(calls, get_dependency_slots)

    return let(let(calls["id"], resolve_dependencies), compute_layers)


def _extract_events(messages: DataFrame) -> DataFrame:
    """Return one event per message and per tool call, without the text."""
    calls = col("tool_calls")
    is_result = col("role") == "tool"

    def build_event(
        kind: Column, layer: Column, call_id: Column, name: Column, depends_on: Column
    ) -> Column:
        fields = {
            "kind": kind,
            "layer": layer,
            "call_id": call_id,
            "name": name,
            "depends_on": depends_on,
        }
        return struct(*(value.alias(field) for field, value in fields.items()))

    null = lit(None)
    message_kind = when(is_result, "result").otherwise("message")
    message_event = build_event(
        message_kind, lit(-1), when(is_result, col("tool_call_id")), null, null
    )
    call_events = zip_with(
        calls,
        _topological_layers(calls),
        lambda call, layer: build_event(
            lit("call"), layer, call["id"], call["name"], call["depends_on"]
        ),
    )
    exploded = messages.select(
        "conv_id",
        "turn",
        "message_key",
        posexplode(concat(array(message_event), call_events)),
    )
    events = exploded.select(
        "conv_id",
        "turn",
        "message_key",
        (col("pos") + _MESSAGE_SLOT).alias("slot"),
        "col.*",
    )
    in_cycle = col("layer").isNull()
    return events.withColumns(
        {"in_cycle": in_cycle, "layer": coalesce("layer", lit(2**31 - 1))}
    ).distinct()


def _linked(events: DataFrame) -> DataFrame:
    """Add each event's ``problems`` and ``anchor`` sort key. Duplicate ids resolve to their first occurrence."""
    sort_key = struct(*_EVENT_ORDER_COLUMNS)
    is_call = col("kind") == "call"
    is_result = col("kind") == "result"
    events_with_id = events.filter(col("call_id").isNotNull())
    first_events = events_with_id.groupBy(*_CALL_KEY).agg(
        F.min(when(is_call, struct(sort_key.alias("place"), "name"))).alias("call"),
        F.min(when(is_result, sort_key)).alias("answer"),
    )
    # The build side has one row per id, so duplicate ids cannot skew its hash tables.
    first_events = settle(first_events).hint("shuffle_hash")
    first_call = col("call.place")

    dependencies = events.select(
        "conv_id", *_EVENT_ORDER_COLUMNS, explode("depends_on").alias("call_id")
    )
    is_forward_ref = struct(
        first_call["turn"].alias("turn"), first_call["message_key"].alias("message_key")
    ) > struct(*_EVENT_ORDER_COLUMNS[:2])
    unmet = skew_join(
        dependencies, first_events, _CALL_KEY, "left", nulls_match=True
    ).filter(first_call.isNull() | is_forward_ref)
    unmet = unmet.select("message_key", "slot", lit(True).alias("unmet")).distinct()

    linked = skew_join(events_with_id, first_events, _CALL_KEY, nulls_match=True)
    linked = linked.unionByName(
        events.filter(col("call_id").isNull()), allowMissingColumns=True
    )
    checks = {
        "missing_id": is_call & col("call_id").isNull(),
        "duplicate_id": is_call & (first_call != sort_key),
        "unanswered": is_call & col("answer").isNull(),
        "cycle": col("in_cycle"),
        "unmet_dependency": col("unmet"),
        "orphan_result": is_result & first_call.isNull(),
        "duplicate_result": is_result & (col("answer") != sort_key),
    }
    return linked.join(unmet, ["message_key", "slot"], "left").select(
        *_CALL_KEY,
        *_EVENT_ORDER_COLUMNS,
        "kind",
        coalesce(when(is_result, first_call), sort_key).alias("anchor"),
        when(is_result, col("call.name")).otherwise(col("name")).alias("name"),
        _true_condition_names(checks).alias("problems"),
    )


def _with_positions(linked: DataFrame) -> DataFrame:
    """Add each event's ``position``. Calls in a layer can run in parallel, so they all precede their results."""
    anchor = col("anchor")
    order = [
        col("conv_id"),
        *(anchor[name] for name in _EVENT_ORDER_COLUMNS[:-1]),
        col("kind") == "result",
        anchor["slot"],
    ]
    numbered = with_row_numbers(
        linked, [*order, *map(col, _EVENT_ORDER_COLUMNS)], settle
    ).drop("anchor", "layer")
    conv_starts = numbered.groupBy("conv_id").agg(F.min("row_no").alias("first_row_no"))
    joined = skew_join(numbered, conv_starts, ["conv_id"], nulls_match=True)
    return joined.withColumn("position", col("row_no") - col("first_row_no")).drop(
        "row_no", "first_row_no"
    )


def _serialize_events(events: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    call = col("call")
    arguments = col("arguments")
    name = col("name")
    is_call = col("kind") == "call"
    events = events.withColumn("call", get("tool_calls", col("slot")))
    raw_arguments = coalesce(call["arguments"], lit("{}"))
    events = events.withColumn(
        "arguments", when(is_call, json_values.parse_variant(raw_arguments))
    )

    violations = reduce(
        lambda cases, tool: cases.when(
            name == tool, json_values.schema_violations(arguments, tools[tool])
        ),
        tools,
        when(~is_call, array()).when(arguments.isNull(), lit(["malformed_arguments"])),
    ).otherwise(lit(["unknown_tool"]))
    call_json = _to_sorted_json(
        arguments=coalesce(arguments, call["arguments"].cast("variant")),
        depends_on=array_sort(array_distinct(coalesce(call["depends_on"], array()))),
        id=col("call_id"),
        name=name,
        role=col("role"),
    )
    result_json = _to_sorted_json(
        content=col("text"), name=name, role=col("role"), tool_call_id=col("call_id")
    )
    message_json = _to_sorted_json(content=col("text"), role=col("role"))
    return events.select(
        "conv_id",
        "position",
        "turn",
        "kind",
        "call_id",
        when(is_call, call_json)
        .when(col("kind") == "result", result_json)
        .otherwise(message_json)
        .alias("json"),
        concat("problems", violations).alias("problems"),
    )


def _to_sorted_json(**fields: Column) -> Column:
    return to_json(
        struct(*(fields[key].alias(key) for key in sorted(fields))),
        {"ignoreNullFields": "false"},
    )


def _true_condition_names(conditions: Mapping[str, Column]) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
