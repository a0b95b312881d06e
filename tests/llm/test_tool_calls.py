"""Tests for tool call validation and linking. All conversations are synthetic."""

import json

import pytest
from pyspark.sql.functions import col, to_json

from tests.llm.corpora import (
    make_documents_df,
    uses_python_udf,
    with_conflicting_columns,
)
from tillhouse.llm import json_values
from tillhouse.llm.tool_calls import TOOL_CALLS_TYPE, link_tool_calls

MESSAGE_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
BOOKING_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "nights": {"type": "integer", "minimum": 1, "exclusiveMaximum": 30},
        "board": {"enum": ["half", 2, None]},
        "guests": {
            "type": "array",
            "maxItems": 2,
            "items": {"type": "object", "required": ["age"]},
        },
        "notes": {
            "type": ["object", "null"],
            "additionalProperties": {"type": "boolean"},
        },
    },
}
TOOL_SCHEMAS = {"book": BOOKING_SCHEMA, "ping": {}}


def make_tool_call(call_id, *depends_on, name="ping", arguments="{}"):
    return call_id, name, arguments, list(depends_on)


def make_assistant_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_message(conv_id, turn, call_id):
    return conv_id, turn, "tool", f"result {turn}", None, call_id


def collect_events(spark, rows):
    events_df = link_tool_calls(
        with_conflicting_columns(make_documents_df(spark, rows, MESSAGE_SCHEMA)),
        TOOL_SCHEMAS,
    )
    assert not uses_python_udf(events_df)
    events_by_conv = {}
    for row in events_df.orderBy("position").collect():
        assert row.position == len(events_by_conv.setdefault(row.conv_id, []))
        events_by_conv[row.conv_id].append(row)
    return events_by_conv


def test_arguments_are_validated_against_all_schema_constraints(spark):
    cases = {
        '{"city": "Oslo", "nights": 2.0, "board": null, "guests": [{"age": 3}], "notes": {"cot": true}}': [],
        '{"city": "Oslo", "nights": 2e1, "board": 2.0, "notes": null}': [],
        '{"city": "o", "nights": 30}': [
            "$.city: pattern",
            "$.city: minLength",
            "$.nights: exclusiveMaximum",
        ],
        '{"city": null, "nights": "0", "board": "2"}': [
            "$.city: type",
            "$.nights: type",
            "$.board: enum",
        ],
        '{"nights": 0.5, "x": 1}': [
            "$: required city",
            "$.nights: type",
            "$.nights: minimum",
            "$.x: additionalProperties",
        ],
        '{"city": "Oslo", "guests": [{}, 1, {"age": 1}], "notes": {"cot": 1}}': [
            "$.guests: maxItems",
            "$.guests[0]: required age",
            "$.guests[1]: type",
            "$.notes.cot: type",
        ],
        "[]": ["$: type"],
    }
    violations = json_values.schema_violations(
        json_values.parse_variant(col("text")), BOOKING_SCHEMA
    )
    assert (
        dict(
            make_documents_df(spark, enumerate(cases))
            .select("text", violations)
            .collect()
        )
        == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        json_values.schema_violations(col("text"), {"items": {"oneOf": []}})


def test_equivalent_json_values_serialize_identically(spark):
    equivalent_json = [
        '{"b": [1.50, 2e3, {"z": null, "y": "\\u00e9\\n"}], "a": -0}',
        '{"a":0,"b":[1.5,2000,{"y":"é\\n","z":null}]}',
    ]
    input_df = make_documents_df(
        spark, enumerate([*equivalent_json, '{"a": 1, "a": 2}', "{", "{} trailing"])
    )
    serialized_df = input_df.select(to_json(json_values.parse_variant(col("text"))))
    assert [row[0] for row in serialized_df.collect()] == [
        equivalent_json[1],
        equivalent_json[1],
        None,
        None,
        None,
    ]


def test_calls_and_results_are_in_dependency_order(spark):
    booking_call = make_tool_call(
        "c", "a", "b", name="book", arguments='{ "nights": 2,\n"city": "Oslo" }'
    )
    rows = [
        (1, 0, "user", 'Book "it"', None, None),
        make_tool_message(1, 1, "b"),
        make_assistant_message(
            1,
            2,
            booking_call,
            make_tool_call("b", "a"),
            make_tool_call("a"),
            make_tool_call("d"),
        ),
        (1, 3, "assistant", "Done", [], None),
        *(make_tool_message(1, turn, call_id) for turn, call_id in enumerate("cda", 4)),
        make_assistant_message(2, 0, make_tool_call("a")),
        make_tool_message(2, 1, "a"),
    ]
    events_by_conv = collect_events(spark, rows)
    assert [
        f"{row.kind[0]}{row.call_id or ''}" for row in events_by_conv[1]
    ] == "m m ca cd ra rd cb rb cc rc m".split()
    assert not any(row.problems for events in events_by_conv.values() for row in events)
    assert [events_by_conv[1][position].json for position in (0, 8, 9)] == [
        '{"content":"Book \\"it\\"","role":"user"}',
        '{"arguments":{"city":"Oslo","nights":2},"depends_on":["a","b"],"id":"c","name":"book","role":"assistant"}',
        '{"content":"result 4","name":"book","role":"tool","tool_call_id":"c"}',
    ]


def test_invalid_calls_and_results_are_flagged_and_retained(spark):
    rows = [
        make_assistant_message(
            1,
            0,
            make_tool_call("a", "b"),
            make_tool_call("b", "a"),
            make_tool_call("c", "later"),
            make_tool_call("d", "nowhere"),
        ),
        *(
            make_tool_message(1, turn, call_id)
            for turn, call_id in enumerate("abcd", 1)
        ),
        make_assistant_message(1, 9, make_tool_call("later", name="other")),
        make_assistant_message(
            2,
            0,
            make_tool_call("a", arguments="{"),
            make_tool_call("a", name="book"),
            make_tool_call(None, arguments=None),
        ),
        *(
            make_tool_message(2, turn, call_id)
            for turn, call_id in enumerate(["a", "a", "b", None], 1)
        ),
    ]
    problems_by_conv = {
        conv_id: [row.problems for row in events if row.problems]
        for conv_id, events in collect_events(spark, rows).items()
    }
    assert problems_by_conv[1] == [
        *[["unmet_dependency"]] * 2,
        ["cycle"],
        ["cycle"],
        ["unanswered", "unknown_tool"],
    ]
    assert problems_by_conv[2] == [
        ["malformed_arguments"],
        ["duplicate_id", "$: required city"],
        ["missing_id", "unanswered"],
        ["duplicate_result"],
        ["orphan_result"],
        ["orphan_result"],
    ]


def test_ordering_is_deterministic_with_nulls_ties_duplicates_and_long_conversations(
    spark,
):
    dependency_chain = [make_tool_call(str(n), str(n + 1)) for n in range(199)] + [
        make_tool_call("199")
    ]
    rows = [
        (None, None, None, None, [None], None),
        make_assistant_message(None, 1, ("a", "ping", None, None)),
        make_tool_message(None, 2, "a"),
        *[(1, 0, "user", "long " * 100_000, None, None)] * 2,
        (1, 0, "user", "", None, None),
        make_assistant_message(2, 0, *dependency_chain),
        *((3, turn, "user", str(turn), None, None) for turn in range(1000)),
    ]
    events_by_conv = collect_events(spark, rows)
    assert [row.kind for row in events_by_conv[None]] == [
        "message",
        "message",
        "call",
        "result",
    ]
    assert not any(row.problems for row in events_by_conv[None])
    assert json.loads(events_by_conv[None][0].json) == {"content": None, "role": None}
    assert len(events_by_conv[1]) == 2
    assert [row.call_id for row in events_by_conv[2][1:]] == [
        str(n) for n in reversed(range(200))
    ]
    assert [row.turn for row in events_by_conv[3]] == list(range(1000))
    assert collect_events(spark, rows[::-1]) == events_by_conv


def test_handles_missing_tool_columns_and_empty_input(spark):
    base_schema = "conv_id long, turn long, role string, text string"
    assert (
        link_tool_calls(make_documents_df(spark, [], base_schema), {}).collect() == []
    )
    (row,) = link_tool_calls(
        make_documents_df(spark, [(1, 5, "user", "Hi")], base_schema), {}
    ).collect()
    assert tuple(row) == (
        1,
        0,
        5,
        "message",
        None,
        '{"content":"Hi","role":"user"}',
        [],
    )
