"""Tests for tool call formatting. All chat turns, tools and calls are synthetic."""

import json
import random

from pyspark.sql.functions import parse_json

from fundloom.llm.json_schema import violations
from fundloom.llm.tool_calls import TOOL_CALLS_TYPE, format_conversations
from fundloom.session import settings
from tests.support import CLUSTER_LIKE_CONF, create_df, collect_rows

MESSAGE_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string, place int"
TOOL_PARAMETERS_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", 1]},
        "stops": {
            "maxItems": 2,
            "items": {
                "required": ["at"],
                "properties": {"at": {"items": {"type": "number"}}},
            },
        },
    },
}


def make_tool_call_message(turn, *calls, conv_id=1):
    return {
        "conv_id": conv_id,
        "turn": turn,
        "role": "assistant",
        "tool_calls": list(calls),
    }


def call(call_id, *depends_on, name="any", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def result(turn, call_id, conv_id=1):
    return {
        "conv_id": conv_id,
        "turn": turn,
        "role": "tool",
        "text": "done",
        "tool_call_id": call_id,
    }


def formatted(spark, messages, schema=MESSAGE_SCHEMA):
    tools = [
        ("weather", json.dumps(TOOL_PARAMETERS_SCHEMA)),
        ("any", "{}"),
        ("any", None),
        (None, "{}"),
    ]
    formatted_df = format_conversations(
        create_df(spark, schema, messages),
        create_df(spark, "name string, parameters string", tools),
    )
    return sorted(
        formatted_df.collect(), key=lambda row: (row.conv_id or 0, row.position)
    )


def test_schema_violations_report_json_path_and_keyword(spark):
    cases = {
        '{"city": "Rome", "days": 2.0, "unit": 1, "stops": [{"at": 3}]}': [],
        '{"city": "Rome", "days": null}': [],
        '{"city": 12, "days": "3"}': ["$.city: type", "$.days: type"],
        '{"city": "R", "days": 7.5}': [
            "$.city: minLength",
            "$.days: type",
            "$.days: maximum",
        ],
        '{"unit": "1", "other": null}': [
            "$.city: required",
            "$.other: not allowed",
            "$.unit: enum",
        ],
        '{"city": "Rome", "stops": [{}, 1, 2]}': [
            "$.stops: maxItems",
            "$.stops[0].at: required",
        ],
        '{"city": "Rome", "stops": [{"at": [1]}]}': ["$.stops[0].at[0]: too deep"],
        "[]": ["$: type"],
    }
    values_df = create_df(
        spark,
        "value string, schema string",
        [(value, json.dumps(TOOL_PARAMETERS_SCHEMA)) for value in cases],
    )
    assert (
        dict(
            collect_rows(
                values_df.select(
                    "value", violations(parse_json("value"), parse_json("schema"), 3)
                )
            )
        )
        == cases
    )


def test_conversation_is_linked_ordered_and_serialized_as_canonical_json(spark):
    weather_call = call(
        "b",
        "a",
        "a",
        None,
        name="weather",
        arguments='{ "days": 2.0,\n "city": "K\\u00f6ln" }',
    )
    user_message = {"conv_id": 1, "turn": 0, "role": "user", "text": 'Say "hi"\n'}
    rows = formatted(
        spark,
        [
            result(2, "b"),
            user_message,
            make_tool_call_message(1, weather_call, call("a")),
            result(3, "a"),
            user_message,
        ],
    )
    assert [row.json for row in rows] == [
        '{"content":"Say \\"hi\\"\\n","role":"user","type":"message"}',
        '{"role":"assistant","type":"message"}',
        '{"arguments":{},"id":"a","name":"any","role":"assistant","type":"tool_call"}',
        '{"content":"done","role":"tool","tool_call_id":"a","type":"tool_result"}',
        '{"arguments":{"city":"Köln","days":2},"depends_on":["a"],"id":"b","name":"weather","role":"assistant",'
        '"type":"tool_call"}',
        '{"content":"done","role":"tool","tool_call_id":"b","type":"tool_result"}',
    ]
    assert [(row.position, row.problems) for row in rows] == [
        (position, []) for position in range(6)
    ]


def test_invalid_calls_and_results_are_kept_and_flagged(spark):
    messages = [
        make_tool_call_message(
            0,
            call("a", arguments="{} {}"),
            call("b", "gone", name="other"),
            call("a"),
            call(None),
            None,
        ),
        *(result(1, "a"), result(2, "a"), result(3, "b", conv_id=2), result(4, None)),
        *(
            make_tool_call_message(5, call("self", "self", name="weather")),
            result(6, "self"),
        ),
    ]
    rows = [row for row in formatted(spark, messages) if row.type != "message"]
    assert [(row.call_id, row.problems) for row in rows] == [
        ("a", ["malformed arguments"]),
        ("a", []),
        ("b", ["no result", "unknown dependency", "unknown tool"]),
        ("a", ["repeated id"]),
        (None, ["missing id"]),
        ("a", ["repeated result"]),
        (None, ["missing id"]),
        ("self", ["circular dependency", "$.city: required"]),
        ("self", []),
        ("b", ["no call"]),
    ]
    assert json.loads(rows[0].json)["raw_arguments"] == "{} {}"


def test_random_dependencies_are_sorted_topologically_and_only_cycles_are_broken(spark):
    rng, call_ids = random.Random(5), "abcdef"
    dependencies = {
        (conv_id, call_id): rng.sample(call_ids, rng.randint(0, 2))
        for conv_id in range(40)
        for call_id in call_ids
    }
    messages = [
        make_tool_call_message(
            call_ids.index(call_id), call(call_id, *deps), conv_id=conv_id
        )
        for (conv_id, call_id), deps in dependencies.items()
    ]
    messages += [
        result(rng.randrange(9), call_id, conv_id) for conv_id, call_id in dependencies
    ]
    rows_by_key = {
        (row.conv_id, row.call_id, row.type): row for row in formatted(spark, messages)
    }
    for (conv_id, call_id), direct_deps in dependencies.items():
        call_row, reachable = rows_by_key[conv_id, call_id, "tool_call"], set(
            direct_deps
        )
        for _ in call_ids:
            reachable |= {
                transitive_dep
                for dep in reachable
                for transitive_dep in dependencies[conv_id, dep]
            }
        assert (
            rows_by_key[conv_id, call_id, "tool_result"].position
            == call_row.position + 1
        )
        if call_row.problems:
            assert call_row.problems == ["circular dependency"] and call_id in reachable
        else:
            assert all(
                rows_by_key[conv_id, dep, "tool_result"].position < call_row.position
                for dep in direct_deps
            )


def test_long_dependency_chain_preserves_order(spark):
    messages = [
        make_tool_call_message(turn, call(str(turn), *[str(turn - 1)][:turn]))
        for turn in range(3000)
    ]
    with settings(spark, CLUSTER_LIKE_CONF):
        rows = formatted(spark, messages)
    assert [(row.position, row.turn) for row in rows] == [
        (position, position // 2) for position in range(6000)
    ]


def test_handles_nulls_ties_and_long_texts_without_tool_columns(spark):
    schema = "conv_id long, turn long, role string, text string"
    long_text = "word " * 500_000
    messages = [
        (1, None, "user", ""),
        (1, 3, None, long_text),
        (1, 2, "a", None),
        (1, 2, None, "a"),
        (None, 0, None, None),
    ]
    rows = formatted(spark, messages, schema)
    assert [row[:3] for row in rows] == [
        (None, 0, 0),
        (1, 0, 2),
        (1, 1, 2),
        (1, 2, 3),
        (1, 3, None),
    ]
    assert json.loads(rows[3].json) == {"content": long_text, "type": "message"}
    assert formatted(spark, messages[::-1], schema) == rows
    assert formatted(spark, []) == []
