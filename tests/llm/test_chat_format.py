"""Tests for tool-call linking on handwritten conversations. All turns are synthetic."""

import json
import random

import pytest

from rangebook.llm import chat_format
from rangebook.llm.chat_format import TOOL_CALLS_SCHEMA, format_chats
from rangebook.llm.tool_json import canonical, matches_schema, parse_json_object
from tests.llm.support import read_sample_rows

MESSAGE_SCHEMA = (
    f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_SCHEMA},"
    " tool_call_id string, position string, chat string"
)
TOOL_SCHEMA = {
    "properties": {"n": {"type": "integer", "minimum": 0}},
    "required": ["n"],
}


@pytest.fixture
def tools(spark):
    rows = [("count", json.dumps(TOOL_SCHEMA))] * 2 + [(None, None), ("broken", "{")]
    rows.append(("exotic", '{"properties": {"n": {"multipleOf": 2}}}'))
    return spark.createDataFrame(rows, "name string, parameters string")


@pytest.fixture(params=["within_tasks", "across_tasks"])
def either_join(request, monkeypatch) -> None:
    """Run a test twice: with defaults, and as if the tool schemas were too large to broadcast."""
    if request.param == "across_tasks":
        monkeypatch.setattr(chat_format, "BROADCAST_BYTES", -1)


def make_message(conv_id, turn, role, text, calls=None, answers=None) -> tuple:
    return conv_id, turn, role, text, calls, answers, "mine", "mine"


def make_tool_call(call_id, *depends_on, name="count", arguments='{"n": 1}') -> tuple:
    return call_id, name, arguments, list(depends_on)


def make_tool_exchange(
    conv_id: int, *calls: tuple, turn: int = 0, role: str = "assistant"
) -> list[tuple]:
    results = [
        make_message(conv_id, turn + 1, "tool", "done", answers=call[0])
        for call in calls
    ]
    return [make_message(conv_id, turn, role, None, list(calls)), *results]


def test_calls_are_ordered_linked_and_serialized_as_canonical_json(
    spark, tools, either_join
):
    calls = [
        make_tool_call("b", "a", arguments='{ "z": "\\u00e9", "n": 2.0 }'),
        None,
        make_tool_call("a"),
    ]
    rows = [
        make_message(1, 0, "user", 'Count "it"\n'),
        make_message(1, 1, "assistant", None, calls),
        make_message(1, 2, "tool", "two", answers="b"),
        make_message(1, 3, "user", "Well?"),
        make_message(1, 4, "tool", "one", answers="a"),
    ]
    (chat,) = format_chats(
        spark.createDataFrame(rows * 2, MESSAGE_SCHEMA), tools
    ).collect()
    assert chat.json == (
        '{"messages":[{"content":"Count \\"it\\"\\n","role":"user"},'
        '{"content":null,"role":"assistant","tool_calls":['
        '{"arguments":{"n":1},"id":"a","name":"count"},'
        '{"arguments":{"n":2,"z":"é"},"id":"b","name":"count"}]},'
        '{"content":"one","role":"tool","tool_call_id":"a"},'
        '{"content":"two","role":"tool","tool_call_id":"b"},'
        '{"content":"Well?","role":"user"}]}'
    )
    assert (chat.part, chat.n_messages, chat.n_calls, chat.valid) == (0, 5, 2, True)


def test_reports_all_validation_errors_without_dropping_messages(
    spark, tools, either_join
):
    cases = {
        "": [
            *make_tool_exchange(0, make_tool_call("a")),
            *make_tool_exchange(0, make_tool_call("b", "a"), turn=2),
        ],
        "empty_message unknown_role": [
            make_message(None, None, None, None),
            make_message(None, None, "user", "x"),
        ],
        "misplaced_call": make_tool_exchange(2, make_tool_call("a"), role="user"),
        "orphan_result": [
            *make_tool_exchange(3, make_tool_call("a")),
            make_message(3, 5, "tool", "again", answers="a"),
        ],
        "missing_result orphan_result": make_tool_exchange(4, make_tool_call(None)),
        "early_result": [
            make_message(5, 0, "tool", "x", answers="a"),
            make_tool_exchange(5, make_tool_call("a"), turn=1)[0],
        ],
        "duplicate_call_id": make_tool_exchange(
            6, make_tool_call("a"), make_tool_call("a")
        ),
        "unknown_tool": make_tool_exchange(
            7, make_tool_call("a", name=None), make_tool_call("b", name="broken")
        ),
        "invalid_arguments": make_tool_exchange(
            8, make_tool_call("a", arguments='{"n": -1}')
        ),
        "unreadable_arguments": make_tool_exchange(
            9, make_tool_call("a", arguments="[" * 100_000)
        ),
        "unmet_dependency": [
            *make_tool_exchange(10, make_tool_call("a", "b")),
            *make_tool_exchange(10, make_tool_call("b"), turn=2),
        ],
        "unsupported_schema": make_tool_exchange(
            12, make_tool_call("a", name="exotic")
        ),
        "dependency_cycle": make_tool_exchange(
            11, make_tool_call("a", "b"), make_tool_call("b", "a"), make_tool_call("c")
        ),
    }
    messages = spark.createDataFrame(
        [row for rows in cases.values() for row in rows], MESSAGE_SCHEMA
    )
    chats = {chat.conv_id: chat for chat in format_chats(messages, tools).collect()}
    for problems, rows in cases.items():
        chat = chats[rows[0][0]]
        assert (chat.problems, chat.valid) == (problems.split(), not problems)
        assert (
            len(json.loads(chat.json)["messages"])
            == chat.n_messages
            == len(set(map(str, rows)))
        )
    assert format_chats(messages.limit(0), tools.limit(0)).count() == 0


def test_splits_long_conversation_and_links_calls_across_parts(
    spark, tools, either_path
):
    rows = [
        make_message(1, turn // 3 * 5000, "user", f"turn {turn}")
        for turn in range(3, 300)
    ]
    rows += [
        make_message(1, 0, "assistant", "y" * 200_000, [make_tool_call("a")]),
        make_message(1, None, "tool", "late", None, "a"),
    ]
    chats = format_chats(
        spark.createDataFrame(rows, MESSAGE_SCHEMA), tools, part_size=100
    )
    parts = chats.orderBy("part").collect()
    messages = json.loads("".join(part.json for part in parts))["messages"]
    assert [part.n_messages for part in parts] == [101, 100, 98]
    assert len(messages) == 299 and messages[1]["content"] == "late"
    turns = [int(message["content"].split()[1]) // 3 for message in messages[2:]]
    assert turns == sorted(turns)


def test_parts_share_validation_result_and_concatenate_to_unsplit_json(spark, tools):
    rows = [
        make_message(1, turn, "user" if turn else "narrator", "x")
        for turn in range(513)
    ]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    parts = format_chats(messages, tools).orderBy("part").collect()
    assert [(p.n_parts, p.problems, p.valid) for p in parts] == [
        (2, ["unknown_role"], False)
    ] * 2
    (unsplit,) = format_chats(messages, tools, part_size=513).collect()
    assert "".join(part.json for part in parts) == unsplit.json


def test_join_strategies_agree_on_random_conversations(spark, tools, monkeypatch):
    choice = random.Random(0).choice
    ids = [None, "", "a", "b", "c"]

    def make_random_call() -> tuple | None:
        depends_on = choice([None, [], [choice(ids)], [choice(ids), choice(ids)]])
        name = choice(["count", "a", None])
        arguments = choice(['{"n": 1}', "{}", "a", None])
        return choice([None, *[(choice(ids), name, arguments, depends_on)] * 5])

    def make_random_message(conv_id: int | None) -> tuple:
        role = choice(["assistant", "tool", "tool", "a", None])
        calls = choice(
            [
                None,
                None,
                [],
                [make_random_call()],
                [make_random_call(), make_random_call(), make_random_call()],
            ]
        )
        return make_message(
            conv_id, choice([None, 0, 1, 2, 3]), role, choice(ids), calls, choice(ids)
        )

    rows = [
        make_random_message(conv_id)
        for conv_id in [None, *range(200)]
        for _ in range(choice([1, 4, 7, 20]))
    ]
    messages = spark.createDataFrame(rows + rows[::5], MESSAGE_SCHEMA)
    default_result = format_chats(messages, tools, part_size=10).collect()
    monkeypatch.setattr(chat_format, "BROADCAST_BYTES", -1)
    no_broadcast_result = format_chats(messages, tools, part_size=10).collect()
    assert sorted(map(str, default_result)) == sorted(map(str, no_broadcast_result))
    without_null_calls = (
        (row[:4], row[4] and list(filter(None, row[4])), row[5]) for row in rows
    )
    assert sum(chat.n_messages for chat in default_result) == len(
        set(map(str, without_null_calls))
    )


def test_short_conversations_are_shuffled_once(spark, tools, capsys):
    format_chats(
        spark.createDataFrame(
            make_tool_exchange(1, make_tool_call("a")), MESSAGE_SCHEMA
        ),
        tools,
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_plain_conversations_round_trip(spark, tools, sample_dir):
    chats = format_chats(
        spark.read.parquet(f"{sample_dir}/conversations.parquet"), tools
    ).collect()
    assert all(canonical(json.loads(chat.json)) == chat.json for chat in chats)
    assert sorted(
        read_sample_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    ) == [
        (chat.conv_id, turn, message["role"], message["content"])
        for chat in sorted(chats)
        for turn, message in enumerate(json.loads(chat.json)["messages"])
    ]


@pytest.mark.parametrize(
    "text",
    [None, "", "[]", '{"a":1,"a":2}', '{"a":NaN}', '{"a":1e999}', '{"a":"\\ud800"}'],
)
def test_json_without_canonical_form_parses_to_none(text):
    assert parse_json_object(text) is None


@pytest.mark.parametrize(
    "schema, good, bad",
    [
        ({"type": "integer"}, 1, True),
        ({"type": ["number", "null"], "maximum": 2}, None, 2.5),
        ({"enum": [1, "a"]}, 1, True),
        ({"const": None}, None, 0),
        (
            {"anyOf": [{"type": "string", "minLength": 2}, {"type": "boolean"}]},
            False,
            "é",
        ),
        ({"items": {"type": "string"}, "maxItems": 2}, ["a"], ["a", 1]),
        (
            {"properties": {"a": {"required": ["b"]}}},
            {"a": {"b": 1}, "c": 2},
            {"a": {}},
        ),
        (
            {"properties": {"a": True}, "additionalProperties": False},
            {"a": 1},
            {"b": 1},
        ),
        ({"minimum": "malformed"}, "text", 1),
        ({"exclusiveMinimum": 0, "description": "a note"}, 0.5, 0),
        ({"pattern": "^a+$"}, "aa", "ab"),
        ({"allOf": [{"minimum": 1}, {"not": {"const": 2}}]}, 3, 2),
        ({"oneOf": [{"type": "integer"}, {"minimum": 2}]}, 1, 2),
        ({"uniqueItems": True}, [1, True], [1, 1]),
        (
            {"items": {"$ref": "#/$defs/a~1b"}, "$defs": {"a/b": {"type": "null"}}},
            [None],
            [0],
        ),
        ({"type": "array", "items": {"$ref": "#"}}, [[], [[]]], [[1]]),
    ],
)
def test_schema_keywords(schema, good, bad):
    assert matches_schema(good, schema) and not matches_schema(bad, schema)
