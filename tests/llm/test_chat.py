"""Tests for tool call linking, ordering, validation and serialisation, using synthetic chats."""

import json
import random

import pytest

from skyledger.llm import chat, tool_json
from tests.llm.corpus import with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CHAT_LOG_SCHEMA = f"{TURNS_SCHEMA}, tool_calls {chat.TOOL_CALLS}, tool_call_id string"

ADD_TOOL_SCHEMA = {
    "type": "object",
    "required": ["terms"],
    "additionalProperties": False,
    "properties": {
        "terms": {
            "type": "array",
            "minItems": 1,
            "items": {"type": "integer", "maximum": 9},
        },
        "mode": {"type": ["string", "null"], "enum": ["exact", None]},
    },
}
TOOL_SCHEMAS = {"add": ADD_TOOL_SCHEMA, "any": {}}


def make_tool_call_turn(conv_id, turn, *tool_calls, text=None):
    return conv_id, turn, "assistant", text, list(tool_calls), None


def result(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def make_dependent_call(call_id, *dependencies):
    return call_id, "any", json.dumps([{"$ref": dep_id} for dep_id in dependencies])


def collect_transcripts(spark, rows, schema=CHAT_LOG_SCHEMA, **size_limits):
    log_df = with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(2))
    return chat.format_transcripts(
        chat.link_tool_calls(log_df, TOOL_SCHEMAS), **size_limits
    ).collect()


def steps(row):
    """Summarise each message as `>id` for a call, `<id` for a result, or otherwise its text."""

    def summarise_message(message):
        if "tool_call" in message:
            return f">{message['tool_call']['id']}"
        return f"<{message['id']}" if "id" in message else message["content"]

    return list(map(summarise_message, json.loads(row.transcript)["messages"]))


def test_unordered_log_produces_one_canonical_transcript(spark):
    second_call = "b", "add", '{"terms": [{"$ref": "a"}, 2.0], "mode": null}'
    rows = [
        result(1, 0, "b", "5"),
        (1, 1, "user", "Süm?", None, None),
        make_tool_call_turn(
            1, 2, second_call, ("a", "add", '{ "terms": [3] }'), text="Wait."
        ),
        (1, 3, "assistant", "5", None, None),
        result(1, 900, "a", "3"),
    ]
    [row] = collect_transcripts(spark, rows + rows[:2])
    assert (row.n_messages, row.problems) == (7, [])
    assert row.transcript == (
        '{"messages":[{"content":"Süm?","role":"user"},{"content":"Wait.","role":"assistant"},'
        '{"role":"assistant","tool_call":{"arguments":{"terms":[3]},"id":"a","name":"add"}},'
        '{"content":"3","id":"a","role":"tool"},{"role":"assistant","tool_call":'
        '{"arguments":{"mode":null,"terms":[{"$ref":"a"},2]},"id":"b","name":"add"}},'
        '{"content":"5","id":"b","role":"tool"},{"content":"5","role":"assistant"}]}'
    )


def test_random_dependencies_are_sorted_topologically(spark):
    rng, rows, dependencies = random.Random(0), [], {}
    for conv_id in range(40):
        ids = [f"c{n}" for n in range(8)]
        dependencies[conv_id] = {
            c: rng.sample(ids[:n], rng.randint(0, n)) for n, c in enumerate(ids)
        }
        for turn, turn_call_ids in enumerate((ids[:5], ids[5:])):
            shuffled_ids = rng.sample(turn_call_ids, len(turn_call_ids))
            rows.append(
                make_tool_call_turn(
                    conv_id,
                    turn,
                    *(
                        make_dependent_call(c, *dependencies[conv_id][c])
                        for c in shuffled_ids
                    ),
                )
            )
        rows += [result(conv_id, rng.randrange(9), call_id) for call_id in ids]
    transcripts = collect_transcripts(spark, rows)
    assert len(transcripts) == 40
    for row in transcripts:
        index_of = steps(row).index
        assert (row.n_messages, row.problems) == (16, [])
        for call_id, dep_ids in dependencies[row.conv_id].items():
            assert index_of(f"<{call_id}") == index_of(f">{call_id}") + 1
            assert all(
                index_of(f"<{dep_id}") < index_of(f">{call_id}") for dep_id in dep_ids
            )


def test_reports_each_validation_error_without_dropping_messages(spark):
    call_a = make_dependent_call("a")
    call_b = make_dependent_call("b", "a")
    result_a = result(0, 1, "a")
    cases = {
        "unknown_tool": [make_tool_call_turn(0, 0, ("a", None, None)), result_a],
        "malformed_arguments": [make_tool_call_turn(0, 0, ("a", "add", "{")), result_a],
        "invalid_arguments: $.terms required": [
            make_tool_call_turn(0, 0, None, ("a", "add", None)),
            result_a,
        ],
        "cyclic_reference": [
            make_tool_call_turn(0, 0, make_dependent_call("a", "a")),
            result_a,
        ],
        "unknown_reference": [
            make_tool_call_turn(0, 0, make_dependent_call("a", "z")),
            result_a,
        ],
        "forward_reference": [
            make_tool_call_turn(0, 0, call_b),
            result(0, 1, "b"),
            make_tool_call_turn(0, 2, call_a),
            result_a,
        ],
        "duplicate_call": [
            make_tool_call_turn(0, 0, call_a),
            result_a,
            make_tool_call_turn(0, 2, call_a),
        ],
        "duplicate_result": [
            make_tool_call_turn(0, 0, call_a),
            result_a,
            result(0, 1, "a", "again"),
        ],
        "missing_result": [make_tool_call_turn(0, 0, make_dependent_call(None))],
        "orphan_result": [result_a, result(0, 2, None)],
        "unknown_role": [(0, 0, None, None, [], None)],
        "unplaced": [(0, None, "user", "x" * 3_000_000, None, None)],
    }
    rows = [(n, *row[1:]) for n, case in enumerate(cases.values()) for row in case]
    actual = sorted(
        (row.conv_id, row.problems, len(steps(row)))
        for row in collect_transcripts(spark, rows)
    )
    assert actual == [
        (n, [problem], len(cases[problem])) for n, problem in enumerate(cases)
    ]


def test_transcript_size_is_bounded(spark):
    rows = [(1, n, "user", str(n)) for n in range(250)]
    rows += [
        (conv_id, 0, "user", str(n)) for n in range(1_000) for conv_id in (2, None)
    ]
    transcripts = collect_transcripts(
        spark, rows, TURNS_SCHEMA, turns_per_part=100, messages_per_piece=100
    )
    assert sum(row.n_messages for row in transcripts) == len(rows)
    assert max(row.n_messages for row in transcripts) < 150
    parts = sorted((row.part, steps(row)) for row in transcripts if row.conv_id == 1)
    assert [text for _, texts in parts for text in texts] == list(map(str, range(250)))


def test_concatenated_pieces_equal_unsplit_transcript(spark):
    # Synthetic logs: chained calls, skew on a single or null turn, and one row with many calls.
    rows = []
    for n in range(-10, 50):
        dependencies = [f"c{n - 1}"] * (n > -10)
        rows += [(1, 2 * n, "user", f"q{n}", None, None), result(1, 900, f"c{n}")]
        rows.append(
            make_tool_call_turn(
                1, 2 * n + 1, make_dependent_call(f"c{n}", *dependencies), text=f"a{n}"
            )
        )
    hot_keys = (2, 5), (2, None), (None, 0), (None, None), (3, 2**63 - 1)
    rows += [
        result(conv_id, turn, f"r{n}") for conv_id, turn in hot_keys for n in range(300)
    ]
    rows += [(2, turn, "user", str(turn), None, None) for turn in range(10)]
    rows.append(
        make_tool_call_turn(
            4,
            0,
            *(make_dependent_call(f"c{n}") for n in range(30)),
            make_dependent_call("last", "nowhere"),
        )
    )
    rows += [result(4, 1, f"c{n}") for n in range(30)]

    split_rows = collect_transcripts(spark, rows + rows[::3], messages_per_piece=7)
    unsplit_rows = collect_transcripts(spark, rows)
    assert sum(row.n_messages for row in split_rows) == sum(
        row.n_messages for row in unsplit_rows
    )
    for expected in unsplit_rows:
        pieces = sorted(
            (row for row in split_rows if row[:2] == expected[:2]),
            key=lambda row: row.piece,
        )
        assert [step for row in pieces for step in steps(row)] == steps(expected)
        assert [row.piece for row in pieces] == list(range(len(pieces)))
        assert all(1 <= row.n_messages <= 8 for row in pieces)
        assert not any(steps(row)[-1].startswith(">c") for row in pieces)
        assert (
            sorted({problem for row in pieces for problem in row.problems})
            == expected.problems
        )
    assert all(
        ("unknown_reference" in row.problems) == (">last" in steps(row))
        for row in split_rows
    )


def test_duplicate_rows_do_not_split_short_conversation(spark):
    rows = [
        (1, 0, "user", "hi", None, None),
        make_tool_call_turn(1, 1, make_dependent_call("a")),
        result(1, 2, "a"),
    ]
    [row] = collect_transcripts(spark, rows * 50, messages_per_piece=3)
    assert (steps(row), row.n_messages, row.problems) == (["hi", ">a", "<a"], 3, [])


def test_empty_table(spark):
    assert not collect_transcripts(spark, [], TURNS_SCHEMA)


@pytest.mark.parametrize(
    "arguments, breaches",
    [
        ('{"terms": [1, 2.0, {"$ref": "a"}], "mode": "exact"}', []),
        ('{"terms": [true, 1.5]}', ["$.terms[0] type", "$.terms[1] type"]),
        ('{"terms": [9, 10], "y": 1}', ["$.terms[1] maximum", "$.y unexpected"]),
        ('{"terms": [], "mode": "x"}', ["$.terms minItems", "$.mode enum"]),
        ("[]", ["$ type"]),
    ],
)
def test_reports_schema_violations(arguments, breaches):
    assert (
        list(tool_json.find_violations(tool_json.parse(arguments), ADD_TOOL_SCHEMA))
        == breaches
    )


@pytest.mark.parametrize(
    "text",
    ["NaN", "1e999", '"\\ud800"', "{} x", "[" * 200 + "]" * 200, "[" * 10**6],
    ids=len,
)
def test_parse_rejects_input_without_canonical_form(text):
    with pytest.raises(ValueError):
        tool_json.parse(text)


def test_rejects_unsupported_schema_keywords():
    with pytest.raises(ValueError, match="oneOf"):
        tool_json.check_schema({"properties": {"a": {"items": {"oneOf": []}}}})
