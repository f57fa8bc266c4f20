"""Logged conversations with tool use, as canonical JSON transcripts for training.

A log row has `conv_id`, `turn`, `role` and `text`. It may also have `tool_calls` (a list of `id`,
`name` and `arguments` as JSON text) or, if its role is `tool`, the `tool_call_id` that it answers.

Results are hash-joined to calls by id, wherever they were logged. Messages are then put in a
topological order of three constraints: turns ascend, a result directly follows its call, and a call
follows the results that its arguments refer to. Nothing is dropped for being wrong; each fault is
named in `problems`:

| Problem | Meaning |
| --- | --- |
| `unplaced` | The row has no conversation or no turn |
| `unknown_role` | The role is null or not one of `ROLES` |
| `unknown_tool` | The tool has no schema |
| `malformed_arguments` | The arguments are not JSON, and are kept as a string |
| `invalid_arguments: <path> <keyword>` | They breach the tool's schema |
| `cyclic_reference` | The call waits for its own result, or for a call that does |
| `unknown_reference`, `forward_reference` | It refers to no call, or to one of a later message |
| `duplicate_call`, `duplicate_result` | An earlier one has this id |
| `missing_result`, `orphan_result` | Nothing of the other kind has this id; null matches nothing |
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import tool_json
from skyledger.llm.batches import map_columns
from skyledger.operators.joins import lookup_join, skew_join
from skyledger.operators.ranking import with_rows_before
from skyledger.storage.workspace import materialize, materialize_step

ROLES = ("system", "user", "assistant", "tool")
TOOL_CALLS = "array<struct<id: string, name: string, arguments: string>>"

TURNS_PER_PART = 128
MESSAGES_PER_PIECE = 2_048

# The rows of one turn are numbered in 2**10 bands, so that no task sorts a flooded turn alone.
_BAND_BITS = 10

_CONTENT = ("text", "role", "tool_calls", "tool_call_id")
_EVENT = (
    "step: int, kind: string, call_id: string, message: string, problems: array<string>"
)


def link_tool_calls(log: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per message: `conv_id`, its `place` in the order, its JSON `message` and `problems`.

    `schemas` has the JSON Schema of each tool's arguments. A row's text and each of its calls are
    messages of their own; a faulty reference adds a row without a message. A null text is empty,
    null arguments are `{}`, a row repeated whole repeats its messages at the same places, and rows
    that share a turn are ordered by a hash of their content.

    Only the rows with tool use are joined and stored. The others come straight from the log.
    """
    for schema in schemas.values():
        tool_json.check_schema(schema)
    rows = _with_content_hash(log)
    uses_tools = F.expr(
        "role <=> 'tool' OR tool_calls IS NOT NULL AND size(tool_calls) > 0"
    )
    link = partial(_tool_messages, rows.filter(uses_tools), schemas)
    linked = materialize_step(log.sparkSession, link, "tool-messages")
    messages = linked.unionByName(_plain_messages(rows.filter(~uses_tools)))
    is_known = F.col("role").isin(*ROLES).eqNullSafe(True)
    of_row = F.array(
        F.when(~is_known, "unknown_role"),
        F.when(F.isnull("conv_id") | F.isnull("place.turn"), "unplaced"),
    )
    problems = F.array_compact(F.concat("problems", of_row))
    return messages.select("conv_id", "place", "message", problems.alias("problems"))


def format_transcripts(
    messages: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    messages_per_piece: int = MESSAGES_PER_PIECE,
) -> DataFrame:
    """Gather linked messages: `conv_id`, `part`, `piece`, `n_messages`, `transcript`, `problems`.

    No row grows without bound. A conversation goes on in a new part every `turns_per_part` turns,
    and a part in a new piece every `messages_per_piece` messages, or one message later where that
    keeps a call with its result. Joined by ascending `part` and `piece`, the transcripts give the
    whole conversation in order. Rows without a conversation or turn gather under null, and repeated
    messages count once. The cuts are found from places alone, before the messages are gathered.
    """
    part = ["conv_id", "part"]
    parted = messages.withColumns(
        {"part": F.floor(F.col("place.turn") / turns_per_part), "band": _band()}
    )
    sizes = parted.groupBy(*part).count()
    crowded = materialize(
        sizes.filter(F.col("count") > messages_per_piece), "crowded-parts"
    )
    places = (
        lookup_join(parted, crowded, part, "left_semi")
        .select(*part, "place")
        .distinct()
    )
    starts = materialize(_piece_starts(places, messages_per_piece), "piece-starts")
    begun = F.filter("starts", lambda start: start["place"] <= F.col("place"))
    piece = F.coalesce(F.array_max(begun["piece"]), F.lit(0))
    placed = F.when(F.isnotnull("message"), F.struct("place", "message"))
    in_order = F.sort_array(F.collect_set(placed))["message"]
    return (
        lookup_join(parted, starts, [*part, "band"])
        .groupBy(*part, piece.alias("piece"))
        .agg(
            F.size(F.collect_set(placed)).cast("long").alias("n_messages"),
            F.format_string('{"messages":[%s]}', F.array_join(in_order, ",")).alias(
                "transcript"
            ),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("problems")))).alias(
                "problems"
            ),
        )
    )


def _band() -> Column:
    """A number that ascends with `place` inside a part: the turn, then the content's high bits."""
    turn = F.coalesce("place.turn", F.lit(0)).cast("decimal(19, 0)")
    return turn * 2**_BAND_BITS + F.shiftright("place.content", 64 - _BAND_BITS)


def _piece_starts(places: DataFrame, messages_per_piece: int) -> DataFrame:
    """Per part and band, `starts`: the band's first `place` in each `piece` after piece 0."""
    # Structs are equal even where their fields are null, so unplaced rows are numbered too.
    key = F.struct("conv_id", "part").alias("key")
    # A call's odd step and its result's even one make one block, which is never cut.
    block = "place.turn", "place.content", F.expr("(place.step + 1) DIV 2")
    blocks = (
        places.groupBy(key, *block)
        .agg(F.min("place.step").alias("step"), F.count("*").alias("size"))
        .select("key", F.struct("turn", "content", "step").alias("place"), "size")
        .withColumn("band", _band())
    )
    return (
        with_rows_before(blocks, ["key"], F.col("place"), F.col("band"), F.col("size"))
        .withColumn("piece", F.floor(F.col("rows_before") / messages_per_piece))
        .filter("piece > 0")
        .groupBy("key.conv_id", "key.part", "band", "piece")
        .agg(F.min("place").alias("place"))
        .groupBy("conv_id", "part", "band")
        .agg(F.collect_list(F.struct("place", "piece")).alias("starts"))
    )


def _with_content_hash(log: DataFrame) -> DataFrame:
    optional = {"tool_calls": TOOL_CALLS, "tool_call_id": "string"}
    absent = {
        name: F.lit(None).cast(optional[name])
        for name in optional.keys() - set(log.columns)
    }
    content = F.xxhash64(F.to_json(F.struct(*_CONTENT))).alias("content")
    return log.withColumns(absent).select("conv_id", "turn", *_CONTENT, content)


def _plain_messages(rows: DataFrame) -> DataFrame:
    # As a scalar function, this is left out of any plan that only counts the messages.
    @F.arrow_udf("string")
    def serialise(roles: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_serialise_message, roles.to_pylist(), texts.to_pylist()), pa.string()
        )

    return rows.select(
        "conv_id",
        "role",
        F.struct("turn", "content", F.lit(0).alias("step")).alias("place"),
        serialise("role", "text").alias("message"),
        F.array().alias("problems"),
    )


def _tool_messages(rows: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """The messages of rows with calls or results, each first result moved behind its call."""
    events = materialize(_extract_events(rows, schemas), "chat-events")
    has_id = F.expr("conv_id IS NOT NULL AND call_id IS NOT NULL")
    identity = ["conv_id", "call_id"]

    def first(kind: str) -> DataFrame:
        of_kind = events.filter(has_id & (F.col("kind") == kind))
        return of_kind.groupBy(*identity).agg(F.min("place").alias(kind))

    links = first("call").join(first("result").hint("shuffle_hash"), identity, "full")
    linked = skew_join(events.filter(has_id), links, identity).unionByName(
        events.filter(~has_id), allowMissingColumns=True
    )
    problem = F.expr("""CASE
            WHEN kind = 'call' AND place <> call THEN 'duplicate_call'
            WHEN kind = 'call' AND result IS NULL THEN 'missing_result'
            WHEN kind = 'result' AND call IS NULL THEN 'orphan_result'
            WHEN kind = 'result' AND place <> result THEN 'duplicate_result'
            WHEN kind = 'reference' AND call IS NULL THEN 'unknown_reference'
            WHEN kind = 'reference' AND call > place THEN 'forward_reference'
        END""")
    answers = F.expr("kind = 'result' AND call IS NOT NULL AND place = result")
    after_call = F.col("call").withField("step", F.col("call.step") + 1)
    return linked.select(
        "conv_id",
        "role",
        F.when(answers, after_call).otherwise(F.col("place")).alias("place"),
        "message",
        F.array_compact(F.array_append("problems", problem)).alias("problems"),
    ).filter("message IS NOT NULL OR size(problems) > 0")


def _extract_events(rows: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """The texts, calls, results and references to other rows' calls that the rows hold."""
    unfold = partial(_extract_batch_events, schemas)
    unfolded = map_columns(
        rows, _CONTENT, unfold, f"role string, events array<struct<{_EVENT}>>"
    )
    place = "turn", "content", "step"
    events = unfolded.select("conv_id", "role", "turn", "content", F.inline("events"))
    return events.withColumn("place", F.struct(*place)).drop(*place)


def _extract_batch_events(
    schemas, texts: pa.Array, roles: pa.Array, *tool_use: pa.Array
) -> list:
    rows = zip(*(column.to_pylist() for column in (texts, roles, *tool_use)))
    return [roles, [list(_row_events(schemas, *row)) for row in rows]]


def _serialise_message(role: str | None, text: str | None, **fields) -> str:
    return tool_json.canonical({"role": role, "content": text or "", **fields})


def _row_events(schemas, text, role, calls, answered_id) -> Iterator[tuple]:
    calls = [call for call in calls or () if call is not None]
    if role == "tool":
        yield 0, "result", answered_id, _serialise_message(
            role, text, id=answered_id
        ), []
    elif text or not calls:
        yield 0, "text", None, _serialise_message(role, text), []

    checked = [_check_call(call, schemas) for call in calls]
    ids = [call["id"] for call in calls]
    needs = [set(tool_json.find_references(arguments)) for arguments, _ in checked]
    order, stuck = _topological_order(ids, needs)
    own = set(ids)
    for rank, number in enumerate(order + stuck):
        arguments, problems = checked[number]
        problems = problems + ["cyclic_reference"] * (rank >= len(order))
        call = {
            "id": ids[number],
            "name": calls[number]["name"],
            "arguments": arguments,
        }
        text = tool_json.canonical({"role": role, "tool_call": call})
        # Calls take the odd steps, which leaves room for each one's result.
        yield 2 * rank + 1, "call", ids[number], text, problems
        yield from (
            (2 * rank + 1, "reference", need, None, []) for need in needs[number] - own
        )


def _check_call(call: dict, schemas: Mapping[str, Mapping]) -> tuple[object, list[str]]:
    problems = [] if call["name"] in schemas else ["unknown_tool"]
    try:
        arguments = tool_json.parse(call["arguments"] or "{}")
    except ValueError:
        return call["arguments"], [*problems, "malformed_arguments"]
    breaches = tool_json.find_violations(arguments, schemas.get(call["name"], True))
    return arguments, problems + [f"invalid_arguments: {breach}" for breach in breaches]


def _topological_order(ids: list, needs: list[set[str]]) -> tuple[list[int], list[int]]:
    """Kahn's algorithm, keeping the logged order where it can; and the calls that never come up."""
    own, waiting = set(ids), defaultdict(list)
    for number, needed in enumerate(needs):
        for need in needed & own:
            waiting[need].append(number)
    unmet = [len(needed & own) for needed in needs]
    ready = [number for number, count in enumerate(unmet) if not count]
    order = []
    while ready:
        order.append(heapq.heappop(ready))
        for number in waiting.pop(ids[order[-1]], ()):
            unmet[number] -= 1
            if not unmet[number]:
                heapq.heappush(ready, number)
    return order, [number for number, count in enumerate(unmet) if count]
