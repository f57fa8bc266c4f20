"""Profile the field paths and value types in the service's payloads to detect schema drift.

A field is encoded as "<JSON type> <path>". Payloads are parsed as variants and traversed
breadth-first. Those with identical field lists are aggregated before being exploded into rows.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import with_optimizer_barrier
from skyledger.functions.text import is_valid_json
from skyledger.plans.ingest.responses import is_successful_response
from skyledger.session import runs_in_tasks
from skyledger.storage.workspace import materialize

# Deeper payloads, and those with duplicate keys (which variants reject), fall back to Python.
MAX_VARIANT_DEPTH = 16

FIELD_COUNTS_SCHEMA = "field string, occurrences long, responses long, polled_at long"
FIELD_COUNTS_PER_BATCH = 1_000

_TOKEN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[\[\]{}]|[^\s,:\[\]{}]+')
_SCALAR_TYPES = {'"': "string", "t": "boolean", "f": "boolean", "n": "null"}


def profile_payload_fields(responses: DataFrame) -> DataFrame:
    """Count each field path and JSON type, at any depth, in successful response payloads."""
    is_flattened = F.expr("root IS NOT NULL AND size(walk.level) = 0")
    shapes = (
        responses.where(is_successful_response() & is_valid_json("payload"))
        .withColumn("root", with_optimizer_barrier(F.try_parse_json("payload")))
        .withColumn("walk", with_optimizer_barrier(_flatten_variant(F.col("root"))))
        .groupBy(
            F.when(is_flattened, F.col("walk.fields")).alias("fields"),
            F.when(~is_flattened, F.col("payload")).alias("payload"),
        )
        .agg(
            F.count("*").alias("copies"),
            F.min(F.unix_micros("polled_at")).alias("polled_at"),
        )
    )
    shapes = materialize(shapes, "payload-shapes")
    occurrence_counts = shapes.selectExpr(
        "explode(fields)", "copies", "0L", "polled_at"
    )
    response_counts = shapes.selectExpr(
        "explode(array_distinct(fields))", "0L", "copies", "polled_at"
    )
    fallback_counts = (
        shapes.where("payload IS NOT NULL")
        .drop("fields")
        .mapInPandas(_count_fields, FIELD_COUNTS_SCHEMA)
    )
    type_and_path = F.split("field", " ", 2)
    return (
        fallback_counts.union(occurrence_counts)
        .union(response_counts)
        .groupBy(
            type_and_path[1].alias("field_path"), type_and_path[0].alias("json_type")
        )
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("responses").alias("responses"),
            F.timestamp_micros(F.min("polled_at")).alias("first_polled_at"),
        )
    )


def _flatten_variant(root: Column) -> Column:
    """Traverse a variant breadth-first, up to `MAX_VARIANT_DEPTH` levels.

    Return a struct of the `fields` found and the next `level` of unvisited nodes.
    """

    def build_node(path: Column, value: Column) -> Column:
        return F.struct(
            path.alias("path"),
            value.alias("value"),
            F.map_entries(value.try_cast("map<string, variant>")).alias("members"),
            value.try_cast("array<variant>").alias("elements"),
        )

    def encode_field(node: Column) -> Column:
        scalar_types = F.expr(
            "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')"
        )
        json_type = (
            F.when(node["members"].isNotNull(), "object")
            .when(node["elements"].isNotNull(), "array")
            .otherwise(
                F.coalesce(
                    scalar_types[F.schema_of_variant(node["value"])], F.lit("number")
                )
            )
        )
        return F.concat(json_type, F.lit(" "), node["path"])

    def get_children(node: Column) -> Column:
        def build_member(entry: Column) -> Column:
            return build_node(
                F.concat(node["path"], F.lit("."), entry["key"]), entry["value"]
            )

        def build_element(value: Column) -> Column:
            return build_node(F.concat(node["path"], F.lit("[]")), value)

        child_arrays = F.transform(node["members"], build_member), F.transform(
            node["elements"], build_element
        )
        return F.coalesce(*child_arrays, F.array())

    def build_state(fields: Column, level: Column) -> Column:
        return F.struct(fields.alias("fields"), level.alias("level"))

    def visit_level(acc: Column, _: Column) -> Column:
        fields = F.concat(acc["fields"], F.transform(acc["level"], encode_field))
        next_state = build_state(
            fields, F.flatten(F.transform(acc["level"], get_children))
        )
        return F.when(F.size(acc["level"]) == 0, acc).otherwise(next_state)

    initial_state = build_state(
        F.array().cast("array<string>"), F.array(build_node(F.lit("$"), root))
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_VARIANT_DEPTH)), initial_state, visit_level
    )


@runs_in_tasks
def _count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for payload, copies, polled_at in batch.itertuples(index=False):
            counts = Counter(_iter_field_paths(_parse_type_tree(payload)))
            rows = [
                (field, n * copies, copies, polled_at) for field, n in counts.items()
            ]
            for start in range(0, len(rows), FIELD_COUNTS_PER_BATCH):
                yield pd.DataFrame(rows[start : start + FIELD_COUNTS_PER_BATCH])


def _parse_type_tree(payload: str) -> dict | list | str:
    """Parse valid JSON, replacing each scalar with its type name.

    The parser is iterative, so nesting depth is not bound by the recursion limit.
    """
    stack, key = [[]], None
    for token in _TOKEN.findall(payload):
        parent = stack[-1]
        if token in ("]", "}"):
            stack.pop()
        elif isinstance(parent, dict) and key is None:
            key = json.loads(token)
        else:
            value = {"{": {}, "[": []}.get(token, _SCALAR_TYPES.get(token[0], "number"))
            if key is None:
                parent.append(value)
            else:
                parent[key], key = value, None
            if token in ("[", "{"):
                stack.append(value)
    return stack[0][0]


def _iter_field_paths(type_tree: dict | list | str) -> Iterator[str]:
    stack = [("$", type_tree)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
        json_type = {dict: "object", list: "array"}.get(type(value), value)
        # A JSON key may contain an unpaired surrogate, which UTF-8 cannot encode.
        yield f"{json_type} {path}".encode(errors="replace").decode()
