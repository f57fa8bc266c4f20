"""Fingerprint documents and locate edits using a Merkle tree over paragraphs and sections.

Each line is a paragraph. A section ends at a blank line, before a Markdown heading, or after a
paragraph selected by its digest (one in eight on average). These boundaries are content-defined, so
an edit affects only its own section. Root hashes are equal if and only if the texts are. When they
differ, the comparison descends only into sections missing from the other tree.
"""

from collections import Counter
from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import map_columns

PARAGRAPHS_PER_SECTION = 8

# Nodes are tuples in this field order. Lengths are in code points and include a trailing newline.
_PARAGRAPH = "struct<digest: binary, length: long>"
_SECTION = f"struct<digest: binary, length: long, paragraphs: array<{_PARAGRAPH}>>"
TREE = f"struct<digest: binary, length: long, sections: array<{_SECTION}>>"

_SPANS = "array<struct<start: long, end: long>>"
COMPARISON = (
    f"struct<fingerprint: string, likeness: double, removed: {_SPANS}, added: {_SPANS}>"
)

# Per-level tags provide domain separation, so a text cannot collide with a list of digests.
_PARAGRAPH_TAG = b"\0"
_SECTION_TAG = b"\1"
_ROOT_TAG = b"\2"


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the Merkle `tree` and its hex root hash as `fingerprint` for each row.

    Null text is treated as empty. Null ids and duplicate rows are preserved.
    """

    def fingerprint_batch(texts: pa.Array) -> list[list]:
        trees = list(map(merkle_tree, texts.to_pylist()))
        return [[tree[0].hex() for tree in trees], trees]

    schema = f"fingerprint string, tree {TREE}"
    return map_columns(
        docs.select("doc_id", "text"), ["text"], fingerprint_batch, schema
    )


def compare_texts(
    df: DataFrame, other_cols: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Compare each row's `text` with the texts in `other_cols`, treating null as empty.

    The result contains `keep_cols`, the `fingerprint` of `text`, and a `COMPARISON` struct
    replacing each column in `other_cols`. See `compare_trees` for its fields.
    """

    def compare_batch(texts: pa.Array, *columns: pa.Array) -> list[list]:
        trees = list(map(merkle_tree, texts.to_pylist()))
        comparisons = [
            map(compare_trees, trees, map(merkle_tree, c.to_pylist())) for c in columns
        ]
        return [[tree[0].hex() for tree in trees], *map(list, comparisons)]

    schema = ", ".join(
        ["fingerprint string", *(f"`{name}` {COMPARISON}" for name in other_cols)]
    )
    return map_columns(
        df.select(*keep_cols, "text", *other_cols),
        ["text", *other_cols],
        compare_batch,
        schema,
    )


def locate_edits(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two fingerprint tables, returning `doc_id` and `COMPARISON` fields per changed document.

    The original texts are not needed. Null ids and ids missing from either table are dropped.
    Each table is deduplicated by id, keeping the row with the smallest fingerprint.
    """

    def deduplicate_by_id(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("doc_id").agg(F.min_by("tree", "fingerprint").alias(alias))

    def compare_batch(_: pa.Array, *sides: pa.Array) -> list[list]:
        return [
            list(
                map(
                    compare_trees, *(map(_as_tuple, side.to_pylist()) for side in sides)
                )
            )
        ]

    changed_df = (
        deduplicate_by_id(old_df, "old")
        .join(deduplicate_by_id(new_df, "new"), "doc_id")
        .filter("old.digest <> new.digest")
        .select("doc_id", "old.digest", "old", "new")
    )
    edits_df = map_columns(
        changed_df, ["digest", "old", "new"], compare_batch, f"edits {COMPARISON}"
    )
    return edits_df.select("doc_id", "edits.*")


def merkle_tree(text: str | None) -> tuple:
    """Build the Merkle tree of a text as a tuple matching the `TREE` schema."""
    sections, at_boundary = [], True
    for line in (text or "").split("\n"):
        if at_boundary or line.startswith("#"):
            sections.append([])
        digest = sha256(_PARAGRAPH_TAG + line.encode()).digest()
        sections[-1].append((digest, len(line) + 1))
        at_boundary = not line.strip() or digest[0] % PARAGRAPHS_PER_SECTION == 0
    return _build_parent_node(
        _ROOT_TAG,
        [_build_parent_node(_SECTION_TAG, paragraphs) for paragraphs in sections],
    )


def compare_trees(old: tuple, new: tuple) -> tuple:
    """Return the new fingerprint, similarity, and the spans removed from `old` and added to `new`.

    Similarity (`likeness`) is the fraction of both texts in shared paragraphs, from 0 to 1. Spans
    are zero-based, end-exclusive code point ranges. Moved paragraphs do not count as edits.
    """
    if old[0] == new[0]:
        return new[0].hex(), 1.0, [], []
    sides = [(0, old)], [(0, new)]
    for _ in ("sections", "paragraphs"):
        old_nodes, new_nodes = (_children(side) for side in sides)
        sides = _unmatched(old_nodes, new_nodes), _unmatched(new_nodes, old_nodes)
    edited_length = sum(node[1] for side in sides for _, node in side)
    return new[0].hex(), 1 - edited_length / (old[1] + new[1]), *map(_spans, sides)


def _build_parent_node(tag: bytes, children: list[tuple]) -> tuple:
    digest = sha256(tag + b"".join([child[0] for child in children])).digest()
    return digest, sum([child[1] for child in children]), children


def _children(parent_nodes: list[tuple[int, tuple]]) -> list[tuple[int, tuple]]:
    """Expand (start offset, node) pairs into a (start offset, child) pair for each child."""
    child_nodes = []
    for start, (_, _, children) in parent_nodes:
        for child in children:
            child_nodes.append((start, child))
            start += child[1]
    return child_nodes


def _unmatched(
    nodes: list[tuple[int, tuple]], other_nodes: list[tuple[int, tuple]]
) -> list[tuple]:
    digest_counts = Counter([node[0] for _, node in other_nodes])
    unmatched = []
    for start, node in nodes:
        if digest_counts.get(node[0]):
            digest_counts[node[0]] -= 1
        else:
            unmatched.append((start, node))
    return unmatched


def _spans(paragraphs: list[tuple[int, tuple]]) -> list[tuple[int, int]]:
    spans = []
    for start, (_, length) in paragraphs:
        span_start = spans.pop()[0] if spans and spans[-1][1] + 1 == start else start
        spans.append((span_start, start + length - 1))
    return spans


def _as_tuple(node: dict) -> tuple:
    digest, length, *child_lists = node.values()
    return (
        digest,
        length,
        *([_as_tuple(child) for child in children] for children in child_lists),
    )
