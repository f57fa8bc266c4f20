"""Running vectorised code in tasks on pieces of bounded size, and telling rows apart."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.arrays import slice_by_weight

# Work arrays are some thirty times the size of their text, so this keeps a task's memory small.
CHUNK_BYTES = 2 * 2**20

DOCUMENT_KEY = "struct<doc_id: long, text_hash: long>"


def document_key() -> Column:
    """`key`, which identifies a document even if its id is null or is used for other texts too."""
    fields = F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias(
        "text_hash"
    )
    return F.struct(*fields).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Each document's `key`, and all of its columns inside `row`, where no name can clash."""
    # Stored keys have nullable fields. A join that cast this one would lose its partitioning.
    return docs.select(
        document_key().cast(DOCUMENT_KEY).alias("key"), F.struct("*").alias("row")
    )


def split_batches(
    batches: Iterable[pa.RecordBatch],
    columns: Sequence[str] = ("text",),
    limit: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that `columns` hold at most `limit` bytes. A longer row stays whole."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in columns
        )
        for part in slice_by_weight(sizes, limit):
            yield batch[part]


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """`mapInArrow` for a function that yields plain columns: lists, NumPy or Arrow arrays."""
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.record_batch(
                _cast_to_schema(columns, arrow_schema), schema=arrow_schema
            )

    return rows.mapInArrow(run, fields)


def map_columns(
    rows: DataFrame,
    inputs: Sequence[str],
    function: Callable[..., Sequence],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace `inputs` by the columns that `function` makes of them, row for row.

    The first input is a string or binary column, by whose bytes the batches are cut.
    """
    carried = [field for field in rows.schema if field.name not in inputs]
    names = [field.name for field in carried]
    fields = StructType.fromDDL(schema)
    made = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, inputs[:1], chunk_bytes):
            columns = _cast_to_schema(function(*(chunk[name] for name in inputs)), made)
            yield pa.record_batch(
                [chunk[name] for name in names] + columns, names + made.names
            )

    return rows.mapInArrow(run, StructType(carried + fields.fields))


def _cast_to_schema(columns: Sequence, schema: pa.Schema) -> list[pa.Array]:
    return [
        (
            values.cast(kind, safe=False)
            if isinstance(values, pa.Array)
            else pa.array(values, kind)
        )
        for values, kind in zip(columns, schema.types, strict=True)
    ]
