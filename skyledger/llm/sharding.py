"""Split documents into size-balanced shards with a k-d tree that co-locates similar metadata.

Each metadata column is a dimension, min-max scaled over the corpus. A cell that covers several
shards is split along its widest dimension at the byte-weighted median. Ties are broken by a hash,
so a split can divide a source or a duplicate group of any size.

All cells of a tree level are split together. Spark aggregates bytes into a histogram per cell, and
the bin that contains the median is refined until it is within tolerance. Only bins are shuffled
and collected, and their number does not grow with the corpus.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from skyledger.llm.arrays import runs
from skyledger.operators.ranking import with_rows_before
from skyledger.storage.folder import Folder
from skyledger.storage.workspace import materialize

# Per-document overhead in a shard, in addition to the text.
RECORD_BYTES = 16

# The bin budget of one pass is divided among its cells, clamped to the per-cell limits.
BINS_PER_PASS = 2**15
BINS_PER_CELL = (8, 2**11)
# A split may deviate from the median by half this fraction of its cell's bytes.
TOLERANCE = 0.001
ROWS_PER_SORT = 50_000

# A coordinate holds the grid position in its high bits and the tie-breaker in its low bits.
_GRID_BITS, _TIE_BITS = 24, 38
_END = 2 ** (_GRID_BITS + _TIE_BITS)
_DEFAULT_SPLIT = {"dimension": 0, "last": _END, "step": 0}
_DEFAULT_SEARCH_RANGE = {"dimension": 0, "low": _END, "high": _END}


@dataclass(frozen=True)
class Sharding:
    """A fitted k-d tree. A cell's id is its first shard; its upper child's id is `step` higher."""

    dimensions: Sequence[Column | str]
    ranges: list[tuple[float, float]]
    levels: list[dict[int, dict]]
    shards: int
    points: DataFrame
    rows: int

    def manifest(self) -> DataFrame:
        """Return one row per document: `doc_id`, `size`, `text_crc32`, `shard` and `slot`.

        Slots are consecutive from 0 within each shard, in a deterministic pseudo-random order.
        """
        num_bands = max(64, self.rows // (self.shards * ROWS_PER_SORT))
        band = F.expr(f"tie DIV {2**_TIE_BITS // num_bands + 1}")
        columns = "doc_id", "size", "text_crc32", "tie", F.col("cell").alias("shard")
        sharded_df = materialize(
            _assign_cells(self.points, self.levels).select(*columns), "shards"
        )
        ranked_df = with_rows_before(
            sharded_df, ["shard"], F.struct("tie", "doc_id"), band, F.lit(1)
        )
        return ranked_df.select(
            *sharded_df.drop("tie").columns, F.col("rows_before").alias("slot")
        )

    def write(self, docs: DataFrame, folder: Folder) -> None:
        """Write documents to a new folder partitioned by `shard`, replacing any such column."""
        points_df = _with_grid_coordinates(
            _extract_sharding_features(
                docs, self.dimensions, F.struct("*").alias("row")
            ),
            self.ranges,
        )
        row = F.col("row").withField("shard", F.col("cell"))
        sharded_df = (
            _assign_cells(points_df, self.levels)
            .select(row.alias("row"))
            .select("row.*")
        )
        folder.write_parquet(
            sharded_df.hint("rebalance", "shard"), partition_by="shard"
        )


def fit_sharding(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    target_bytes: int | None = None,
    shards: int | None = None,
) -> Sharding:
    """Fit a k-d tree with leaves of about `target_bytes`, or with `shards` equally sized leaves.

    A document's size is its UTF-8 bytes plus `RECORD_BYTES`; null text counts as empty. Numeric
    values keep their order, other values are ordered by hash, and null, NaN and infinity sort
    first. Documents are never split, so an oversized document produces an oversized shard, and a
    small corpus may leave shards empty. Exact duplicate rows share a shard but not a slot.
    """
    if (target_bytes is None) == (shards is None) or (target_bytes or shards or 0) < 1:
        raise ValueError("give either target_bytes or shards, as a positive number")
    features_df = materialize(
        _extract_sharding_features(docs, dimensions, "doc_id"), "shard-points"
    )
    extents = [
        F.struct(*bounds) for bounds in zip(*_extents("values", len(dimensions)))
    ]
    [(row_count, total_bytes, *extents)] = features_df.agg(
        F.count("*"), F.sum("size"), *extents
    ).collect()
    ranges = [(low or 0.0, high or 0.0) for low, high in extents]
    shards = shards or max(1, math.ceil((total_bytes or 0) / target_bytes))

    points_df = _with_grid_coordinates(features_df, ranges)
    levels = []
    root_dimension = next(
        (dimension for dimension, (low, high) in enumerate(ranges) if low < high), 0
    )
    cells = {0: _Cell(shards, root_dimension, 0, _END)} if shards > 1 else {}
    while cells:
        splits, cells = _split_cells(
            _assign_cells(points_df, levels), cells, len(dimensions)
        )
        levels.append(splits)
    return Sharding(dimensions, ranges, levels, shards, points_df, row_count)


@dataclass(frozen=True)
class _Cell:
    """A cell to be split into `shards` shards, whose median lies between `low` and `high`."""

    shards: int
    dimension: int
    low: int
    high: int

    @classmethod
    def around(cls, lows: np.ndarray, highs: np.ndarray, shards: int) -> "_Cell":
        """Build the bounding cell of the given bins, to be split along its widest dimension."""
        low, high = lows.min(axis=0), highs.max(axis=0)
        widest_dim = int(np.argmax((high >> _TIE_BITS) - (low >> _TIE_BITS)))
        return cls(shards, widest_dim, int(low[widest_dim]), int(high[widest_dim]))


def _split_cells(
    points_df: DataFrame, cells: dict[int, _Cell], num_dimensions: int
) -> tuple[dict[int, dict], dict[int, _Cell]]:
    """Return each cell's split and the child cells that need further splitting.

    A split's `last` is the inclusive upper bound of the lower child.
    """
    splits, children = {}, {}
    while cells:
        refined_cells = {}
        for cell_id, bin_bytes, lows, highs in _histograms(
            points_df, cells, num_dimensions
        ):
            cell = cells[cell_id]
            cumulative_bytes = np.cumsum(bin_bytes)
            step = cell.shards // 2
            target_bytes = cumulative_bytes[-1] * (step / cell.shards)
            split_bin = int(np.searchsorted(cumulative_bytes, target_bytes))
            low = int(lows[split_bin, cell.dimension])
            high = int(highs[split_bin, cell.dimension])
            if low < high and bin_bytes[split_bin] > TOLERANCE * cumulative_bytes[-1]:
                refined_cells[cell_id] = replace(cell, low=low, high=high)
                continue
            threshold = (
                high
                if cumulative_bytes[split_bin] - target_bytes
                <= bin_bytes[split_bin] / 2
                else low - 1
            )
            splits[cell_id] = {
                "dimension": cell.dimension,
                "last": threshold,
                "step": step,
            }
            is_lower = highs[:, cell.dimension] <= threshold
            sides = {
                cell_id: (is_lower, step),
                cell_id + step: (~is_lower, cell.shards - step),
            }
            for child_id, (bin_mask, shards) in sides.items():
                if shards > 1 and bin_mask.any():
                    children[child_id] = _Cell.around(
                        lows[bin_mask], highs[bin_mask], shards
                    )
        cells = refined_cells
    return splits, children


def _histograms(
    points_df: DataFrame, cells: dict[int, _Cell], num_dimensions: int
) -> Iterator[tuple]:
    """Yield each cell's id with the byte totals and per-dimension bounds of its sorted bins.

    Points outside the search range fall into one underflow bin and one overflow bin.
    """
    num_bins = int(np.clip(BINS_PER_PASS // len(cells), *BINS_PER_CELL))
    search_ranges = {cell_id: asdict(cell) for cell_id, cell in cells.items()}
    search_range = _lookup_by_cell(
        search_ranges, _DEFAULT_SEARCH_RANGE, "dimension: int, low: long, high: long"
    )
    bin_expr = f"least((at - low) DIV ((high - low) DIV {num_bins} + 1), {num_bins})"
    lows, highs = _extents("coordinates", num_dimensions)
    table = (
        points_df.withColumn("sought", search_range)
        .selectExpr("*", "sought.*", "coordinates[sought.dimension] AS at")
        .groupBy("cell", F.expr(f"IF(at >= low, {bin_expr}, -1)"))
        .agg(F.sum("size"), *lows, *highs)
        .toArrow()
    )
    rows = np.column_stack(table.columns)
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    for start, count in zip(*runs(rows[:, 0])):
        cell_rows = rows[start : start + count]
        if (cell_id := int(cell_rows[0, 0])) in cells:
            yield cell_id, cell_rows[:, 2], *np.hsplit(cell_rows[:, 3:], 2)


def _extract_sharding_features(
    docs: DataFrame, dimensions: Sequence[Column | str], passthrough_col: Column | str
) -> DataFrame:
    def to_numeric(dimension: Column | str) -> Column:
        value = F.col(dimension) if isinstance(dimension, str) else dimension
        if not isinstance(docs.select(value).schema[0].dataType, NumericType):
            value = F.when(value.isNotNull(), F.xxhash64(value))
        return F.when(F.abs(value.cast("double")) < math.inf, value.cast("double"))

    text = F.coalesce("text", F.lit(""))
    return docs.select(
        passthrough_col,
        (F.octet_length(text).cast("long") + RECORD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64("doc_id", text), 64 - _TIE_BITS).alias("tie"),
        F.array(*map(to_numeric, dimensions)).alias("values"),
    )


def _with_grid_coordinates(
    features_df: DataFrame, ranges: list[tuple[float, float]]
) -> DataFrame:
    def to_coordinate(dimension: int, low: float, high: float) -> Column:
        scaled = (F.col("values")[dimension] / 2 - low / 2) / (
            high / 2 - low / 2 or 1.0
        )
        grid_position = F.coalesce(F.floor(scaled * (2**_GRID_BITS - 2)) + 1, F.lit(0))
        return F.shiftleft(grid_position, _TIE_BITS) + F.col("tie")

    coordinates = [
        to_coordinate(dimension, *bounds) for dimension, bounds in enumerate(ranges)
    ]
    return features_df.withColumn("coordinates", F.array(*coordinates))


def _assign_cells(points_df: DataFrame, levels: list[dict[int, dict]]) -> DataFrame:
    """Add a `cell` column by traversing the tree with each row's `coordinates`."""
    points_df = points_df.withColumn("cell", F.lit(0))
    for splits in levels:
        split = _lookup_by_cell(
            splits, _DEFAULT_SPLIT, "dimension: int, last: long, step: int"
        )
        is_upper = F.col("coordinates")[split["dimension"]] > split["last"]
        step = F.when(is_upper, split["step"]).otherwise(0)
        points_df = points_df.withColumn("cell", F.col("cell") + step)
    return points_df


def _extents(col_name: str, num_dimensions: int) -> list[list[Column]]:
    return [
        [agg(F.col(col_name)[d]) for d in range(num_dimensions)]
        for agg in (F.min, F.max)
    ]


def _lookup_by_cell(values: dict[int, dict], default: dict, fields: str) -> Column:
    """Look up each row's `cell` in a literal lookup table."""
    cell_ids = range(max(values, default=0) + 2)
    table = F.lit(json.dumps([values.get(cell_id, default) for cell_id in cell_ids]))
    return F.from_json(table, f"array<struct<{fields}>>")[
        F.least("cell", F.lit(cell_ids[-1]))
    ]
