"""Estimate each station's temperature offset relative to nearby stations.

A station's hourly mean is modelled as the hourly baseline of its one-degree cell plus a station
offset. Alternating least squares fits both, even when stations report at different hours.

Cells are independent. Those with a small row count are each fitted within one task, at the cost
of a single shuffle. Larger cells are fitted with a join and an aggregation per half sweep.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.directory import filter_geocoded_stations
from skyledger.plans.readings import hourly_temperatures
from skyledger.session import runs_in_tasks
from skyledger.storage.workspace import materialize

ROWS_PER_TASK = 500_000
GROUP_KEYS = ["cell", "hour"]
OFFSETS_SCHEMA = "station_id string, hours_compared long, offset_c double"


def station_offsets(
    readings: DataFrame,
    stations: DataFrame,
    sweeps: int = 10,
    min_stations: int = 3,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Estimate each station's offset in degrees Celsius.

    Only hours in which at least `min_stations` stations in the cell reported are used.
    """
    cell = F.floor("latitude") * 1000 + F.floor("longitude")
    cells = filter_geocoded_stations(stations).select("station_id", cell.alias("cell"))
    means = (
        hourly_temperatures(readings).join(cells, "station_id").drop("reading_count")
    )
    means = materialize(means, "hourly-means")

    # Safe to collect: there are only about 65,000 one-degree cells worldwide.
    cell_counts = means.groupBy("cell").count()
    large_cells = [
        row.cell for row in cell_counts.filter(F.col("count") > rows_per_task).collect()
    ]
    is_large = F.col("cell").isin(large_cells)

    def fit_cell(table: pa.Table) -> pa.Table:
        return _fit_in_task(table, sweeps, min_stations)

    offsets = (
        means.filter(~is_large).groupBy("cell").applyInArrow(fit_cell, OFFSETS_SCHEMA)
    )
    if large_cells:
        offsets = offsets.unionByName(
            _fit_by_joins(means.filter(is_large), sweeps, min_stations)
        )
    return offsets


@runs_in_tasks
def _fit_in_task(cell: pa.Table, sweeps: int, min_stations: int) -> pa.Table:
    _, hour_idx, station_counts = np.unique(
        cell["hour"], return_inverse=True, return_counts=True
    )
    cell = cell.filter(station_counts[hour_idx] >= min_stations)
    _, hour_idx, station_counts = np.unique(
        cell["hour"], return_inverse=True, return_counts=True
    )
    ids = cell["station_id"].combine_chunks().dictionary_encode()
    station_idx = ids.indices.to_numpy()
    temperature = cell["temperature"].to_numpy()

    hours_compared = np.bincount(station_idx)
    offset = np.zeros(len(hours_compared))
    for _ in range(sweeps):
        baseline = (
            np.bincount(hour_idx, temperature - offset[station_idx]) / station_counts
        )
        offset = (
            np.bincount(station_idx, temperature - baseline[hour_idx]) / hours_compared
        )
    return pa.table(
        {
            "station_id": ids.dictionary,
            "hours_compared": hours_compared,
            "offset_c": offset,
        }
    )


def _fit_by_joins(means: DataFrame, sweeps: int, min_stations: int) -> DataFrame:
    temperature = F.col("temperature")
    with_offsets = means.withColumn("offset_c", F.lit(0.0))
    for _ in range(sweeps):
        baselines = (
            with_offsets.groupBy(*GROUP_KEYS)
            .agg(
                F.avg(temperature - F.col("offset_c")).alias("level"),
                F.count("*").alias("reporting"),
            )
            .filter(F.col("reporting") >= min_stations)
        )
        offsets = (
            means.join(baselines, GROUP_KEYS)
            .groupBy("station_id")
            .agg(
                F.count("*").alias("hours_compared"),
                F.avg(temperature - F.col("level")).alias("offset_c"),
            )
        )
        with_offsets = means.join(offsets, "station_id")
    return offsets
