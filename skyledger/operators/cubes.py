"""A grid of cubes over Earth-centred coordinates, shared by the spatial searches."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AXES = ("x", "y", "z")
CUBE = tuple(f"cube_{axis}" for axis in AXES)

# Added to search radii so that floating-point error never drops a match.
TOLERANCE_KM = 1e-8


def cube_coordinates(
    side_km: Column | float, point_cols: Sequence[str] = AXES
) -> dict[str, Column]:
    """Return the `CUBE` columns identifying the grid cube that contains a point."""
    return {
        cube: F.floor(F.col(axis) / side_km) for cube, axis in zip(CUBE, point_cols)
    }


def bounding_box() -> list[Column]:
    """Return the `low_<axis>` and `high_<axis>` aggregates that bound a group's points."""
    lower_bounds = [F.min(axis).alias(f"low_{axis}") for axis in AXES]
    return lower_bounds + [F.max(axis).alias(f"high_{axis}") for axis in AXES]


def replicate_to_cubes(
    df: DataFrame,
    point_cols: Sequence[str],
    radius_km: Column | float,
    side_km: Column | float,
) -> DataFrame:
    """Replicate each row to every cube within `radius_km` of its point on all axes."""
    for cube, axis in zip(CUBE, point_cols):
        first = F.floor((F.col(axis) - radius_km) / side_km)
        last = F.floor((F.col(axis) + radius_km) / side_km)
        df = df.withColumn(cube, F.explode(F.sequence(first, last)))
    return df


def length(components: Iterable[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.sqrt(reduce(add, (component**2 for component in components)))
