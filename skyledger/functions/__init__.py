"""Column expressions. All use built-in Spark functions and run inside the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def with_optimizer_barrier(expr: Column) -> Column:
    """Wrap `expr` in a generator so it is not inlined and recomputed in each downstream filter."""
    return F.explode(F.array(expr))


def bind_once(expr: Column, function: Callable[[Column], Column]) -> Column:
    """Return `function(expr)`, evaluating `expr` once however often it is referenced."""
    return F.transform(F.array(expr), function)[0]


def mark_non_nullable(join_key: Column) -> Column:
    """Mark a numeric join key as non-nullable by coalescing it with 0.

    Otherwise Spark infers a not-null filter, often on only one side of the join. The two sides of
    a self-join then have different plans, which prevents shuffle exchange reuse.
    """
    return F.coalesce(join_key, F.lit(0))
