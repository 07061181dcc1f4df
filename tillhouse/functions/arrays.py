"""Array literals and binary search for lookups without a join."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal_sql(numbers: Iterable[int | float], element_type: str) -> str:
    """Return SQL for a non-empty array that Spark constant-folds. F.lit would add every number to the plan."""
    return (
        f"CAST(split('{','.join(map(repr, numbers))}', ',') AS array<{element_type}>)"
    )


def array_literal(numbers: Iterable[int | float], element_type: str) -> Column:
    return F.expr(array_literal_sql(numbers, element_type))


def find_first_false_index(predicate: Callable[[Column], Column], size: int) -> Column:
    """Binary search for the first index below `size` where `predicate` is false, defaulting to the last index.

    The predicate must be true up to some index and false after it. Null is treated as false.
    """
    strides = []
    while size > 1:
        strides.append(size // 2)
        size -= strides[-1]

    def advance(index: Column, stride: Column) -> Column:
        return F.when(predicate(index + stride - 1), index + stride).otherwise(index)

    return (
        F.aggregate(array_literal(strides, "int"), F.lit(0), advance)
        if strides
        else F.lit(0)
    )
