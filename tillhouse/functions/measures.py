"""Aggregate and comparison expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import TOTAL_TYPE


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum, treating null amounts as zero."""
    return zero_if_null(F.sum(amount)).cast(TOTAL_TYPE)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is null or zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def sketch_merge_key() -> Column:
    """Return a grouping key for merging per-task sketches in two stages.

    A global aggregate would send the sketches from potentially a million tasks to a single reducer.
    """
    return F.pmod(F.spark_partition_id(), F.lit(256))
