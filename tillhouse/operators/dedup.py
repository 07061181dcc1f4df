"""Skew-safe top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `limit` rows for each key, numbered from 1 in `rank_col`.

    Spark plans a row number filtered by a literal as a WindowGroupLimit, which truncates every group
    to `limit` rows in each map task, before the shuffle. Even a hot key with a third of the table
    therefore sends at most `limit` rows per map task to its reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping one row with the greatest `order_by` values. Null keys are treated as equal."""
    return top_per_key(df, keys, [F.desc(name) for name in order_by], 1, "_rank").drop(
        "_rank"
    )
