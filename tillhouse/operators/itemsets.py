"""Frequent itemset mining with exact support counts for baskets of any size.

Itemsets are extended one item at a time, and only if they are already frequent (Apriori). Two
optimizations keep a large basket from causing quadratic work in a single task:

- The largest baskets, at most `min_support - 1` of them, are excluded from candidate generation. Every
  frequent itemset must also occur in another basket, so none is missed. Each item has a bitmask with
  one bit per excluded basket, and the bit count of an itemset's ANDed masks is added to its support.
- All other large baskets are split into tiles of bounded size, which are distributed across tasks.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import semi_join, lookup
from tillhouse.sources.scratch import materialize

TILE_SIZE = 64
_MASK_BITS = 63


def item_columns(size: int) -> list[str]:
    return [f"item_{i}" for i in range(1, size + 1)]


def frequent_itemsets(
    basket_items: DataFrame, min_support: int, max_size: int, tile_size: int = TILE_SIZE
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of each size from 2 to `max_size`, with their support count in `baskets`.

    Items are ordered so that `item_1` < `item_2` < ...
    `basket_items` has one row per `basket` and `item`. It is read several times, so materialize it first.
    """
    occurrences = _frequent_single_items(basket_items, min_support, tile_size)
    for size in range(2, max_size + 1):
        item_cols = item_columns(size)
        candidates = _extend_itemsets(occurrences, item_cols)
        counts = candidates.groupBy(*item_cols, "set_aside").count()
        support = (F.col("count") + F.bit_count("set_aside")).alias("baskets")
        frequent = counts.select(*item_cols, support).filter(
            F.col("baskets") >= min_support
        )
        if size < max_size:
            frequent = materialize(frequent)
            occurrences = materialize(semi_join(candidates, frequent, item_cols))
        yield frequent


def _frequent_single_items(
    basket_items: DataFrame, min_support: int, tile_size: int
) -> DataFrame:
    """Return the frequent items of non-excluded baskets, with their bitmask and basket's bucket count (`strips`)."""
    sizes = basket_items.groupBy("basket").count().filter(F.col("count") > tile_size)
    large_baskets = materialize(
        sizes.select(
            "basket", F.ceil(F.col("count") / tile_size).cast("int").alias("strips")
        )
    )
    excluded_baskets = large_baskets.orderBy(F.desc("strips"), "basket").limit(
        min(min_support - 1, _MASK_BITS)
    )
    mask = _item_bit([row.basket for row in excluded_baskets.collect()])

    item_counts = basket_items.groupBy("item").agg(
        F.count("*").alias("baskets"), F.bit_or(mask).alias("set_aside")
    )
    frequent = item_counts.filter(F.col("baskets") >= min_support).drop("baskets")
    occurrences = lookup(
        lookup(basket_items.filter(mask == 0), frequent, "item"),
        large_baskets,
        "basket",
        "left",
    )
    return occurrences.fillna({"strips": 1}).withColumnRenamed("item", "item_1")


def _item_bit(basket_ids: list[int]) -> Column:
    mask = F.lit(0).cast("bigint")
    for i, basket_id in enumerate(basket_ids):
        mask = F.when(F.col("basket") == basket_id, 1 << i).otherwise(mask)
    return mask


def _extend_itemsets(occurrences: DataFrame, item_cols: list[str]) -> DataFrame:
    """Generate candidates by self-joining each basket's itemsets that differ only in their last item."""
    *prefix_cols, last_col, new_col = item_cols
    bucket = F.col("strip")
    other_bucket = F.col("other")
    replicated = occurrences.select(
        "*",
        F.pmod(F.hash(last_col), "strips").alias("strip"),
        F.explode(F.sequence(F.lit(0), F.col("strips") - 1)).alias("other"),
    )
    join_keys = ["basket", *prefix_cols, "low", "high"]
    tiled = replicated.withColumns(
        {"low": F.least(bucket, other_bucket), "high": F.greatest(bucket, other_bucket)}
    )
    return (
        tiled.alias("x")
        .join(tiled.alias("y"), join_keys)
        .filter(f"x.{last_col} < y.{last_col} AND (low = high OR x.strip != y.strip)")
        .selectExpr(
            "basket",
            "least(x.strips, y.strips) AS strips",
            *prefix_cols,
            f"x.{last_col} AS {last_col}",
            f"y.{last_col} AS {new_col}",
            "x.set_aside & y.set_aside AS set_aside",
        )
    )
