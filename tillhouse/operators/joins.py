"""Join helpers that tolerate key skew on the left side.

Nothing here forces a broadcast of input rows. Spark broadcasts a side that it finds to be under the broadcast
threshold; otherwise it shuffles both sides, and adaptive query execution (AQE) splits the skewed partitions.

AQE only does so if both sides read directly from a shuffle. A right side that was just aggregated or
deduplicated by the join key is already partitioned by it and needs no shuffle, which silently disables
the skew join optimization. Null-safe equality hashes different expressions than the bare key, so
each side gets its own shuffle. That is why even `lookup` uses it.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One or more shared column names, or a mapping from left names to right names.
JoinKeys = str | Sequence[str] | Mapping[str, str]

# Maximum number of 64-bit words in the `split_by_bitmap_filter` bitmap, regardless of the number of keys.
_SIEVE_WORDS = 2**19


def lookup(
    rows: DataFrame,
    other: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join `rows` to `other` with null-safe equality, adding the non-key columns of `other`."""
    if not isinstance(on, Mapping):
        on = {name: name for name in ([on] if isinstance(on, str) else on)}
    key_aliases = {right: f"_right_{right}" for right in on.values()}
    conditions = [
        F.col(left).eqNullSafe(F.col(key_aliases[right])) for left, right in on.items()
    ]
    if where is not None:
        conditions.append(where)
    joined = rows.join(
        other.withColumnsRenamed(key_aliases), reduce(and_, conditions), how
    )
    return joined.drop(*key_aliases.values())


def semi_join(rows: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose key occurs in `other`. AQE can only split `rows`, so `other` must not be skewed."""
    return lookup(rows, other, on, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose key does not occur in `other`, which must not be skewed."""
    return lookup(rows, other, on, "left_anti")


def split_by_bitmap_filter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches and definite non-matches against `other`.

    The keys of `other`, which must have the same types, are hashed into a bitmap of bounded size. As with
    a Bloom filter, false positives increase as it fills up. Rows with the same key go to the same output.
    """
    word_index, bit_index = map(F.expr, bitmap_position_sql(keys))
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index))
    bitmap = other.groupBy(word_index.alias("_word")).agg(mask.alias("_bits"))
    probed = rows.withColumn("_word", word_index).join(
        F.broadcast(bitmap), "_word", "left"
    )
    is_set = F.bit_get("_bits", bit_index).eqNullSafe(1)
    return probed.filter(is_set).drop("_word", "_bits"), probed.filter(~is_set).drop(
        "_word", "_bits"
    )


def bitmap_position_sql(keys: Sequence[str]) -> tuple[str, str]:
    """Return SQL expressions for a key's word index and bit index in the `split_by_bitmap_filter` bitmap."""
    hash_sql = "xxhash64({})".format(", ".join(f"`{key}`" for key in keys))
    return (
        f"pmod(shiftright({hash_sql}, 6), {_SIEVE_WORDS})",
        f"int(pmod({hash_sql}, 64))",
    )


def key_range_predicate(rows: DataFrame, key: str, max_ranges: int = 32) -> Column:
    """Build a predicate of at most `max_ranges` ranges that covers every value of the integer `key` in `rows`.

    Unlike a join, it is pushed down to the scan, where it skips row groups and pages in files sorted by the key.
    """
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    shift = min(
        63, (((max_key or 0) - (min_key or 0)) // (max_ranges - 1)).bit_length()
    )
    ranges = (
        rows.dropna(subset=key)
        .groupBy(F.shiftright(key, shift))
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return F.expr(
        " OR ".join(
            f"{key} >= {low}L AND {key} <= {high}L" for _, low, high in sorted(ranges)
        )
        or "false"
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
