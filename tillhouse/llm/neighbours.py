"""Approximate maximum inner product search (MIPS) using collision-counting LSH.

Vectors and queries are each hash-partitioned by id into blocks of bounded size, so duplicate
embeddings do not cause skew. Each task indexes a block of vectors and searches it with a block of
queries; see `collision_index`. The per-block results are then merged into a top-k per query.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.collision_index import CollisionIndex
from tillhouse.llm.workers import distribute_library
from tillhouse.session import shuffle_partitions

_TILE_KEY = ["dimensions", "block", "query_block"]
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = True,
    projections: int = 128,
    slack: float = 1.25,
    block_values: int = 1 << 20,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate `k` nearest neighbours of each query.

    The output columns are query_id, rank (1-based), vec_id and score (the exact inner product).
    Both inputs require the columns (vec_id, embedding); others are ignored. Each block holds about
    `block_values` vector elements. See `CollisionIndex` for `projections` and `slack`.

    Ties are broken by ascending vec_id, and a query with fewer than `k` candidates returns all of them.
    Rows are dropped if their id is null, or their vector is null, empty, all zeros, or contains a null or
    non-finite value. Only vectors of the same dimension are compared. Rows with the same id are
    deduplicated, keeping the lexicographically smallest vector. If either input is empty, so is the result.
    """
    distribute_library(vectors.sparkSession)

    def search_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(vector_table):
            return _NEIGHBOUR_SCHEMA.empty_table()
        (query_ids, query_vectors), (ids, block_vectors) = _deduplicate_vectors(
            query_table
        ), _deduplicate_vectors(vector_table)
        index = CollisionIndex(block_vectors, ids, projections, slack, seed)
        query_indices, neighbour_ids, scores = index.search(
            query_vectors, query_ids if skip_own_id else None, k
        )
        return pa.table(
            [query_ids[query_indices], neighbour_ids, scores], schema=_NEIGHBOUR_SCHEMA
        )

    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_blocks = _block_count(vectors, block_values)
    num_query_blocks = _block_count(queries, block_values)
    tiled_vectors = vectors.withColumns(
        {
            "block": _assign_block(num_blocks),
            "query_block": _explode_block_ids(num_query_blocks),
        }
    )
    tiled_queries = queries.withColumns(
        {
            "block": _explode_block_ids(num_blocks),
            "query_block": _assign_block(num_query_blocks),
        }
    )
    # Tiles are small but compute-heavy, so set an explicit partition count to prevent AQE coalescing.
    num_partitions = shuffle_partitions(vectors.sparkSession)
    tiled_queries, tiled_vectors = (
        df.repartition(num_partitions, *_TILE_KEY).groupBy(*_TILE_KEY)
        for df in (tiled_queries, tiled_vectors)
    )
    candidates = tiled_queries.cogroup(tiled_vectors).applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    # Spark orders NaN above infinity, so checking the maximum absolute value detects both.
    max_abs = F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))
    is_valid = (
        (max_abs > 0)
        & (max_abs < float("inf"))
        & ~F.exists(vector, lambda value: value.isNull())
    )
    output_cols = (
        F.col("vec_id").cast("long").alias("vec_id"),
        vector.alias("vector"),
        F.size(vector).alias("dimensions"),
    )
    return df.filter(is_valid & F.col("vec_id").isNotNull()).select(*output_cols)


def _block_count(df: DataFrame, block_values: int) -> int:
    return (df.agg(F.sum("dimensions")).first()[0] or 0) // block_values + 1


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _deduplicate_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted unique ids and their vectors, so results do not depend on input row order."""
    ids = table["vec_id"].to_numpy()
    vectors = (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(ids), -1)
    )
    order = (
        np.argsort(ids)
        if len(np.unique(ids)) == len(ids)
        else np.lexsort((*vectors.T[::-1], ids))
    )
    first_indices = order[np.unique(ids[order], return_index=True)[1]]
    return ids[first_indices], vectors[first_indices]
