"""Group near-duplicate documents by the Hamming distance of their 64-bit SimHash fingerprints.

Candidate pairs are filtered with pivot distance tables and then verified; see `pivot_table`. That filter
only works within a task, so the distinct fingerprints are first bucketed into cells such that any two
near duplicates share a cell: the bits are split into more blocks than may differ, and each combination
of blocks that could match is used as a bucket key. This produces no false negatives. To handle skew,
an oversized cell is split into parts, and each pair of parts (a tile) is processed independently.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arrays import array_literal
from tillhouse.llm.frames import join_documents_by_digest, row_digest
from tillhouse.llm.pivot_table import choose_pivots, link_within_groups, spanning_links
from tillhouse.llm.workers import (
    distribute_library,
    batch_slices_by_size,
    iter_utf8_bytes,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = (1 << 16) - 1
_MEMBERS_PER_BATCH = 1 << 17
_LINKS_PER_BATCH = 1 << 21
_CELL_OCCUPANCY = 8


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    ASCII letters are lower-cased first. A text shorter than `shingle_words` words is treated as one
    shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = zip(
        *[islice(words, offset, None) for offset in range(shingle_size)], strict=False
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        votes += (
            np.unpackbits(batch.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * votes > len(words) - shingle_size + 1, bitorder="little"),
        "little",
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_pivots: int = 32,
    part_size: int = 2048,
) -> DataFrame:
    """Return each document's doc_id, `fingerprint` (16 hex digits) and `component_id` (its group's minimum doc_id).

    Fingerprints that differ in at most `max_distance` bits are grouped transitively. Null and empty texts
    have fingerprint 0, which is matched like any other. Every row is returned, including duplicates. Null
    doc_ids are grouped too, but component_id is null only if all of the group's ids are null. Other columns
    are ignored, and empty input returns no rows.
    """
    grouped, _ = _group_documents(
        documents, [], shingle_words, max_distance, n_pivots, part_size
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select(
        "doc_id",
        fingerprint_hex.alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    n_pivots: int = 32,
    part_size: int = 2048,
) -> DataFrame:
    """Keep the row with the minimum doc_id in each group from `near_duplicate_groups`, with all its columns.

    A null doc_id is kept only if its group has no non-null id. Ties on doc_id are broken by row digest.
    """
    _, groups = _group_documents(
        documents,
        [row_digest().alias("digest")],
        shingle_words,
        max_distance,
        n_pivots,
        part_size,
    )
    return join_documents_by_digest(documents, groups.select("first.digest")).select(
        "document.*"
    )


def hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    n_pivots: int = 32,
    part_size: int = 2048,
) -> DataFrame:
    """Return edges (a, b) between distinct `fingerprint` values.

    The edges yield the same connected components as the full set of pairs within `max_distance`.
    """
    if not 0 <= max_distance < 16:
        raise ValueError(
            "max_distance must lie between 0 and 15; unrelated texts link at greater distances"
        )
    distribute_library(fingerprints.sparkSession)
    pivots = choose_pivots(n_pivots)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_buffer = np.zeros((2, 0), np.uint64)
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            for rows in batch_slices_by_size(sizes, _MEMBERS_PER_BATCH):
                members = batch["members"][rows].flatten().to_numpy().view(np.uint64)
                edge_buffer = np.hstack(
                    [
                        edge_buffer,
                        link_within_groups(members, sizes[rows], pivots, max_distance),
                    ]
                )
                if edge_buffer.shape[1] > _LINKS_PER_BATCH:
                    yield _to_link_batch(*spanning_links(*edge_buffer))
                    edge_buffer = edge_buffer[:, :0]
        yield _to_link_batch(*spanning_links(*edge_buffer))

    masks = array_literal(_cell_masks(max_distance, fingerprints.count()), "bigint")
    masked = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    cell = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    tiles = _assign_tiles(
        masked.select("fingerprint", cell.alias("cell")), part_size
    ).repartition("tile")
    groups = tiles.groupBy("tile").agg(F.collect_list("fingerprint").alias("members"))
    return (
        groups.filter(F.size("members") > 1)
        .select("members")
        .mapInArrow(find_edges, "a long, b long")
    )


def _group_documents(
    documents: DataFrame,
    extra_cols: list[Column],
    shingle_words: int,
    max_distance: int,
    n_pivots: int,
    part_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted documents and their near-duplicate groups.

    Both DataFrames include `first`, a struct with the doc_id and `extra_cols` of the group's representative row.
    """
    distribute_library(documents.sparkSession)

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        values = (fingerprint(text, shingle_words) for text in iter_utf8_bytes(texts))
        return pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    fingerprints = materialize(
        documents.select(
            "doc_id", *extra_cols, fingerprint_udf("text").alias("fingerprint")
        )
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("nameless"), *fingerprints.columns[:-1]
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        hamming_links(distinct_fingerprints, max_distance, n_pivots, part_size)
    )
    labelled = lookup(
        distinct_fingerprints, components, {"fingerprint": "node"}, "left"
    )
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    groups = labelled.groupBy("component").agg(F.min("first").alias("first"))
    return (
        lookup(
            fingerprints,
            lookup(labelled.drop("first"), groups, "component"),
            "fingerprint",
        ),
        groups,
    )


def _cell_masks(max_distance: int, n_fingerprints: int) -> list[int]:
    """Return signed bit masks such that fingerprints within `max_distance` are equal under at least one.

    Requiring more equal blocks gives more masks but smaller cells. The count is chosen so that unrelated
    fingerprints rarely share a cell; it does not affect which fingerprints end up connected.
    """
    target_bits = math.log2(max(1, n_fingerprints / _CELL_OCCUPANCY))
    n_equal = (
        next((n for n in range(2, 4) if 64 * n / (max_distance + n) >= target_bits), 4)
        if max_distance
        else 1
    )
    n_blocks = max_distance + n_equal
    block_masks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return (
        np.array(
            [sum(masks) for masks in combinations(block_masks, n_equal)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _assign_tiles(members: DataFrame, part_size: int) -> DataFrame:
    """Return (fingerprint, tile) rows such that any two fingerprints in the same cell share a tile.

    Each tile holds at most about 2 * `part_size` fingerprints.
    """
    part_counts = members.groupBy("cell").agg(
        F.ceil(F.count("*") / part_size).alias("parts")
    )
    with_counts = lookup(
        members, materialize(part_counts.filter("parts > 2")), "cell", "left"
    )
    n_parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("fingerprint"), n_parts)
    other_parts = F.when(
        n_parts > 1, F.array_remove(F.sequence(F.lit(0), n_parts - 1), part)
    ).otherwise(F.array(part))
    part_pairs = with_counts.select(
        "fingerprint", "cell", part.alias("own"), F.explode(other_parts).alias("other")
    )
    tile = F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))
    return part_pairs.select("fingerprint", tile.alias("tile"))


def _to_link_batch(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"a": left.view(np.int64), "b": right.view(np.int64)})
