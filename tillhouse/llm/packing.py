"""Pack documents into training sequences by exact-fit bin packing, splitting only those that exceed the capacity.

Documents are tokenized once. Only the length histogram is collected to the driver, where
`packing_plan` turns it into packing patterns. Each piece is then ranked among pieces of the same
length, and its rank determines its sequence and offset.
"""

from collections import Counter
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.packing_plan import PackingPattern, plan_sequences
from tillhouse.llm.tokens import Vocabulary, prepare_texts
from tillhouse.llm.workers import to_binary_array, lengths_to_offsets, concat_ranges
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import materialize

_GROUPS_PER_TASK = 8


def tokenize_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize, append the end token and split into pieces of up to `capacity` tokens: doc_id, piece, start, length, ids.

    `ids` holds little-endian integers of `vocabulary.id_type`. Null or empty text produces one piece with
    only the end token. Null and duplicate doc_ids pass through, and other columns are ignored.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, token_ids, doc_lengths in vocabulary.encode(batch["text"]):
                n_pieces = -(-doc_lengths // capacity)
                doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
                piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
                lengths = np.minimum(
                    capacity, doc_lengths[doc_indices] - piece_indices * capacity
                )
                metadata = {
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                }
                token_bytes = to_binary_array(token_ids, lengths_to_offsets(lengths))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        **metadata,
                        "ids": token_bytes,
                    }
                )

    return prepare_texts(documents).mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to rows of (doc_id, piece, length), using as few sequences as the plan allows.

    Sequences are numbered from 0 and filled contiguously. The result does not depend on partitioning.
    Duplicate rows are packed separately, and null ids are treated as ordinary values. Existing `sequence_id`
    and `offset` columns are overwritten; other columns are preserved. A length outside 1 to `capacity`
    raises ValueError, and empty input returns no rows.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    piece_hash = F.xxhash64("doc_id", "piece").alias("draw")
    materialized = materialize(
        pieces.select(
            F.col("length").cast("long"), piece_hash, F.struct("*").alias("piece")
        )
    )
    histogram = _length_histogram(materialized, capacity)
    ranked = _rank_within_length(materialized, histogram)

    # Safe to broadcast: a plan has only a few patterns per length, regardless of the number of pieces.
    slots = F.broadcast(_build_slots(spark, plan_sequences(histogram, capacity)))
    rank_in_slot = F.col("rank") - F.col("first_rank")
    assigned = ranked.join(slots, "length").filter(
        (rank_in_slot >= 0) & (rank_in_slot < F.col("pieces"))
    )
    # Duplicate pieces have adjacent ranks, so round-robin assignment spreads them across sequences.
    sequence_id = F.col("first_sequence") + rank_in_slot % F.col("sequences")
    offset = F.col("first_offset") + F.call_function(
        "div", rank_in_slot, F.col("sequences")
    ) * F.col("length")
    return assigned.select(
        "piece.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated `ids` and the `doc_ids` and `offsets` for attention masks."""
    members = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    token_ids = F.aggregate("members.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    metadata_columns = F.col("members.doc_id").alias("doc_ids"), F.col(
        "members.offset"
    ).alias("offsets")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(members)
        .select("sequence_id", token_ids.alias("ids"), *metadata_columns)
    )


def _length_histogram(pieces: DataFrame, capacity: int) -> dict[int, int]:
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(map(tuple, pieces.groupBy(valid_length).count().collect()))
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    return histogram


def _rank_within_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0. Skewed lengths are salted into groups with consecutive rank ranges.

    Each group is a small fraction of a task by both piece and token count, since the longest pieces are few but large.
    The two broadcast tables hold at most one row per length plus a few per shuffle partition.
    """
    spark = pieces.sparkSession
    n_groups = _GROUPS_PER_TASK * shuffle_partitions(spark)
    total_pieces = sum(histogram.values())
    total_tokens = sum(length * n for length, n in histogram.items())
    shares = {
        length: max(n / total_pieces, length * n / total_tokens)
        for length, n in histogram.items()
    }
    salt_counts = _create_int_dataframe(
        spark,
        [(length, ceil(share * n_groups)) for length, share in shares.items()],
        "length",
        "salts",
    )
    salted = pieces.join(F.broadcast(salt_counts), "length").withColumn(
        "salt", F.pmod("draw", "salts")
    )

    next_rank, group_offsets = Counter(), []
    for length, salt, group_size in sorted(
        salted.groupBy("length", "salt").count().collect()
    ):
        group_offsets.append((length, salt, next_rank[length]))
        next_rank[length] += group_size
    rank_in_group = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("draw")
    )
    with_offsets = salted.withColumn("place", rank_in_group).join(
        F.broadcast(
            _create_int_dataframe(spark, group_offsets, "length", "salt", "start")
        ),
        ["length", "salt"],
    )
    return with_offsets.select(
        "length", (F.col("start") + F.col("place") - 1).alias("rank"), "piece"
    )


def _build_slots(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Return one row per pattern and length, with its rank range and its starting sequence and offset."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for lengths, n_sequences, _ in patterns:
        offset = 0
        for length, count in lengths.items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    count * n_sequences,
                    n_sequences,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += count * n_sequences
            offset += count * length
        first_sequence += n_sequences
    return _create_int_dataframe(
        spark,
        slots,
        "length",
        "first_rank",
        "pieces",
        "sequences",
        "first_sequence",
        "first_offset",
    )


def _create_int_dataframe(
    spark: SparkSession, rows: list[tuple[int, ...]], *columns: str
) -> DataFrame:
    return spark.createDataFrame(
        pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)
    )
