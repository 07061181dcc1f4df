"""Tests that sequence packing places every token exactly once and uses few sequences."""

from collections import Counter
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_dataframe, sort_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.llm.test_tokens import WORD_LEVEL, reference_token_ids
from tillhouse.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from tillhouse.llm.packing_plan import (
    PackingPattern,
    best_fit_decreasing,
    plan_sequences,
)
from tillhouse.llm.tokens import Vocabulary, tokenizer_file

PIECE_COLUMNS = "doc_id long, piece int, length long"


def remaining_capacities(patterns: list[PackingPattern]) -> list[int]:
    return sorted(
        pattern.room for pattern in patterns for _ in range(pattern.sequences)
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9)))
def test_plan_uses_each_piece_once_and_best_fit_matches_reference(histogram):
    packed_counts = Counter()
    for lengths, n_sequences, remaining in plan_sequences(histogram, 30):
        assert (
            sum(lengths.elements()) + remaining == 30
            and remaining >= 0
            and n_sequences > 0
        )
        packed_counts.update(
            {length: count * n_sequences for length, count in lengths.items()}
        )
    assert packed_counts == Counter(histogram)

    capacities = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        candidates = [remaining for remaining in capacities if remaining >= length]
        capacities.append(
            (capacities.pop(capacities.index(min(candidates))) if candidates else 30)
            - length
        )
    assert remaining_capacities(best_fit_decreasing(histogram, 30)) == sorted(
        capacities
    )


@pytest.mark.parametrize(
    "histogram",
    [{51: 6, 27: 6, 26: 6, 23: 12}, {40: 10, 30: 20}, {37: 4, 21: 12}],
    ids=["hard for best fit", "pairs", "triples"],
)
def test_exact_fit_uses_fewer_sequences_than_best_fit(histogram):
    assert set(remaining_capacities(plan_sequences(histogram, 100))) == {0}
    assert len(remaining_capacities(best_fit_decreasing(histogram, 100))) > len(
        remaining_capacities(plan_sequences(histogram, 100))
    )


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    lengths = np.random.default_rng(1).lognormal(5, 1, 20_000).astype(int).clip(1, 1024)
    histogram = {
        length: count * 1_000_003 for length, count in Counter(lengths.tolist()).items()
    }
    plan = plan_sequences(histogram, 1024)
    assert len(plan) < 3 * 1024
    assert sum(pattern.sequences for pattern in plan) <= 1.001 * ceil(
        int(lengths.sum()) * 1_000_003 / 1024
    )


def test_sequences_preserve_all_document_tokens(spark):
    rows = [(n, generate_prose(n, n)) for n in range(120)] + EDGE_CASE_ROWS
    capacity = 128
    vocabulary = Vocabulary(spark, tokenizer_file(WORD_LEVEL), end_id=1)
    packed_df = pack_pieces(
        tokenize_into_pieces(
            with_conflicting_columns(documents(spark, rows)), vocabulary, capacity
        ),
        capacity,
    )
    pieces = packed_df.collect()
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u2").tolist() for row in sequence_rows
    }

    actual = [
        (
            p.doc_id,
            p.piece,
            p.start,
            sequences[p.sequence_id][p.offset : p.offset + p.length],
        )
        for p in pieces
    ]
    tokenized_docs = [
        (doc_id, reference_token_ids(WORD_LEVEL, text, 1)) for doc_id, text, *_ in rows
    ]
    expected = [
        (doc_id, i // capacity, i, ids[i : i + capacity])
        for doc_id, ids in tokenized_docs
        for i in range(0, len(ids), capacity)
    ]
    total_tokens = sum(len(ids) for _, ids in tokenized_docs)
    assert sort_rows(actual) == sort_rows(expected)
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == capacity
    )
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and len(sequences) <= ceil(total_tokens / capacity) + 3
    )


def test_packing_of_skewed_lengths_is_independent_of_partitioning(spark):
    pieces_df = with_conflicting_columns(
        create_dataframe(
            spark, PIECE_COLUMNS, [(n, 0, 3 if n % 4 else 1) for n in range(2000)]
        )
    )
    single_partition_df, multi_partition_df = (
        pack_pieces(pieces_df.repartition(n), 10).select(
            "doc_id", "sequence_id", "offset"
        )
        for n in (1, 7)
    )
    assert rows_of(single_partition_df) == rows_of(multi_partition_df)
    assert sort_rows(row[1:] for row in rows_of(single_partition_df)) == [
        (n, offset) for n in range(500) for offset in (0, 3, 6, 9)
    ]


def test_accepts_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert pack_pieces(create_dataframe(spark, PIECE_COLUMNS, []), 10).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_dataframe(
                spark, PIECE_COLUMNS, [(1, 0, None), (2, 0, 0), (3, 0, 11), (4, 0, 10)]
            ),
            10,
        )


def test_invalid_utf8_is_tokenized_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupted_df = spark.sql("SELECT 1 AS doc_id, string(X'6120FF') AS text")
    (piece,) = tokenize_into_pieces(
        corrupted_df, Vocabulary(spark, tokenizer_file(WORD_LEVEL), end_id=1), 10
    ).collect()
    assert np.frombuffer(piece.ids, "<u2").tolist() == reference_token_ids(
        WORD_LEVEL, "a \ufffd", 1
    )


def test_document_copies_use_different_sequences_within_a_pattern(spark):
    duplicated_df = create_dataframe(
        spark,
        "doc_id long, piece int, length long",
        [(doc_id, 0, 25) for doc_id in range(20)] * 2,
    )
    packed_rows = pack_pieces(duplicated_df, 100).collect()
    assert len({row.sequence_id for row in packed_rows}) == 10
    assert len({(row.doc_id, row.sequence_id) for row in packed_rows}) == 40
