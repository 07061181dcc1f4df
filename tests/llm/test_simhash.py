"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import re
import string
from random import Random

import numpy as np
import pytest
import xxhash

from tests.helpers import create_dataframe, sort_rows, rows_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tillhouse.llm.frames import WORD_PATTERN
from tillhouse.llm.pivot_table import choose_pivots, distance_table, may_be_near
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    hamming_links,
    near_duplicate_groups,
)

LONG_TEXT = generate_prose(0, 900)
ROWS = [
    *[(n, generate_prose(n)) for n in range(1, 40)],
    *[(100 + n, LONG_TEXT + " more" * n) for n in range(6)],
    (200, " ONE\n"),
    (201, "ünï code"),
    *[row[:2] for row in EDGE_CASE_ROWS],
]


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        WORD_PATTERN,
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        ),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def find_near_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in ROWS]
    fingerprints = {value for _, value in doc_fingerprints}
    groups = connected_components(fingerprints, find_near_pairs(fingerprints, 4))
    assert max(map(len, groups.values())) > 1

    def min_doc_id(value: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in groups[value] and doc_id is not None
            ),
            default=None,
        )

    return sort_rows(
        (doc_id, f"{value:016x}", min_doc_id(value))
        for doc_id, value in doc_fingerprints
    )


def test_fingerprints_and_groups_match_brute_force(spark, expected):
    assert (
        rows_of(near_duplicate_groups(with_conflicting_columns(documents(spark, ROWS))))
        == expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        (3, "a b"),
        (2, "A  B"),
        (2, "A  B"),
        (None, "a b"),
        (None, "c"),
        (5, None),
        (4, ""),
        (4, "d"),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert [row[:2] for row in rows_of(deduplicated_df)] == [
        (None, "c"),
        (2, "A  B"),
        (4, ""),
        (4, "d"),
    ]


@pytest.mark.parametrize(
    ("distance", "part_size"), [(4, 2048), (4, 16), (2, 2048), (0, 2048)]
)
def test_hamming_links_preserve_components_for_chains_and_split_dense_clusters(
    spark, distance, part_size
):
    rng = Random(distance)

    def flip_bits(value: int, num_bits: int, positions: range = range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    fingerprints = [rng.getrandbits(64)]
    for _ in range(300):
        fingerprints.append(
            flip_bits(fingerprints[-1], rng.choice([distance, distance, distance + 1]))
        )
    fingerprints += [flip_bits(fingerprints[0], 5, range(0, 64, 2)) for _ in range(200)]
    fingerprints = {value - 2**63 for value in fingerprints}
    fingerprints_df = create_dataframe(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = hamming_links(fingerprints_df, distance, part_size=part_size).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_near_pairs(fingerprints, distance)
    )


def test_pivot_table_prunes_nearly_all_unrelated_pairs():
    table = distance_table(choose_pivots(2000, seed=5), choose_pivots(32))
    assert may_be_near(table, *np.triu_indices(2000, 1), 4).mean() < 1e-4


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
