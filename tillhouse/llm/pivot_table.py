"""Find fingerprints within a small Hamming distance of each other using pivot-based filtering.

Pivots are reference fingerprints. By the triangle inequality, if two fingerprints differ in at most r
bits, their distances to any pivot differ by at most r. A pair is pruned if its rows in the distance table
differ by more than r in any column, and the exact distance is computed only for the remaining candidates.
"""

import numpy as np

from tillhouse.llm.workers import concat_ranges, batch_slices_by_size

_PAIRS_PER_BATCH = 1 << 16


def choose_pivots(count: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 64, count, dtype=np.uint64)


def distance_table(fingerprints: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute the Hamming distance from each fingerprint (row) to each pivot (column)."""
    return np.column_stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in pivots]
    ).astype(np.int8)


def may_be_near(
    distances: np.ndarray, left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    return np.abs(distances[left] - distances[right]).max(axis=1) <= max_distance


def link_within_groups(
    members: np.ndarray, group_sizes: np.ndarray, pivots: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the same-group pairs within `max_distance`, with at most one edge per fingerprint.

    `members` holds the concatenated groups. Each group is sorted by distance to the first pivot, so
    pairs ruled out by that pivot are never generated.
    """
    fingerprints, nodes = np.unique(members, return_inverse=True)
    distances = distance_table(fingerprints, pivots)
    # Distances are at most 64, so a stride of 256 keeps every window inside its own group.
    sort_keys = (
        np.repeat(np.arange(len(group_sizes)) * 256, group_sizes) + distances[nodes, 0]
    )
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    nodes = nodes[order]
    indices = np.arange(len(order))
    n_pairs = (
        np.searchsorted(sort_keys, sort_keys + max_distance, "right") - indices - 1
    )

    roots = np.arange(len(fingerprints))
    for rows in batch_slices_by_size(n_pairs, _PAIRS_PER_BATCH):
        left = np.repeat(nodes[rows], n_pairs[rows])
        right = nodes[concat_ranges(indices[rows] + 1, n_pairs[rows])]
        disconnected = roots[left] != roots[right]
        left = left[disconnected]
        right = right[disconnected]
        is_candidate = may_be_near(distances, left, right, max_distance)
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        roots = _union_components(roots, left[is_match], right[is_match])
    has_parent = roots != np.arange(len(roots))
    return fingerprints[has_parent], fingerprints[roots[has_parent]]


def spanning_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to a spanning forest with the same connected components."""
    values, nodes = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = _union_components(
        np.arange(len(values)), nodes[: len(left)], nodes[len(left) :]
    )
    has_parent = roots != np.arange(len(roots))
    return values[has_parent], values[roots[has_parent]]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run vectorised union-find over a batch of edges. Every node points directly to its root on entry and exit."""
    while (disconnected := roots[left] != roots[right]).any():
        left = roots[left[disconnected]]
        right = roots[right[disconnected]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
