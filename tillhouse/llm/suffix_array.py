"""Build a suffix array over a token stream and find n-grams shared by multiple documents."""

import numpy as np


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order, using prefix doubling on ties (Larsson and Sadakane, 2007)."""
    size = len(tokens)
    order = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    tied = np.arange(size)
    keys = tokens
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied], keys = order[tied][key_order], keys[key_order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[order[tied]] = np.maximum.accumulate((tied + 1) * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        keys = (
            ranks[order[tied]] * (size + 1)
            + ranks[np.minimum(order[tied] + prefix_length, size)]
        )
        prefix_length *= 2
    return order


def find_shared_runs(
    tokens: np.ndarray, doc_indices: np.ndarray, length: int, min_docs: int
) -> np.ndarray:
    """Return one start offset for each distinct n-gram of `length` tokens found in at least `min_docs` documents.

    `min_docs` must be at least 2 and `tokens` must be non-negative. `doc_indices` maps each token to its
    document and must be in ascending order. Suffixes that start with the same n-gram are adjacent in the
    suffix array. A longer repeat appears as a series of overlapping n-grams.
    """
    # Append a unique sentinel to each document so that matches cannot cross document boundaries.
    doc_ends = np.flatnonzero(np.diff(doc_indices, append=-1)) + 1
    stream = np.insert(tokens.astype(np.int64), doc_ends, -1 - np.arange(len(doc_ends)))
    positions = np.insert(np.arange(len(tokens)), doc_ends, -1)
    order = suffix_array(stream)

    matches = np.arange(1, len(order))
    for offset in range(length):
        matches = matches[
            stream[order[matches - 1] + offset] == stream[order[matches] + offset]
        ]
    is_first = np.diff(matches, prepend=-1) != 1
    ngram_ids = np.tile(np.cumsum(is_first) - 1, 2)
    starts = positions[order[np.concatenate([matches - 1, matches])]]
    stride = doc_indices.max(initial=0) + 1
    doc_counts = np.bincount(
        np.unique(ngram_ids * stride + doc_indices[starts]) // stride
    )
    return positions[order[matches[is_first]]][doc_counts >= min_docs]
