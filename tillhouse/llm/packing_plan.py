"""Plan which piece lengths are packed into each sequence, using only the length histogram.

The plan's size and cost depend on the sequence capacity, not on the size of the corpus.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A multiset of piece lengths, the number of sequences that use it, and the unused capacity of each."""

    lengths: Counter[int]
    sequences: int
    room: int = 0


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that use every piece exactly once: exact fits first, then best-fit decreasing for the rest.

    Each sequence greedily takes the longest available piece that fits, until one, two or three pieces
    can fill the remaining capacity exactly. If there is no exact fit, its pieces fall back to best-fit decreasing.
    """
    inventory = _PieceInventory(histogram, capacity)
    exact_patterns, residual = [], Counter()
    while inventory.longest(capacity):
        selected, free_capacity = Counter(), capacity
        while free_capacity and (length := inventory.longest(free_capacity, selected)):
            selected[length] += 1
            free_capacity -= length
            if free_capacity and (
                complement := inventory.complement(free_capacity, selected)
            ):
                selected.update(complement)
                free_capacity = 0
        n_sequences = inventory.take(selected)
        if free_capacity:
            residual.update(
                {length: count * n_sequences for length, count in selected.items()}
            )
        else:
            exact_patterns.append(PackingPattern(selected, n_sequences))
    return exact_patterns + best_fit_decreasing(residual, capacity)


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing, updating identical sequences in bulk."""
    patterns = []
    by_free_capacity = attrgetter("room")
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            index = bisect_left(patterns, length, key=by_free_capacity)
            best_fit = (
                patterns.pop(index)
                if index < len(patterns)
                else PackingPattern(Counter(), n_remaining, capacity)
            )
            count = min(n_remaining, best_fit.room // length)
            n_sequences = min(best_fit.sequences, n_remaining // count)
            n_remaining -= n_sequences * count
            updated = PackingPattern(
                best_fit.lengths + Counter({length: count}),
                n_sequences,
                best_fit.room - count * length,
            )
            insort(patterns, updated, key=by_free_capacity)
            if best_fit.lengths and n_sequences < best_fit.sequences:
                insort(
                    patterns,
                    best_fit._replace(sequences=best_fit.sequences - n_sequences),
                    key=by_free_capacity,
                )
    return patterns


class _PieceInventory:
    """Counts of unassigned pieces, with an index of the sums of one, two and three available lengths.

    `ways[k][s]` is the number of ordered k-tuples of available lengths that sum to s. Sums are bounded by
    the capacity, so they are used directly as array indices.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self.lengths = np.flatnonzero(self.counts).tolist()
        self.ways = [np.eye(1, capacity + 1, dtype=np.int64)[0], np.sign(self.counts)]
        for _ in range(2):
            self.ways.append(np.convolve(self.ways[-1], self.ways[1])[: capacity + 1])

    def longest(
        self, max_length: int, selected: Mapping[int, int] | None = None
    ) -> int:
        """Return the longest length up to `max_length` still available after reserving `selected`, or 0 if none is."""
        for index in reversed(range(bisect_left(self.lengths, max_length + 1))):
            if (
                not selected
                or self.counts[self.lengths[index]] > selected[self.lengths[index]]
            ):
                return self.lengths[index]
        return 0

    def complement(self, free_capacity: int, selected: Counter[int]) -> tuple[int, ...]:
        """Return the fewest available lengths (up to three) summing to `free_capacity` after reserving `selected`, or ()."""
        for size in (1, 2, 3):
            if self.ways[size][free_capacity]:
                for lengths in self._combinations(free_capacity, size, 1):
                    if all(
                        self.counts[length] >= selected[length] + lengths.count(length)
                        for length in lengths
                    ):
                        return lengths
        return ()

    def take(self, selected: Counter[int]) -> int:
        """Remove as many complete sets of `selected` as the inventory allows and return the number removed."""
        n_sequences = int(
            min(self.counts[length] // count for length, count in selected.items())
        )
        for length, count in selected.items():
            self.counts[length] -= count * n_sequences
            if not self.counts[length]:
                self._forget(length)
        return n_sequences

    def _combinations(
        self, total: int, size: int, min_length: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield ascending length tuples that sum to `total`, most balanced first to save short pieces for small gaps."""
        if size == 1:
            yield (total,)
            return
        candidates = np.arange(total // size, min_length - 1, -1)
        for length in candidates[
            (self.ways[1][candidates] > 0)
            & (self.ways[size - 1][total - candidates] > 0)
        ]:
            for other_lengths in self._combinations(
                total - int(length), size - 1, int(length)
            ):
                yield int(length), *other_lengths

    def _forget(self, length: int) -> None:
        """Remove `length` from the index by subtracting the tuples that contain it once, twice or three times."""
        self.lengths.remove(length)
        for size, binomial_coefficients in ((1, [1]), (2, [2, 1]), (3, [3, 3, 1])):
            for multiplicity, coefficient in enumerate(binomial_coefficients, 1):
                shifted = self.ways[size][multiplicity * length :]
                shifted -= coefficient * self.ways[size - multiplicity][: len(shifted)]
