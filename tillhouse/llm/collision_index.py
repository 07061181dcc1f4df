"""Query-aware LSH with collision counting over one block of vectors (Huang et al., PVLDB 9(1), 2015).

Each hash function is a single random projection, stored as a sorted array. A query's bucket is a
window centred on the query's own projection. Vectors that fall into enough windows become candidates
and are scored exactly. If the k-th best candidate lies beyond the current search radius, the windows
are widened in place ("virtual rehashing") and the new candidates are scored too.

Maximum inner product search is reduced to nearest-neighbour search by adding a coordinate that gives
all vectors the same norm (Neyshabur and Srebro, ICML 2015).
"""

import math

import numpy as np

# Window half-width, in radii. Around this value, collision rates differ most between near and far vectors.
_SEARCH_RADIUS_FACTOR = 1.0
# Initial search radius, as a fraction of the query's root mean square distance to the block.
_INITIAL_RADIUS = 0.75
_MAX_RADIUS_GROWTH = 1.5
_PAIRS_PER_BATCH = 1 << 18
_VALUES_PER_BATCH = 1 << 18


class CollisionIndex:
    """An LSH index of `n_projections` sorted arrays over the rows of `vectors`, which must be finite and non-zero.

    The collision threshold is `slack` binomial standard deviations below the expected count for a
    vector at exactly the search radius. Higher slack improves recall but verifies more candidates.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        ids: np.ndarray,
        n_projections: int,
        slack: float,
        seed: int,
    ):
        self._vectors, self._ids = vectors, ids
        self._longest = _lengths(vectors).max()
        scaled = vectors / self._longest
        self._centre = scaled.mean(axis=0)
        augmented = np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))]
        )
        self._directions = _orthogonal_directions(
            augmented.shape[1], n_projections, seed
        )

        projected = self._directions @ augmented.T
        order = np.argsort(projected, axis=1)
        self._sorted = np.take_along_axis(projected, order, axis=1)
        self._ranks = np.empty(order.shape, np.min_scalar_type(len(ids)))
        np.put_along_axis(self._ranks, order, np.arange(len(ids)), axis=1)

        p_collision = math.erf(_SEARCH_RADIUS_FACTOR / math.sqrt(2))
        self._threshold = max(
            1,
            round(
                n_projections * p_collision
                - slack * math.sqrt(n_projections * p_collision * (1 - p_collision))
            ),
        )
        self.verified = 0

    def search(
        self, queries: np.ndarray, exclude_ids: np.ndarray | None, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return (query index, id, inner product) arrays of each query's top k, by descending score, then ascending id."""
        batch_size = max(1, _PAIRS_PER_BATCH // len(self._ids))
        results = []
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            excluded = np.zeros((len(queries[batch]), len(self._ids)), bool)
            if exclude_ids is not None:
                excluded = exclude_ids[batch, None] == self._ids
            query_indices, ids, scores = self._search_few(queries[batch], excluded, k)
            results.append((query_indices + start, ids, scores))
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def _search_few(
        self, queries: np.ndarray, seen: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        norms = _lengths(queries)
        unit_queries = queries / norms[:, None]
        centres = self._directions[:, :-1] @ unit_queries.T
        radii = _INITIAL_RADIUS * _cosine_to_distance(unit_queries @ self._centre)
        top_k = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
        pending = list(range(len(queries)))
        while pending:
            is_candidate = (
                self._collisions(
                    centres[:, pending], _SEARCH_RADIUS_FACTOR * radii[pending]
                )
                >= self._threshold
            )
            next_pending = []
            for i, candidates in zip(pending, is_candidate, strict=True):
                top_k[i] = self._verify(
                    queries[i], np.flatnonzero(candidates & ~seen[i]), *top_k[i], k
                )
                seen[i] |= candidates
                scores = top_k[i][1]
                kth_distance = (
                    _cosine_to_distance(scores[-1] / norms[i] / self._longest)
                    if len(scores) == k
                    else np.inf
                )
                if kth_distance > radii[i] and not seen[i].all():
                    radii[i] = min(kth_distance, _MAX_RADIUS_GROWTH * radii[i])
                    next_pending.append(i)
            pending = next_pending
        query_indices = np.repeat(
            np.arange(len(queries)), [len(ids) for ids, _ in top_k]
        )
        return query_indices, *map(np.concatenate, zip(*top_k, strict=True))

    def _collisions(self, centres: np.ndarray, half_widths: np.ndarray) -> np.ndarray:
        """For each query and vector, count the projections in which the vector falls inside the query's window."""
        counts = np.zeros(
            (len(half_widths), len(self._ids)), np.min_scalar_type(len(centres))
        )
        rank_offsets = np.empty(counts.shape, self._ranks.dtype)
        in_window = np.empty(counts.shape, bool)
        for values, ranks, centre in zip(
            self._sorted, self._ranks, centres, strict=True
        ):
            start = values.searchsorted(centre - half_widths, "left").astype(
                ranks.dtype
            )
            width = (
                values.searchsorted(centre + half_widths, "right").astype(ranks.dtype)
                - start
            )
            # Ranks are unsigned, so those before the window wrap around and fail the width check.
            np.subtract(ranks, start[:, None], out=rank_offsets)
            counts += np.less(rank_offsets, width[:, None], out=in_window).view(
                np.uint8
            )
        return counts

    def _verify(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute exact scores for the row indices in `candidates` and merge them into the current top k."""
        self.verified += len(candidates)
        # Sum row by row: a matrix product may round identical vectors differently, so they would no longer tie.
        batches = np.array_split(
            candidates, len(candidates) * len(query) // _VALUES_PER_BATCH + 1
        )
        scores = np.concatenate(
            [scores, *[(self._vectors[batch] * query).sum(axis=1) for batch in batches]]
        )
        ids = np.concatenate([ids, self._ids[candidates]])
        top_indices = np.lexsort((ids, -scores))[:k]
        return ids[top_indices], scores[top_indices]


def _orthogonal_directions(dimensions: int, count: int, seed: int) -> np.ndarray:
    """Sample directions with a Gaussian vector's typical norm. Orthogonal blocks reduce collision count variance."""
    rng = np.random.default_rng(seed)
    shape = (dimensions, min(dimensions, count))
    blocks = [
        np.linalg.qr(rng.standard_normal(shape))[0].T
        for _ in range(-(-count // dimensions))
    ]
    return np.concatenate(blocks)[:count] * math.sqrt(dimensions)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _cosine_to_distance(cosine: np.ndarray) -> np.ndarray:
    """Return the distance between unit vectors, clamped above 0 so windows cover rounding errors and can grow."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 1e-12))
