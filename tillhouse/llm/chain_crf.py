"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, ICML 2001).

The score of a label sequence is the sum of `features @ weights` over the steps labelled 1, plus a
transition score for each pair of adjacent labels.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

UNKNOWN = -1


class ChainModel(NamedTuple):
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray) -> np.ndarray:
        """Return the highest-scoring label sequence using Viterbi decoding. Ties resolve to label 1."""
        (stay_off, turn_on), (turn_off, stay_on) = self.transitions.tolist()
        scores = (features @ self.weights).tolist()
        if not scores:
            return np.zeros(0, bool)
        off, on, backpointers = 0.0, scores[0], []
        for score in scores[1:]:
            backpointers.append(
                (on + turn_off >= off + stay_off, on + stay_on >= off + turn_on)
            )
            off, on = (
                max(off + stay_off, on + turn_off),
                max(off + turn_on, on + stay_on) + score,
            )
        path = [on >= off]
        for prev_labels in reversed(backpointers):
            path.append(prev_labels[path[-1]])
        return np.array(path[::-1])


def fit_chain(
    features: Sequence[np.ndarray],
    labels: Sequence[np.ndarray],
    prior: ChainModel,
    prior_strength: float = 2.0,
    steps: int = 80,
) -> ChainModel:
    """Maximise the likelihood of partially labelled sequences under a Gaussian prior centred on `prior`.

    Steps labelled UNKNOWN are marginalised out. Parameters the data does not inform keep their prior values.
    Uses Rprop: each parameter has its own step size, which grows while its gradient keeps the same sign.
    """
    if not len(features):
        return prior
    batch = _SequenceBatch(features, labels)
    prior_mean = np.concatenate([prior.weights, prior.transitions.ravel()])
    params = prior_mean.copy()
    step_sizes = np.full(len(prior_mean), 0.1)
    prev_signs = np.zeros(len(prior_mean))
    for _ in range(steps):
        signs = np.sign(
            batch.gradient(_unpack_model(params))
            - prior_strength * (params - prior_mean)
        )
        step_sizes = np.minimum(
            1.0,
            step_sizes
            * np.select(
                [signs * prev_signs > 0, signs * prev_signs < 0], [1.2, 0.5], 1.0
            ),
        )
        prev_signs = np.where(signs * prev_signs < 0, 0, signs)
        params += prev_signs * step_sizes
    return _unpack_model(params)


class _SequenceBatch:
    """Sequences packed in time-major order, longest first, so forward-backward is vectorised across them."""

    def __init__(self, features: Sequence[np.ndarray], labels: Sequence[np.ndarray]):
        order = sorted(range(len(labels)), key=lambda i: -len(labels[i]))
        positions = np.concatenate([np.arange(len(labels[i])) for i in order])
        time_order = np.argsort(positions, kind="stable")
        self._features = np.concatenate([features[i] for i in order])[time_order]
        packed_labels = np.concatenate([labels[i] for i in order])[time_order, None]
        self._allowed = (packed_labels == UNKNOWN) | (packed_labels == np.arange(2))
        self._cuts = np.cumsum(np.bincount(positions))[:-1]

    def gradient(self, model: ChainModel) -> np.ndarray:
        """Return the log-likelihood gradient: label-constrained minus unconstrained expected counts."""
        half_scores = np.clip(self._features @ model.weights, -50, 50) / 2
        emissions = np.exp(np.column_stack([-half_scores, half_scores]))
        transitions = np.exp(model.transitions)
        return self._expected_counts(
            emissions * self._allowed, transitions
        ) - self._expected_counts(emissions, transitions)

    def _expected_counts(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> np.ndarray:
        emissions_by_step = np.split(emissions, self._cuts)
        forward = [_normalise_rows(emissions_by_step[0])]
        for emission in emissions_by_step[1:]:
            forward.append(
                _normalise_rows(forward[-1][: len(emission)] @ transitions * emission)
            )

        marginals = [forward[-1]]
        transition_counts = np.zeros((2, 2))
        for alpha in reversed(forward[:-1]):
            active_alpha = alpha[: len(marginals[-1])]
            ratio = marginals[-1] / (active_alpha @ transitions)
            transition_counts += active_alpha.T @ ratio * transitions
            marginals.append(
                np.concatenate(
                    [active_alpha * (ratio @ transitions.T), alpha[len(active_alpha) :]]
                )
            )
        return np.concatenate(
            [
                np.concatenate(marginals[::-1])[:, 1] @ self._features,
                transition_counts.ravel(),
            ]
        )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


def _unpack_model(params: np.ndarray) -> ChainModel:
    return ChainModel(params[:-4], params[-4:].reshape(2, 2))
