"""A linear-chain conditional random field (CRF) with binary labels 0 and 1."""

from dataclasses import dataclass

import numpy as np

_STEPS, _FIRST_STEP = 150, 0.1


@dataclass(frozen=True)
class ChainCrf:
    """A fitted binary CRF.

    ``weights`` map a position's features to the emission score of label 1 relative to label 0.
    ``transitions[a][b]`` is the score of a transition from label ``a`` to label ``b``.
    """

    weights: np.ndarray
    transitions: list[list[float]]

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return the highest-scoring labels for a non-empty sequence using Viterbi decoding. Ties go to label 1."""
        (t00, t01), (t10, t11) = self.transitions
        first_emission, *emissions = (features @ self.weights).tolist()
        best_0 = 0.0
        best_1 = first_emission
        backpointers = []
        for emission in emissions:
            backpointers.append(
                (best_1 + t10 >= best_0 + t00, best_1 + t11 >= best_0 + t01)
            )
            best_0, best_1 = (
                max(best_0 + t00, best_1 + t10),
                max(best_0 + t01, best_1 + t11) + emission,
            )
        labels = [best_1 >= best_0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def fit_crf(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0
) -> ChainCrf:
    """Fit a CRF to equal-length sequences by maximising the L2-regularised conditional log-likelihood.

    ``features`` has shape (sequences, positions, features). Uses resilient backpropagation (Rprop): each parameter has
    its own step size, which grows while its gradient keeps the same sign and is halved when the sign flips.
    """
    x = features.reshape(-1, features.shape[-1]).astype(float)
    y = labels.astype(int)
    observed_counts = np.bincount((2 * y[:, :-1] + y[:, 1:]).ravel(), minlength=4)
    params = np.zeros(4 + x.shape[1])
    step_sizes = np.full_like(params, _FIRST_STEP)
    prev_direction = np.zeros_like(params)
    for _ in range(_STEPS):
        marginals, expected_counts = _forward_backward(
            (x @ params[4:]).reshape(y.shape), params[:4].reshape(2, 2)
        )
        gradient = np.concatenate(
            [observed_counts - expected_counts.ravel(), (y - marginals).ravel() @ x]
        )
        direction = np.sign(gradient - l2_penalty * params)
        step_sizes = np.minimum(
            1.0, step_sizes * np.where(direction * prev_direction < 0, 0.5, 1.2)
        )
        params = params + step_sizes * direction
        prev_direction = direction
    return ChainCrf(params[4:], params[:4].reshape(2, 2).tolist())


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's marginal probability of label 1, and the expected count of each transition."""
    prob = (1 + np.tanh(emissions.T / 2)) / 2
    unary = np.stack([1 - prob, prob], axis=-1)
    pairwise = np.exp(transitions)
    forward = unary.copy()
    backward = np.ones_like(unary)
    for position in range(1, len(unary)):
        forward[position] = _normalise(
            forward[position - 1] @ pairwise * unary[position], -1
        )
        backward[-position - 1] = _normalise(
            backward[-position] * unary[-position] @ pairwise.T, -1
        )
    pair_marginals = _normalise(
        forward[:-1, :, :, None] * pairwise * (unary * backward)[1:, :, None, :],
        (-2, -1),
    )
    return _normalise(forward * backward, -1)[..., 1].T, pair_marginals.sum(axis=(0, 1))


def _normalise(values: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
