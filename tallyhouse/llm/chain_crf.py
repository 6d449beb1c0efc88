"""A linear-chain conditional random field (CRF) with binary labels 0 and 1.

Each position is a list of feature names, whose weights sum to its emission score for label 1. Each
pair of adjacent labels has a transition weight. Training supports partially labelled sequences.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.minimise import minimise

Positions = Sequence[Sequence[str]]
Labels = Sequence[int | None]
_LOG_ZERO = -1e9


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters: feature weights, and ``transitions[a][b]`` from label ``a`` to ``b``."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]]

    def decode(self, positions: Positions) -> list[int]:
        """Return the most likely labels using Viterbi decoding. Ties resolve to label 0."""
        (t00, t01), (t10, t11) = self.transitions
        weights = self.weights
        score_0 = 0.0
        score_1 = 0.0
        backpointers = []
        for i, features in enumerate(positions):
            if i:
                to_0 = (score_0 + t00, score_1 + t10)
                to_1 = (score_0 + t01, score_1 + t11)
                backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
                score_0, score_1 = max(to_0), max(to_1)
            score_1 += sum([weights.get(name, 0.0) for name in features])
        labels = [int(score_1 > score_0)] if positions else []
        for best_previous in reversed(backpointers):
            labels.append(int(best_previous[labels[-1]]))
        return labels[::-1]


def fit_crf(
    chains: Sequence[tuple[Positions, Labels]], prior: LinearChainCRF, l2_penalty: float
) -> LinearChainCRF:
    """Maximise the mean log-likelihood of the known labels, L2-regularised towards ``prior``."""
    indices = [
        (c, t) for c, (positions, _) in enumerate(chains) for t in range(len(positions))
    ]
    if not indices:
        return prior
    vocab = {name: i for i, name in enumerate(prior.weights)}
    features = [chains[c][0][t] for c, t in indices]
    feature_ids = np.array(
        [vocab.setdefault(f, len(vocab)) for row in features for f in row], int
    )
    row_ids = np.repeat(np.arange(len(indices)), [len(row) for row in features])

    chain, time = np.array(indices).T
    mask = np.zeros((time.max() + 1, len(chains)), bool)
    mask[time, chain] = True
    label_constraints = np.zeros((*mask.shape, 2))
    for c, t in indices:
        if (label := chains[c][1][t]) is not None:
            label_constraints[t, c, 1 - label] = _LOG_ZERO
    prior_mean = np.append(
        [prior.weights.get(name, 0.0) for name in vocab], prior.transitions
    )

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.zeros_like(label_constraints)
        scores[time, chain, 1] = np.bincount(
            row_ids, parameters[feature_ids], len(indices)
        )
        transitions = parameters[-4:].reshape(2, 2)
        unconstrained = forward_backward(scores, transitions, mask)
        constrained = forward_backward(scores + label_constraints, transitions, mask)
        nll, d_emit, d_trans = (a - b for a, b in zip(unconstrained, constrained))
        grad = np.append(
            np.bincount(feature_ids, d_emit[time, chain][row_ids], len(vocab)), d_trans
        )
        delta = parameters - prior_mean
        value = nll / len(indices) + l2_penalty * (delta @ delta) / 2
        return value, grad / len(indices) + l2_penalty * delta

    fitted = minimise(loss, prior_mean, tolerance=1e-5)
    return LinearChainCRF(
        dict(zip(vocab, fitted.tolist())), fitted[-4:].reshape(2, 2).tolist()
    )


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run forward-backward on a batch of chains; ``scores`` has shape (time, chain, label).

    Returns the sum of the log partition functions, each position's marginal probability of label 1,
    and the expected count of each transition. ``mask`` is false at padding positions.
    """
    max_score = np.maximum(scores[..., 0], scores[..., 1])
    exp_emit = np.exp(scores - max_score[..., None])
    exp_trans = np.exp(transitions)
    forward = np.empty_like(exp_emit)
    scale = np.empty_like(max_score)
    for t in range(len(exp_emit)):
        unscaled = exp_emit[t] * (forward[t - 1] @ exp_trans if t else 1)
        scale[t] = unscaled[:, 0] + unscaled[:, 1]
        forward[t] = unscaled / scale[t, :, None]

    backward = np.ones_like(exp_emit)
    trans_counts = np.zeros((2, 2))
    for t in range(len(exp_emit) - 1, 0, -1):
        active = mask[t]
        message = exp_emit[t, active] * backward[t, active] / scale[t, active, None]
        backward[t - 1, active] = message @ exp_trans.T
        trans_counts += exp_trans * (forward[t - 1, active].T @ message)
    return (
        (np.log(scale) + max_score)[mask].sum(),
        forward[..., 1] * backward[..., 1],
        trans_counts,
    )
