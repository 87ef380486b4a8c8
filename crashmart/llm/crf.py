"""A linear-chain conditional random field with two labels: 0 for a bad line and 1 for a good one."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF with per-feature ``weights`` for label 1, where ``transitions[a, b]`` scores label b after label a.

    Each position is a row of feature indices, and ``bounds`` holds the offsets that split positions into sequences.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        bounds: np.ndarray,
        feature_count: int,
        l2_penalty: float,
    ) -> LinearChainCRF:
        """Maximize the conditional log-likelihood minus ``l2_penalty / 2`` times the squared parameter norm."""

        def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            value, gradient = cls._of(parameters).negative_log_likelihood(
                features, labels, bounds
            )
            return (
                value + l2_penalty / 2 * parameters @ parameters,
                gradient + l2_penalty * parameters,
            )

        return cls._of(_minimize_lbfgs(loss, np.zeros(feature_count + 4)))

    @classmethod
    def _of(cls, parameters: np.ndarray) -> LinearChainCRF:
        return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its entire sequence."""
        emissions, forward, backward = self._forward_backward(features, bounds)
        return _sigmoid(forward + backward - emissions)

    def negative_log_likelihood(
        self, features: np.ndarray, labels: np.ndarray, bounds: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient with respect to the weights, then the transitions."""
        emissions, forward, backward = self._forward_backward(features, bounds)
        final = bounds[1:] - 1
        non_final = np.delete(np.arange(len(labels)), final)
        log_normalizers = np.logaddexp(
            self.transitions[0, 0], forward[non_final] + self.transitions[1, 0]
        )
        log_partition = log_normalizers.sum() + np.logaddexp(0, forward[final]).sum()
        observed_transitions = np.bincount(
            2 * labels[non_final] + labels[non_final + 1], minlength=4
        )
        value = (
            log_partition
            - emissions @ labels
            - self.transitions.ravel() @ observed_transitions
        )

        positive_prob = _sigmoid(forward + backward - emissions)
        expected_transitions = np.zeros((2, 2))
        for label, label_prob in enumerate(
            [1 - positive_prob[non_final], positive_prob[non_final]]
        ):
            next_positive_prob = _sigmoid(
                backward[non_final + 1]
                + self.transitions[label, 1]
                - self.transitions[label, 0]
            )
            expected_transitions[label] = (
                label_prob @ (1 - next_positive_prob),
                label_prob @ next_positive_prob,
            )
        weight_gradient = sum(
            np.bincount(column, positive_prob - labels, len(self.weights))
            for column in features.T
        )
        return value, np.append(
            weight_gradient, expected_transitions.ravel() - observed_transitions
        )

    def _forward_backward(
        self, features: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the emission, forward and backward log-odds of label 1. Both passes include the emission score."""
        emissions = self.weights[features].sum(axis=1)
        forward = _forward_pass(emissions, bounds, self.transitions)
        backward = _forward_pass(
            emissions[::-1], bounds[-1] - bounds[::-1], self.transitions.T
        )[::-1]
        return emissions, forward, backward


def _forward_pass(
    emissions: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Run the forward recursion, vectorized across all sequences."""
    log_odds = emissions.copy()
    positions = bounds[:-1] + 1
    ends = bounds[1:]
    while (active := positions < ends).any():
        positions, ends = positions[active], ends[active]
        messages = np.logaddexp(
            transitions[0], log_odds[positions - 1, None] + transitions[1]
        )
        log_odds[positions] += messages[:, 1] - messages[:, 0]
        positions = positions + 1
    return log_odds


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimize_lbfgs(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]], parameters: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex loss using L-BFGS with backtracking, until relative improvement is at most 1e-5."""
    value, gradient = loss(parameters)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    while np.linalg.norm(gradient) > 1e-6:
        step = -_inverse_hessian_times(gradient, history)
        while (trial := loss(parameters + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        improvement = value - trial[0]
        history = [*history, (step, trial[1] - gradient)][-_LBFGS_HISTORY_SIZE:]
        parameters, (value, gradient) = parameters + step, trial
        if improvement <= 1e-5 * value:
            break
    return parameters


def _inverse_hessian_times(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    result, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ result / (step @ gradient_delta))
        result -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    result *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        result += (
            alphas.pop() - gradient_delta @ result / (step @ gradient_delta)
        ) * step
    return result
