"""Linear-chain conditional random field (CRF) for BIO tagging (Lafferty et al., 2001).

Each token has one feature index per feature template. A tag's score is the sum of its weights at
those indices. The outside tag is fixed at 0, since only score differences matter.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from laurelmart.llm.descent import minimise_with_adam

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
NUM_TAGS = 3

# Training splits the tokens into chains of this length and processes them as a single batch.
CHAIN_TOKENS = 64
L2_PENALTY = 0.05


@dataclass(frozen=True)
class Crf:
    """CRF parameters, indexed as ``weights[tag - 1, feature]`` and ``transitions[previous tag, tag]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Return the emission scores, with one row per tag and one column per token."""
        scores = np.zeros((NUM_TAGS, len(features[0])))
        for indices in features:
            scores[BEGIN:] += self.weights.take(indices, axis=1)
        return scores


def fit_crf(
    features: Sequence[np.ndarray], tags: np.ndarray, num_features: int, steps: int = 60
) -> Crf:
    """Fit a CRF by maximising the conditional likelihood of ``tags`` with L2 regularisation."""
    tag_chains = np.resize(tags, (-(-len(tags) // CHAIN_TOKENS), CHAIN_TOKENS))
    features = [np.resize(indices, tag_chains.size) for indices in features]
    observed = np.arange(NUM_TAGS)[:, None] == tag_chains.ravel()
    observed_transitions = np.bincount(
        (tag_chains[:, :-1] * NUM_TAGS + tag_chains[:, 1:]).ravel(),
        minlength=NUM_TAGS**2,
    )

    def build_model(parameters: np.ndarray) -> Crf:
        weights, transitions = np.split(parameters, [2 * num_features])
        return Crf(weights.reshape(2, -1), transitions.reshape(NUM_TAGS, NUM_TAGS))

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        model = build_model(parameters)
        expected, expected_transitions = compute_marginals(
            model.emissions(features).reshape(NUM_TAGS, *tag_chains.shape),
            model.transitions,
        )
        errors = expected.reshape(observed.shape) - observed
        weight_gradients = [
            sum(np.bincount(indices, errors[tag], num_features) for indices in features)
            for tag in (BEGIN, INSIDE)
        ]
        return (
            np.concatenate(
                [*weight_gradients, expected_transitions.ravel() - observed_transitions]
            )
            + L2_PENALTY * parameters
        )

    return build_model(
        minimise_with_adam(
            compute_gradient, np.zeros(2 * num_features + NUM_TAGS**2), steps, rate=0.4
        )
    )


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm over ``emissions[tag, chain, token]``.

    Returns the marginal tag probabilities in the same layout and the expected count of each transition.
    """
    emission_factors = (
        np.exp(emissions - emissions.max(axis=0)).transpose(2, 0, 1).copy()
    )
    transition_factors = np.exp(transitions)
    forward = emission_factors.copy()
    backward = np.ones_like(emission_factors)
    scales = np.ones_like(emission_factors[:, :1])
    for token in range(len(emission_factors)):
        if token:
            forward[token] *= transition_factors.T @ forward[token - 1]
        scales[token] = forward[token].sum(axis=0)
        forward[token] /= scales[token]
    expected_transitions = np.zeros_like(transition_factors)
    for token in range(len(emission_factors) - 1, 0, -1):
        weighted_backward = emission_factors[token] * backward[token] / scales[token]
        backward[token - 1] = transition_factors @ weighted_backward
        expected_transitions += transition_factors * (
            forward[token - 1] @ weighted_backward.T
        )
    return (forward * backward).transpose(1, 2, 0), expected_transitions


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequence for ``emissions[tag, token]``, with ``OUTSIDE`` as the initial state.

    The Viterbi recursion runs as a tree reduction instead of left to right: adjacent steps are merged
    by maximising over their middle tag until one step remains, then backtracking recovers the middle
    tags. The number of array operations is therefore logarithmic in the text length.
    """

    def find_best_path(step_scores: np.ndarray) -> np.ndarray:
        """Return the best path through ``step_scores[previous tag, next tag, step]``, including both endpoints."""
        num_steps = step_scores.shape[2]
        if num_steps == 1:
            return np.array([OUTSIDE, step_scores[OUTSIDE, :, 0].argmax()])
        if num_steps % 2:
            identity_step = np.where(np.eye(NUM_TAGS), 0, -np.inf)
            return find_best_path(np.dstack([step_scores, identity_step]))[:-1]
        left = step_scores[:, :, 0::2].copy()
        right = step_scores[:, :, 1::2].copy()
        merged_scores = left[:, OUTSIDE, None] + right[OUTSIDE]
        for middle_tag in (BEGIN, INSIDE):
            np.maximum(
                merged_scores,
                left[:, middle_tag, None] + right[middle_tag],
                out=merged_scores,
            )
        path = np.empty(num_steps + 1, np.intp)
        pair_indices = np.arange(num_steps // 2)
        path[0::2] = boundary_tags = find_best_path(merged_scores)
        path[1::2] = (
            left[boundary_tags[:-1], :, pair_indices]
            + right[:, boundary_tags[1:], pair_indices].T
        ).argmax(axis=1)
        return path

    return find_best_path(transitions[:, :, None] + emissions)[1:]
