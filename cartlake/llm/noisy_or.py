"""Noisy-OR multiple-instance learning: score instances using only bag-level labels.

An instance's score is the sum of its feature weights. Its probability is a logistic function of
the score, shifted so that a zero score gives 0. A bag is positive if any of its instances is
(noisy-OR), so its hazard, `-log(1 - probability)`, is the sum of the instance hazards.
"""

from dataclasses import dataclass

import numpy as np

# Log-odds of an instance with a zero score, before the shift.
_BIAS = -3.0
# Baseline hazard that accounts for positive labels not explained by any instance.
_LEAK = 0.01
_STEPS = 300
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class Bags:
    """Training data in which instances consist of tokens and identical tokens share features.

    Instance `instances[i]` contains token `tokens[i]`, and token `holders[j]` has feature
    `features[j]`. `owners` maps each instance to its bag. `labels` and `weights` are per bag.
    """

    instances: np.ndarray
    tokens: np.ndarray
    holders: np.ndarray
    features: np.ndarray
    owners: np.ndarray
    labels: np.ndarray
    weights: np.ndarray


def hazard(scores: np.ndarray) -> np.ndarray:
    """Convert instance scores to hazards.

    A zero score has zero hazard, so length alone cannot make a bag positive.
    """
    return np.logaddexp(0, _BIAS + scores) - np.logaddexp(0, _BIAS)


def probability(hazards: np.ndarray) -> np.ndarray:
    """Convert instance or bag hazards to probabilities."""
    return 1 - np.exp(-hazards)


def fit_weights(bags: Bags, scales: np.ndarray, l2: float = 0.1) -> np.ndarray:
    """Fit non-negative feature weights to the bag labels by MAP estimation, using Adam.

    Each weight has a half-normal prior, scaled by the feature's entry in `scales`.
    """
    params, first_moment, second_moment = np.zeros((3, len(scales)))
    for step in range(1, _STEPS + 1):
        gradient = _gradient(bags, params * scales) * scales + l2 * params
        # Decay the moments quickly, or the very large initial gradients would stall later steps.
        first_moment += (gradient - first_moment) * max(0.2, 1 / step)
        second_moment += (gradient**2 - second_moment) * max(0.1, 1 / step)
        learning_rate = _LEARNING_RATE * (1 - step / _STEPS)
        params = np.maximum(
            params - learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9), 0
        )
    return params * scales


def _gradient(bags: Bags, weights: np.ndarray) -> np.ndarray:
    """Compute the gradient of the labels' negative log-likelihood with respect to `weights`."""
    token_scores = np.bincount(bags.holders, weights[bags.features])
    instance_scores = np.bincount(bags.instances, token_scores[bags.tokens])
    bag_hazards = _LEAK + np.bincount(
        bags.owners, hazard(instance_scores), len(bags.labels)
    )
    bag_grads = bags.weights * (1 - bags.labels / probability(bag_hazards))
    instance_grads = bag_grads[bags.owners] / (1 + np.exp(-_BIAS - instance_scores))
    token_grads = np.bincount(bags.tokens, instance_grads[bags.instances])
    return np.bincount(bags.features, token_grads[bags.holders], len(weights))
