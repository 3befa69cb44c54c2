"""Multiple-instance learning: an instance-level logistic model trained on bag-level labels.

A bag is positive if any of its instances is, so its probability is the noisy-OR 1 - prod(1 - p).
For a logistic p, the hazard -log(1 - p) is the softplus of the logit. Hazards are additive within a bag.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Exponential decay rates for Adam's first and second moment estimates.
ADAM_BETA1 = 0.9
ADAM_BETA2 = 0.99


@dataclass(frozen=True)
class FitSettings:
    """Training hyperparameters. A weight `w` is penalized by `sparsity` * log(1 + w), scaled per feature."""

    steps: int = 400
    learning_rate: float = 0.15
    sparsity: float = 1.5


class Bags(NamedTuple):
    """Labelled bags. Featureless instances are interchangeable, so `blank` stores only their count per bag."""

    labels: np.ndarray
    blank: np.ndarray
    bag_of_instance: np.ndarray
    instance_of_entry: np.ndarray
    feature_of_entry: np.ndarray


def logits_to_hazards(logits: np.ndarray | float) -> np.ndarray:
    """Convert instance logits to hazards, -log(1 - p)."""
    return np.logaddexp(0, logits)


def hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    """Convert an instance's hazard, or the sum of a bag's instance hazards, to a probability."""
    return 0.0 - np.expm1(-hazard)


def compute_gradients(
    bags: Bags, weights: np.ndarray, bias: float
) -> tuple[np.ndarray, float]:
    """Return the gradients of the bag labels' negative log likelihood with respect to the weights and the bias."""
    logits = bias + np.bincount(
        bags.instance_of_entry,
        weights[bags.feature_of_entry],
        len(bags.bag_of_instance),
    )
    hazards = logits_to_hazards(logits)
    blank_hazard = logits_to_hazards(bias)
    bag_hazards = (
        np.bincount(bags.bag_of_instance, hazards, len(bags.labels))
        + bags.blank * blank_hazard
    )
    bag_grad = 1 - bags.labels / np.maximum(
        hazard_to_probability(bag_hazards), np.finfo(float).tiny
    )
    logit_grad = bag_grad[bags.bag_of_instance] * hazard_to_probability(hazards)
    weight_grad = np.bincount(
        bags.feature_of_entry, logit_grad[bags.instance_of_entry], len(weights)
    )
    return weight_grad, float(
        logit_grad.sum() + bag_grad @ (bags.blank * hazard_to_probability(blank_hazard))
    )


def fit_noisy_or(
    bags: Bags, penalty_factors: np.ndarray, settings: FitSettings = FitSettings()
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias with full-batch projected Adam.

    Initially every feature in a positive bag gains some weight. The sparsity penalty then ramps up,
    and since it is concave, the few features that explain many bags displace the spurious ones.
    It is scaled by `penalty_factors`, each feature's probability of being spurious. A reliable feature thus
    keeps its weight even when others explain the same bags, and still works in new bags where it occurs alone.
    """
    num_features = len(penalty_factors)
    num_instances = len(bags.bag_of_instance) + bags.blank.sum()
    params = np.append(
        np.zeros(num_features), np.log((bags.labels.sum() + 0.5) / (num_instances + 1))
    )
    first_moment, second_moment = np.zeros((2, num_features + 1))
    for step in range(1, settings.steps + 1):
        progress = step / settings.steps
        weight_grad, bias_grad = compute_gradients(bags, params[:-1], params[-1])
        penalty_grad = (
            settings.sparsity
            * min(4 * progress, 1)
            * penalty_factors
            / (1 + params[:-1])
        )
        # Add a pseudo-count of one featureless positive bag to keep the bias finite.
        grad = np.append(
            weight_grad + penalty_grad,
            bias_grad - np.exp(-logits_to_hazards(params[-1])),
        )
        first_moment += (1 - ADAM_BETA1) * (grad - first_moment)
        second_moment += (1 - ADAM_BETA2) * (grad**2 - second_moment)
        update = (
            first_moment
            / (1 - ADAM_BETA1**step)
            / (np.sqrt(second_moment / (1 - ADAM_BETA2**step)) + 1e-8)
        )
        params -= settings.learning_rate * min(4 * (1 - progress), 1) * update
        np.maximum(params[:-1], 0, out=params[:-1])
    return params[:-1], float(params[-1])
