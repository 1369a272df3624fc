"""Learn from labelers' votes without ground-truth labels (Dawid and Skene, 1979).

Spans with the same votes and features are interchangeable, so both fits need only each distinct
pattern and its count. The number of patterns does not grow with the corpus.
"""

import numpy as np

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 20
# Assume labelers beat chance, which makes the two classes identifiable, but are never perfect.
ACCURACY_RANGE = (0.6, 0.98)
TOLERANCE = 1e-9


def log_odds(probability: np.ndarray) -> np.ndarray:
    """Return the log-odds, used to weight a vote that is correct with this probability."""
    return np.log(probability / (1 - probability))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    ``votes`` has one row per pattern, with values 1, -1 or 0 (abstain). Assumes that labelers are
    conditionally independent given the true label, and that the class prior is uniform.
    """
    accuracy = np.full(votes.shape[1], PRIOR_ACCURACY)
    delta = 1.0
    while delta > TOLERANCE:
        posterior = _sigmoid(votes @ log_odds(accuracy))[:, None]
        n_correct = counts @ ((votes > 0) * posterior + (votes < 0) * (1 - posterior))
        n_votes = counts @ (votes != 0) + PRIOR_VOTES
        updated = ((n_correct + PRIOR_ACCURACY * PRIOR_VOTES) / n_votes).clip(
            *ACCURACY_RANGE
        )
        accuracy, delta = updated, np.abs(updated - accuracy).max()
    return accuracy


def train_classifier(
    features: np.ndarray, counts: np.ndarray, init_weights: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to the pseudo-labels predicted by ``init_weights``.

    Each pattern is weighted by its frequency and label confidence. Weights are L2-regularised
    towards ``init_weights``, so a labeler with low coverage keeps its influence.
    """
    init_probs = _sigmoid(features @ init_weights)
    labels = init_probs > 0.5
    sample_weight = counts * np.abs(2 * init_probs - 1)

    def loss(weights: np.ndarray) -> float:
        margins = np.where(labels, -1, 1) * (features @ weights)
        return (
            sample_weight @ np.logaddexp(0, margins)
            + ((weights - init_weights) ** 2).sum() / 2
        )

    weights = init_weights
    while True:
        predicted = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weight * (predicted - labels)) + weights - init_weights
        )
        hessian = (features.T * sample_weight * predicted * (1 - predicted)) @ features
        step = np.linalg.solve(hessian + np.eye(len(init_weights)), gradient)
        while loss(weights - step) >= loss(weights):
            step /= 2
            if np.abs(step).max() < TOLERANCE:
                return weights
        weights = weights - step


def _sigmoid(value: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -value))
