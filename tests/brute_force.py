"""NumPy reference implementations for verifying the distributed models and metrics."""

import numpy as np


def auc(labels: np.ndarray, scores: np.ndarray) -> float:
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean((margins > 0) + 0.5 * (margins == 0)))


def weighted_auc(labels: np.ndarray, scores: np.ndarray, weights: np.ndarray) -> float:
    _, ranks = np.unique(scores, return_inverse=True)
    retained, churned = (
        np.bincount(ranks, weights * (labels == label)) for label in (0, 1)
    )
    return (
        churned @ (np.cumsum(retained) - retained / 2) / churned.sum() / retained.sum()
    )


def fit_isotonic(
    labels: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique scores and their fitted values, using pool adjacent violators (PAVA)."""
    unique_scores, ranks = np.unique(scores, return_inverse=True)
    pools = []
    for num_churned, num_rows in zip(np.bincount(ranks, labels), np.bincount(ranks)):
        pools.append(np.array([num_churned, num_rows, 1]))
        while (
            len(pools) > 1 and pools[-2][0] * pools[-1][1] > pools[-1][0] * pools[-2][1]
        ):
            pools.append(pools.pop() + pools.pop())
    return unique_scores, np.concatenate(
        [[num_churned / num_rows] * int(n) for num_churned, num_rows, n in pools]
    )


def log_loss(labels: np.ndarray, scores: np.ndarray) -> float:
    return float(-np.mean(np.log(np.where(labels == 1, scores, 1 - scores))))


def standardize(features: np.ndarray, train_features: np.ndarray) -> np.ndarray:
    has_variance = np.ptp(train_features, axis=0) > 0
    std = np.where(has_variance, train_features.std(axis=0, ddof=1), np.inf)
    return (features - train_features.mean(axis=0)) / std


def predict_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return logistic regression probabilities. The last weight is the intercept."""
    return np.exp(-np.logaddexp(0, -(features @ weights[:-1] + weights[-1])))


def loss_gradient(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    errors = predict_probabilities(features, weights) - labels
    return np.append(features.T @ errors, errors.sum()) / len(labels)


def fit_predict_logistic(
    train_features: np.ndarray,
    labels: np.ndarray,
    test_features: np.ndarray,
    ridge: float = 1e-7,
) -> np.ndarray:
    """Standardize, fit a logistic regression by Newton's method, and score `test_features`."""
    scaled_features = standardize(train_features, train_features)
    design_matrix = np.column_stack([scaled_features, np.ones(len(scaled_features))])
    penalty = np.append(np.full(scaled_features.shape[1], ridge), 0)
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        scores = predict_probabilities(scaled_features, weights)
        hessian = (design_matrix.T * (scores * (1 - scores))) @ design_matrix / len(
            labels
        ) + np.diag(penalty)
        gradient = loss_gradient(scaled_features, labels, weights) + penalty * weights
        weights -= np.linalg.solve(hessian, gradient)
    return predict_probabilities(standardize(test_features, train_features), weights)
