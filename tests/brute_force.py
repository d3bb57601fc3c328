"""Brute-force reference implementations for verifying the library's results."""

from itertools import permutations

import numpy as np


def pairwise_auc(labels, scores):
    """Compute AUC as the fraction of correctly ranked churner/non-churner pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (1 + np.sign(scores[labels == 1, None] - scores[labels == 0])).mean() / 2


def average_precision(labels, scores):
    """Compute the mean precision, using each churner's score as an inclusive threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return np.mean(
        [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
    )


def balanced_logistic_objective(features, labels, weights):
    """Compute the class-balanced log loss plus an L2 penalty. `weights[0]` is the unpenalized intercept."""
    margins = weights[0] + features @ weights[1:]
    sample_weights = len(labels) / (2 * np.bincount(labels)[labels])
    return (
        sample_weights @ np.logaddexp(0, np.where(labels == 1, -margins, margins))
        + weights[1:] @ weights[1:] / 2
    )


def balanced_logistic_weights(features, labels):
    """Return the weights that minimize `balanced_logistic_objective`, using Newton's method."""
    design_matrix = np.column_stack([np.ones(len(features)), features])
    sample_weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(80):
        p_churn, p_retain = (
            np.exp(-np.logaddexp(0, sign * design_matrix @ weights)) for sign in (-1, 1)
        )
        gradient = (
            design_matrix.T
            @ (sample_weights * np.where(labels == 1, -p_retain, p_churn))
            + penalty @ weights
        )
        hessian = (
            design_matrix.T * (sample_weights * p_churn * p_retain) @ design_matrix
            + penalty
        )
        weights -= np.linalg.solve(
            hessian + 1e-13 * np.diag(hessian.diagonal()), gradient
        )
    return weights


def balanced_logistic_probabilities(features, labels):
    """Fit a class-balanced logistic regression and return its predicted probabilities for the training rows."""
    weights = balanced_logistic_weights(features, labels)
    return 1 / (1 + np.exp(-weights[0] - features @ weights[1:]))


def expected_output(trees, known_values):
    """Return the ensemble's expected output given `known_values`, weighting splits on other features by cover."""

    def evaluate_subtree(node):
        if node.is_leaf:
            return node.leaf_value
        left = trees.nodes[node.left_id]
        right = trees.nodes[node.right_id]
        if node.feature in known_values:
            return evaluate_subtree(
                left if known_values[node.feature] <= node.threshold else right
            )
        return (
            left.cover * evaluate_subtree(left) + right.cover * evaluate_subtree(right)
        ) / node.cover

    return sum(map(evaluate_subtree, trees.roots))


def shapley_by_orderings(trees, values):
    """Compute Shapley values by averaging each feature's marginal contribution over all feature permutations."""
    contributions = {name: [] for name in values}
    for ordering in permutations(values):
        outputs = [
            expected_output(trees, {name: values[name] for name in ordering[:k]})
            for k in range(len(values) + 1)
        ]
        for name, delta in zip(ordering, np.diff(outputs), strict=True):
            contributions[name].append(delta)
    return {name: np.mean(deltas) for name, deltas in contributions.items()}
