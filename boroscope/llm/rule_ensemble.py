"""Sparse rule ensembles for binary classification (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold
conditions. Lasso logistic regression then fits all rule weights jointly and sets most to zero. The
resulting model is small enough to interpret and compiles to a native Spark expression.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_TOLERANCE = 1e-6
_MAX_SWEEPS = 30


class Condition(NamedTuple):
    """A split condition: ``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float


Rule = tuple[Condition, ...]
Features = Mapping[str, np.ndarray] | Mapping[str, Column]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for rule generation, and the lasso ``penalty`` on rule weights."""

    trees: int = 32
    depth: int = 3
    min_leaf_rows: int = 3
    learning_rate: float = 0.15
    penalty: float = 0.001
    seed: int = 0


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of class 1 are ``intercept`` plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Return the probability of class 1 as a Spark expression over the features."""
        terms = (
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        lines = [f"{self.intercept:+.2f} always"]
        for rule, weight in sorted(
            self.weights.items(), key=lambda item: -abs(item[1])
        ):
            conditions = (
                f"{name} {'>' if above else '<='} {threshold:.4g}"
                for name, above, threshold in rule
            )
            lines.append(f"{weight:+.2f} if {' and '.join(conditions)}")
        return "\n".join(lines)


def fit_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> RuleEnsemble:
    """Fit to 0/1 labels. A single class gives a constant model, and empty input predicts 0.5."""
    prior = math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    rules = (
        _generate_candidate_rules(features, labels, prior, config)
        if len(np.unique(labels)) > 1
        else []
    )
    if not rules:
        return RuleEnsemble(prior, {})
    # Deduplicate examples with the same label and matching rules into one weighted row.
    indicators = np.column_stack(
        [labels > 0, *(_evaluate_rule(rule, features) for rule in rules)]
    )
    _, indices, counts = np.unique(
        np.packbits(indicators, axis=1), axis=0, return_index=True, return_counts=True
    )
    intercept, *weights = fit_lasso_logistic(
        indicators[indices, 1:], indicators[indices, 0], counts, config.penalty
    )
    nonzero_weights = {
        rule: float(weight) for rule, weight in zip(rules, weights) if weight
    }
    return RuleEnsemble(float(intercept), nonzero_weights)


def _evaluate_rule(rule: Rule, features: Features) -> np.ndarray | Column:
    conditions = (
        features[name] > threshold if above else features[name] <= threshold
        for name, above, threshold in rule
    )
    return reduce(and_, conditions)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _generate_candidate_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    config: TrainingConfig,
) -> list[Rule]:
    """Return the paths to all nodes of boosted trees, each grown on half the rows and features."""
    rng = np.random.default_rng(config.seed)
    log_odds = np.full(len(labels), prior)
    rules = set()
    for _ in range(config.trees):
        probabilities = _sigmoid(log_odds)
        residuals = labels - probabilities
        hessian = probabilities * (1 - probabilities)
        names = rng.choice(
            sorted(features), math.ceil(len(features) / 2), replace=False
        )
        sampled_features = {str(name): features[name] for name in names}
        row_indices = np.flatnonzero(rng.random(len(labels)) < 0.5)
        for path, leaf_indices in _grow_tree(
            sampled_features, residuals, row_indices, (), config
        ):
            if path:
                leaf_value = residuals[leaf_indices].sum() / (
                    hessian[leaf_indices].sum() + 1
                )
                log_odds[_evaluate_rule(path, features)] += (
                    config.learning_rate * leaf_value
                )
                rules.update(tuple(sorted(path[: end + 1])) for end in range(len(path)))
    return sorted(rules, key=lambda rule: (len(rule), rule))


def _grow_tree(
    features: Mapping[str, np.ndarray],
    residuals: np.ndarray,
    row_indices: np.ndarray,
    path: Rule,
    config: TrainingConfig,
) -> Iterator[tuple[Rule, np.ndarray]]:
    """Grow a regression tree below ``path``, yielding each leaf's path and row indices."""
    gain = 0.0
    if len(path) < config.depth and len(row_indices) >= 2 * config.min_leaf_rows:
        gain, threshold, name = max(
            (
                *_find_best_split(
                    values[row_indices], residuals[row_indices], config.min_leaf_rows
                ),
                name,
            )
            for name, values in features.items()
        )
    if gain < _TOLERANCE:
        yield path, row_indices
        return
    for above in (False, True):
        child_indices = row_indices[(features[name][row_indices] > threshold) == above]
        child_path = (*path, Condition(name, above, threshold))
        yield from _grow_tree(features, residuals, child_indices, child_path, config)


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray, min_rows: int
) -> tuple[float, float]:
    """Return the largest reduction in squared error and the threshold that achieves it."""
    order = np.argsort(values, kind="stable")
    values, left_counts = values[order], np.arange(1, len(values))
    right_counts = len(values) - left_counts
    centered_sums = np.cumsum(residuals[order] - residuals.mean())[:-1]
    is_valid_split = (values[1:] > values[:-1]) & (
        np.minimum(left_counts, right_counts) >= min_rows
    )
    gains = (
        is_valid_split * centered_sums**2 * len(values) / (left_counts * right_counts)
    )
    best = gains.argmax()
    return float(gains[best]), float(values[best : best + 2].mean())


def fit_lasso_logistic(
    inputs: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float
) -> Sequence[float]:
    """Minimise mean log loss + penalty * sum of |weight|. Return the intercept, then the weights.

    Each Newton step solves a quadratic approximation by coordinate descent, followed by a
    backtracking line search that halves the step until the loss no longer increases.
    """
    inputs = np.column_stack([np.ones(len(labels)), inputs])
    sample_weights = counts / counts.sum()
    penalties = np.append(0.0, np.full(inputs.shape[1] - 1, penalty))

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = inputs @ weights
        return sample_weights @ (
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + penalties @ abs(weights)

    weights = np.zeros(inputs.shape[1])
    while True:
        previous_loss = compute_loss(weights)
        probabilities = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (sample_weights * (probabilities - labels))
        hessian = (
            inputs.T
            * (sample_weights * (probabilities * (1 - probabilities) + _TOLERANCE))
        ) @ inputs
        new_weights = _run_coordinate_descent(weights, gradient, hessian, penalties)
        while compute_loss(new_weights) > previous_loss + _TOLERANCE**2:
            new_weights = (new_weights + weights) / 2
        weights = new_weights
        if previous_loss - compute_loss(weights) < _TOLERANCE:
            return weights


def _run_coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(_MAX_SWEEPS):
        for i in np.flatnonzero((weights != 0) | (abs(gradient) > penalties)):
            rho = weights[i] * hessian[i, i] - gradient[i]
            new_weight = (
                math.copysign(max(abs(rho) - penalties[i], 0), rho) / hessian[i, i]
            )
            gradient += hessian[i] * (new_weight - weights[i])
            weights[i] = new_weight
    return weights
