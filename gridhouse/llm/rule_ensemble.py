"""Sparse rule ensembles (RuleFit; Friedman and Popescu 2008).

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold
conditions. Lasso logistic regression selects a sparse subset, which compiles to a Spark expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_BINS = 64
_LEARNING_RATE = 0.3
_COORDINATE_DESCENT_SWEEPS = 25
_SWEEPS = 20


class Condition(NamedTuple):
    """A threshold predicate on one feature: `>` if `above` is true, otherwise `<=`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a struct column or a dict of NumPy arrays."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds are an intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the predicted probability as a Spark expression over a struct of features."""
        terms = (
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-reduce(add, terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    *,
    num_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a model to 0/1 labels. `penalty` is the per-row L1 penalty; higher gives fewer rules.

    Unless both classes are present, the model predicts the smoothed base rate (0.5 if empty).
    """
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, {})
    candidates = _BoostedTrees(features, seed).rules(
        labels, prior, num_trees, max_depth
    )
    # Deduplicate rules that split the rows identically, keeping the shortest.
    unique_rules: dict[bytes, Rule] = {}
    for rule in sorted(candidates, key=len):
        mask = _evaluate_rule(rule, features)
        unique_rules.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    rules = list(unique_rules.values())
    columns = [
        np.ones(len(labels), bool),
        *(_evaluate_rule(rule, features) for rule in rules),
    ]
    design_matrix = np.array(columns, np.float32)
    intercept, *weights = _fit_lasso_logistic(
        design_matrix, labels, prior, penalty
    ).tolist()
    return RuleEnsemble(
        intercept, {r: w for r, w in zip(rules, weights, strict=True) if w}
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _find_split_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values at the quantiles and the widest gaps."""
    distinct = np.unique(values)
    quantile_idx = np.searchsorted(
        distinct, np.quantile(values, np.linspace(0, 1, _BINS))
    )
    widest_gap_idx = np.argsort(np.diff(distinct), kind="stable")[-_BINS // 4 :]
    lower_idx = np.union1d(
        quantile_idx[quantile_idx < len(distinct) - 1], widest_gap_idx
    )
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


class _BoostedTrees:
    """Gradient-boosted trees over binned features, used only to generate candidate rules."""

    def __init__(self, features: dict[str, np.ndarray], seed: int) -> None:
        self.features = features
        self.thresholds = {
            name: _find_split_thresholds(values) for name, values in features.items()
        }
        self.bins = {
            name: np.searchsorted(self.thresholds[name], features[name])
            for name in features
        }
        self.random = np.random.default_rng(seed)

    def rules(
        self, labels: np.ndarray, prior: float, num_trees: int, max_depth: int
    ) -> Iterator[Rule]:
        """Yield each node's decision path. Each tree fits a random sample of rows and features."""
        log_odds = np.full(len(labels), prior)
        for _ in range(num_trees):
            probs = _sigmoid(log_odds)
            grad_hess = np.stack([labels - probs, probs * (1 - probs)])
            rows = np.flatnonzero(self.random.random(len(labels)) < 0.7)
            names = self.random.permutation(list(self.features))[
                : len(self.features) // 2 + 1
            ]
            for path, step in self._leaves(
                (), rows, grad_hess, names.tolist(), max_depth
            ):
                log_odds += (
                    _LEARNING_RATE
                    * step
                    * (_evaluate_rule(path, self.features) if path else 1)
                )
                yield from (tuple(sorted(path[: n + 1])) for n in range(len(path)))

    def _leaves(
        self,
        path: Rule,
        rows: np.ndarray,
        grad_hess: np.ndarray,
        names: Sequence[str],
        max_depth: int,
    ) -> Iterator[tuple[Rule, float]]:
        """Grow a subtree and yield each leaf's decision path and Newton step.

        `grad_hess` holds the negative gradient and the Hessian of the loss for each row.
        """
        node_stats = grad_hess[:, rows]
        grad, hess = node_stats.sum(axis=1)
        best_gain = grad**2 / (hess + 1) + 1e-6
        best_split = None
        for name in names if len(path) < max_depth else ():
            splits, bins = self.thresholds[name], self.bins[name][rows]
            left_grad, left_hess = (
                np.bincount(bins, x, len(splits) + 1).cumsum()[:-1] for x in node_stats
            )
            gains = left_grad**2 / (left_hess + 1) + (grad - left_grad) ** 2 / (
                hess - left_hess + 1
            )
            if gains.max(initial=0) > best_gain:
                best_gain = gains.max()
                best_split = (name, float(splits[gains.argmax()]))
        if best_split is None:
            yield path, grad / (hess + 1)
            return
        for above in (False, True):
            condition = Condition(best_split[0], above, best_split[1])
            child_rows = rows[condition.holds(self.features)[rows]]
            yield from self._leaves(
                (*path, condition), child_rows, grad_hess, names, max_depth
            )


def _fit_lasso_logistic(
    design_matrix: np.ndarray, labels: np.ndarray, prior: float, penalty: float
) -> np.ndarray:
    """Fit lasso logistic regression with damped Newton steps, each solved by coordinate descent.

    `design_matrix` has one row per weight. The first is the intercept, which is not penalized.
    """
    weights = np.zeros(len(design_matrix))
    penalties = np.full(len(design_matrix), penalty * len(labels))
    weights[0], penalties[0] = prior, 0
    for _ in range(_COORDINATE_DESCENT_SWEEPS):
        probs = _sigmoid(weights.astype(np.float32) @ design_matrix)
        neg_grad = (design_matrix @ (labels - probs).astype(np.float32)).astype(
            np.float64
        )
        active = np.flatnonzero((weights != 0) | (np.abs(neg_grad) > penalties))
        active_rows = design_matrix[active]
        neg_grad = neg_grad[active]
        hessian = (active_rows * np.maximum(probs * (1 - probs), 0.01)) @ active_rows.T
        prev_weights = weights.copy()
        for _ in range(_SWEEPS):
            for i, weight_idx in enumerate(active):
                unpenalized = weights[weight_idx] * hessian[i, i] + neg_grad[i]
                shrunk = max(unpenalized - penalties[weight_idx], 0) + min(
                    unpenalized + penalties[weight_idx], 0
                )
                weight = shrunk / hessian[i, i]
                if weight != weights[weight_idx]:
                    neg_grad -= (weight - weights[weight_idx]) * hessian[i]
                    weights[weight_idx] = weight
        # The quadratic approximation is only valid locally, so cap the log-odds change per step.
        max_delta = np.abs(
            (weights - prev_weights).astype(np.float32) @ design_matrix
        ).max()
        if max_delta > 2:
            weights = prev_weights + (weights - prev_weights) * 2 / max_delta
        elif max_delta < 1e-3:
            break
    return weights
