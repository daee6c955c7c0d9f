"""Sparse rule ensembles (Friedman and Popescu, 2008), compiled into Spark column expressions.

Shallow gradient-boosted trees are fitted to a sample. The path to each node is a candidate rule,
and L1-regularized (lasso) logistic regression selects and weights a small subset of them.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from promolens.llm.logistic import fit_logistic, sigmoid

_LEARNING_RATE = 0.15
_ROW_SHARE, _STATISTIC_SHARE = 0.6, 0.5
_QUANTILES = np.linspace(0, 1, 257)
_MIN_NODE_ROWS = 2


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on either a mapping of NumPy arrays or a struct column."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


type Rule = tuple[Condition, ...]


def _rule_matches(rule: Rule, statistics):
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Build the probability expression over a struct of statistics. It runs in the JVM."""
        terms = [lit(self.intercept)] + [
            when(_rule_matches(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum(terms)))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def _balanced_sum(terms: Sequence[Column]) -> Column:
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def fit_rule_ensemble(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 30,
    max_depth: int = 3,
    l1_penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit to 0/1 ``labels``. If a class is missing, the model predicts the smoothed base rate."""
    n_positive = int(labels.sum())
    n_rows = len(labels)
    prior = math.log((n_positive + 1) / (n_rows - n_positive + 1))
    rules = (
        _extract_boosted_rules(statistics, labels, prior, n_trees, max_depth)
        if 0 < n_positive < n_rows
        else []
    )
    if not rules:
        return RuleEnsemble(prior, {})
    rule_features = np.column_stack([_rule_matches(rule, statistics) for rule in rules])
    intercept, weights = fit_logistic(rule_features, labels, lasso=l1_penalty)
    return RuleEnsemble(intercept, {r: float(w) for r, w in zip(rules, weights) if w})


def _extract_boosted_rules(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
) -> list[Rule]:
    """Return the node paths of all boosted trees, deduplicated by how they split the sample."""
    rng = np.random.default_rng(0)
    builder = _TreeBuilder(statistics, rng)
    logits = np.full(len(labels), prior)
    rules_by_split: dict[bytes, Rule] = {}
    for _ in range(n_trees):
        probs = sigmoid(logits)
        gradients = labels - probs
        hessians = probs * (1 - probs)
        rows = np.flatnonzero(rng.random(len(labels)) < _ROW_SHARE)
        for path, is_leaf in builder.grow((), rows, gradients, max_depth):
            mask = _rule_matches(path, statistics)
            rules_by_split.setdefault(np.packbits(mask ^ mask[0]).tobytes(), path)
            if is_leaf:
                newton_step = gradients[mask].sum() / (hessians[mask].sum() + 1)
                logits[mask] += _LEARNING_RATE * newton_step
    return list(rules_by_split.values())


class _TreeBuilder:
    """Builds least-squares regression trees over quantile-binned statistics."""

    def __init__(
        self, statistics: dict[str, np.ndarray], rng: np.random.Generator
    ) -> None:
        self._random = rng
        self._thresholds, self._bins = {}, {}
        for name, values in statistics.items():
            quantiles = np.unique(np.quantile(values, _QUANTILES, method="nearest"))
            self._thresholds[name] = (quantiles[:-1] + quantiles[1:]) / 2
            self._bins[name] = np.searchsorted(self._thresholds[name], values)

    def grow(
        self, path: Rule, rows: np.ndarray, targets: np.ndarray, max_depth: int
    ) -> Iterator[tuple[Rule, bool]]:
        """Yield ``(path, is_leaf)`` for every node except the root."""
        split = self._best_split(rows, targets[rows]) if len(path) < max_depth else None
        if path:
            yield path, split is None
        if split:
            name, split_bin = split
            for above in (False, True):
                condition = Condition(
                    name, above, float(self._thresholds[name][split_bin])
                )
                child_rows = rows[(self._bins[name][rows] > split_bin) == above]
                yield from self.grow((*path, condition), child_rows, targets, max_depth)

    def _best_split(
        self, rows: np.ndarray, targets: np.ndarray
    ) -> tuple[str, int] | None:
        if len(rows) < 2 * _MIN_NODE_ROWS:
            return None
        best_split, best_gain = None, 1e-6
        for name, bins in self._bins.items():
            if self._random.random() > _STATISTIC_SHARE:
                continue
            n_left = np.cumsum(np.bincount(bins[rows]))
            left_sums = np.cumsum(np.bincount(bins[rows], targets - targets.mean()))
            splits = np.flatnonzero(
                np.minimum(n_left, len(rows) - n_left) >= _MIN_NODE_ROWS
            )
            gains = (
                left_sums[splits] ** 2
                * len(rows)
                / (n_left[splits] * (len(rows) - n_left[splits]))
            )
            if len(splits) and gains.max() > best_gain:
                best_gain = gains.max()
                tied_splits = splits[gains == best_gain]
                best_split = name, int(tied_splits[len(tied_splits) // 2])
        return best_split
