"""Weak supervision: estimate labelling function accuracies from agreement, without ground truth.

See Dawid and Skene (1979), and Ratner et al., "Data Programming" (2016). Each labelling function
(voter) votes 1 for positive, -1 for negative or 0 to abstain, and has its own accuracy when it does
not abstain. Spark counts each vote pattern across all rows. These counts are sufficient statistics
for expectation-maximisation, and their number depends on the voters rather than the row count.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.expressions import logistic

# Limits the number of distinct vote patterns to 3^12 = 531,441.
MAX_VOTERS = 12

# Prior on each voter's accuracy, expressed as pseudo-votes. Clipping to the range stops correlated
# voters from converging to perfect accuracy, and a lone voter from getting a negative weight.
_PRIOR_VOTES = 20
_PRIOR_ACCURACY = 0.8
_ACCURACY_RANGE = 0.55, 0.98

_TOLERANCE = 1e-10
_MAX_ITERATIONS = 1_000


@dataclass(frozen=True)
class LabelModel:
    """Per-voter accuracies and the class balance (fraction of rows with a positive true label)."""

    accuracies: tuple[float, ...]
    balance: float

    @property
    def weights(self) -> list[float]:
        """The log-odds contribution of a positive vote from each voter."""
        return [_log_odds(accuracy) for accuracy in self.accuracies]

    def posterior(self, votes: Column) -> Column:
        """Return the probability of the positive class, given an array of votes."""
        evidence = (votes[voter] * weight for voter, weight in enumerate(self.weights))
        return logistic(sum(evidence, F.lit(_log_odds(self.balance))))

    def posteriors(self, patterns: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of votes."""
        return 1 / (1 + np.exp(-_log_odds(self.balance) - patterns @ self.weights))


def vote(yes: Column | bool = False, no: Column | bool = False) -> Column:
    """Return -1 if ``no`` is true, else 1 if ``yes`` is true, else 0 (abstain)."""
    return F.when(F.lit(no), -1).when(F.lit(yes), 1).otherwise(0)


def count_patterns(
    df: DataFrame, pattern: Column, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted distinct patterns of ``width`` votes or flags, and their counts."""
    rows = sorted(df.groupBy(pattern).count().collect())
    patterns = np.array([values for values, _ in rows], float).reshape(-1, width)
    return patterns, np.array([count for _, count in rows], float)


def fit_label_model(
    patterns: np.ndarray, counts: Sequence[float], balance: float | None = None
) -> LabelModel:
    """Estimate voter accuracies, and the class balance if not given, from vote pattern counts."""
    counts = np.asarray(counts)
    total_votes = counts @ np.abs(patterns)
    model = LabelModel((_PRIOR_ACCURACY,) * patterns.shape[1], balance or 0.5)
    for _ in range(_MAX_ITERATIONS):
        positives = counts * model.posteriors(patterns)
        correct_votes = positives @ (patterns > 0) + (counts - positives) @ (
            patterns < 0
        )
        accuracies = (correct_votes + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            total_votes + _PRIOR_VOTES
        )
        accuracies = np.clip(accuracies, *_ACCURACY_RANGE)
        new_balance = balance or float(
            (positives.sum() + _PRIOR_VOTES / 2) / (counts.sum() + _PRIOR_VOTES)
        )
        delta = max(
            np.abs(accuracies - model.accuracies).max(),
            abs(new_balance - model.balance),
        )
        model = LabelModel(tuple(accuracies.tolist()), new_balance)
        if delta < _TOLERANCE:
            break
    return model


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
