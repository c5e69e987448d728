"""Weak supervision label model: estimates rule accuracies from their agreement alone, by expectation-maximisation.

A rule votes 1 (good), -1 (bad) or 0 (abstain). Each rule has its own accuracy when it votes and is conditionally
independent of the others (Ratner et al., "Data programming", 2016). Fitting needs only the row count of each
vote pattern, and there are at most 3 ** num_rules patterns regardless of table size.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp

MAX_RULES = 11
# Pseudo-count used to smooth every estimate, so that a tiny table falls back to a majority vote.
_PRIOR_ROWS = 20
_PRIOR_ACCURACY = 0.8
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The class prior (fraction of good rows) and the accuracy of each rule when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its array of votes."""
        evidence = sum(
            votes[rule] * _log_odds(accuracy)
            for rule, accuracy in enumerate(self.accuracies)
        )
        return 1 / (1 + exp(-(evidence + _log_odds(self.good_share))))


def fit_label_model(df: DataFrame, votes: Column, num_rules: int) -> LabelModel:
    """Fit the model to the votes of all rows. Accuracies are floored at 0.5, so no rule is worse than chance."""
    if not 0 < num_rules <= MAX_RULES:
        raise ValueError(
            f"Give 1 to {MAX_RULES} rules: their number bounds the patterns that are collected"
        )
    pattern_counts = sorted(map(tuple, df.groupBy(votes).count().collect()))
    model = LabelModel(0.5, (_PRIOR_ACCURACY,) * num_rules)
    for _ in range(_MAX_ITERATIONS):
        previous = model
        model = _run_em_step(model, pattern_counts)
        if (
            math.dist(
                (previous.good_share, *previous.accuracies),
                (model.good_share, *model.accuracies),
            )
            < _TOLERANCE
        ):
            break
    return model


def _run_em_step(
    model: LabelModel, pattern_counts: list[tuple[list[int], int]]
) -> LabelModel:
    weights = [_log_odds(accuracy) for accuracy in model.accuracies]
    good_rows = _PRIOR_ROWS / 2
    total_rows = _PRIOR_ROWS
    correct_counts = [_PRIOR_ROWS * _PRIOR_ACCURACY] * len(weights)
    vote_counts = [_PRIOR_ROWS] * len(weights)
    for votes, count in pattern_counts:
        posterior = 1 / (
            1 + math.exp(-_log_odds(model.good_share) - math.sumprod(votes, weights))
        )
        good_rows = good_rows + count * posterior
        total_rows = total_rows + count
        for rule, vote in enumerate(votes):
            if vote:
                correct_counts[rule] += count * (
                    posterior if vote > 0 else 1 - posterior
                )
                vote_counts[rule] += count
    return LabelModel(
        good_rows / total_rows,
        tuple(max(0.5, correct / n) for correct, n in zip(correct_counts, vote_counts)),
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
