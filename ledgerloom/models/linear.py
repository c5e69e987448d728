"""Linear models fitted with MLlib and stored as plain coefficients.

A convex fit does not depend on how the data is partitioned, scoring is a column expression that also works
on streams, and each score decomposes exactly into one contribution per feature.
"""

import json
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exp, expr

from ledgerloom.operators.frames import alias_columns
from ledgerloom.sources.files import Files

# The L2 penalty is this value divided by the row count, so it stabilises small samples and is negligible on large ones.
_REGULARIZATION_ROWS = 2.0
# Number of score bins used to compute the area under the ROC curve.
_SCORE_BINS = 100_000


@dataclass(frozen=True)
class Term:
    """One feature of a model: its SQL expression, weight and training mean."""

    name: str
    expression: str
    weight: float
    mean: float

    def contribution(self) -> str:
        """Return the SQL expression for this feature's contribution to the score, relative to an average row."""
        return f"{self.weight}D * (double({self.expression}) - {self.mean}D)"


@dataclass(frozen=True)
class LinearModel:
    """A baseline (the score of an average training row) plus one term per feature."""

    baseline: float
    terms: tuple[Term, ...] = ()

    def score(self) -> Column:
        """Return the prediction of a regression, or the log odds of a classifier."""
        return expr(
            " + ".join(
                [f"{self.baseline}D", *(term.contribution() for term in self.terms)]
            )
        )

    def probability(self) -> Column:
        """Return a classifier's predicted probability."""
        return 1 / (1 + exp(-self.score()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model, including its feature expressions, to a new JSON file."""
        Files(spark, path).write_text(path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by ``save``."""
        payload = json.loads(Files(spark, path).read_text(path))
        return cls(
            payload["baseline"], tuple(Term(**term) for term in payload["terms"])
        )


def fit_classifier(
    examples: DataFrame, features: Mapping[str, str], label: str
) -> LinearModel:
    """Fit a logistic regression. If a class is missing, the model predicts the smoothed base rate."""
    row_count, base_rate, feature_means = _compute_means(examples, features, label)
    if base_rate in (0, 1):
        return LinearModel(
            math.log(
                (row_count * base_rate + 0.5) / (row_count * (1 - base_rate) + 0.5)
            )
        )
    estimator = LogisticRegression(
        regParam=_REGULARIZATION_ROWS / row_count,
        tol=1e-10,
        maxIter=200,
        family="binomial",
    )
    return _fit(estimator, examples, features, label, feature_means)


def fit_regression(
    examples: DataFrame, features: Mapping[str, str], label: str
) -> LinearModel:
    """Fit a ridge regression in one pass. With fewer than two rows, the model predicts the label mean."""
    row_count, label_mean, feature_means = _compute_means(examples, features, label)
    if row_count < 2:
        return LinearModel(label_mean)
    return _fit(
        LinearRegression(regParam=_REGULARIZATION_ROWS / row_count, solver="normal"),
        examples,
        features,
        label,
        feature_means,
    )


def evaluate_classifier(
    predictions: DataFrame, label: str, probability: str
) -> DataFrame:
    """Return one row of evaluation metrics: counts, area under the ROC curve and Brier score.

    Rows are first aggregated into fixed score bins, so the window runs over the bins rather than every row.
    """
    score_bins = predictions.groupBy(
        *alias_columns(level=f"floor({probability} * {_SCORE_BINS})")
    ).agg(
        *alias_columns(
            hits=f"count_if({label})",
            misses=f"count_if(NOT {label})",
            error=f"sum(pow(int({label}) - {probability}, 2))",
        )
    )
    ranked_bins = score_bins.selectExpr(
        "*", "sum(misses) OVER (ORDER BY level) - misses / 2 AS beaten"
    )
    return ranked_bins.selectExpr(
        "coalesce(sum(hits + misses), 0) AS examples",
        "coalesce(sum(hits), 0) AS positives",
        "try_divide(sum(hits * beaten), double(sum(hits)) * sum(misses)) AS area_under_roc",
        "try_divide(sum(error), sum(hits + misses)) AS brier_score",
    )


def _compute_means(
    examples: DataFrame, features: Mapping[str, str], label: str
) -> tuple[int, float, list[float]]:
    mean_exprs = (
        f"coalesce(avg(double({expression})), 0)"
        for expression in (label, *features.values())
    )
    row_count, label_mean, *feature_means = examples.selectExpr(
        "count(*)", *mean_exprs
    ).first()
    return row_count, label_mean, feature_means


def _fit(
    estimator,
    examples: DataFrame,
    features: Mapping[str, str],
    label: str,
    feature_means: list[float],
) -> LinearModel:
    column_exprs = {**features, "label": label}
    training_set = examples.selectExpr(
        *(
            f"double({expression}) AS {name}"
            for name, expression in column_exprs.items()
        )
    )
    model = estimator.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            training_set
        )
    )
    weights = model.coefficients.toArray().tolist()
    terms = tuple(map(Term, features, features.values(), weights, feature_means))
    return LinearModel(
        model.intercept + sum(term.weight * term.mean for term in terms), terms
    )
