"""Unsupervised anomaly scoring of payments within each transaction type."""

from pyspark.sql import DataFrame

from ledgerloom.operators.frames import alias_columns
from ledgerloom.operators.ordering import Ordering
from ledgerloom.operators.skew import SkewedKey
from ledgerloom.sources.scratch import materialize

# One payment in this many is flagged as an anomaly.
PAYMENTS_PER_ANOMALY = 100

# Features that are approximately normally distributed within a transaction type.
_NUMERIC_FEATURES = {
    "size": "log1p(abs(amount))",
    "size_for_sender": "log1p(abs(amount)) - log1p(greatest(abs(oldbalanceorg), abs(newbalanceorig)))",
    "size_for_receiver": "log1p(abs(amount)) - log1p(greatest(abs(newbalancedest), abs(amount)))",
}
# Boolean features, modelled as Bernoulli variables.
_BINARY_FEATURES = {
    "empties_sender": "abs(newbalanceorig) * 20 <= abs(oldbalanceorg)",
    "empty_receiver": "oldbalancedest = 0",
    "sender_adds_up": "abs(newbalanceorig - oldbalanceorg) = amount",
    "receiver_adds_up": "abs(newbalancedest - oldbalancedest) = amount",
}


def score_anomalies(payments: DataFrame) -> DataFrame:
    """Score each payment against others of its transaction type and flag the top 1% as anomalies.

    The score is a negative log likelihood: half the squared z-score of each numeric feature, plus the
    negative log frequency of each binary feature's value. A single aggregation estimates the parameters
    per type, rounded so that summation order cannot change a score.
    """
    features = payments.select(
        "transaction_sk",
        "transaction_type",
        *alias_columns(**_NUMERIC_FEATURES, **_BINARY_FEATURES),
    )
    type_stats = features.groupBy("transaction_type").agg(
        *alias_columns(
            **{f"{name}_mean": f"round(avg({name}), 6)" for name in _NUMERIC_FEATURES},
            **{
                f"{name}_variance": f"greatest(round(var_pop({name}), 6), 0.01)"
                for name in _NUMERIC_FEATURES
            },
            **{
                f"{name}_share": f"count_if({name}) / count(*)"
                for name in _BINARY_FEATURES
            },
        )
    )
    score_terms = [
        *(
            f"pow({name} - {name}_mean, 2) / (2 * {name}_variance)"
            for name in _NUMERIC_FEATURES
        ),
        *(
            f"-ln(if({name}, {name}_share, 1 - {name}_share))"
            for name in _BINARY_FEATURES
        ),
    ]
    with_stats = SkewedKey(payments, ["transaction_type"]).join(
        features, materialize(type_stats).frame
    )
    scores = materialize(
        with_stats.selectExpr(
            "transaction_sk", f"{' + '.join(score_terms)} AS anomaly_score"
        )
    )
    ordering = Ordering(scores.frame, ["-anomaly_score", "transaction_sk"], scores.rows)
    return scores.frame.withColumn(
        "is_anomaly", ordering.is_leading(-(-scores.rows // PAYMENTS_PER_ANOMALY))
    )
