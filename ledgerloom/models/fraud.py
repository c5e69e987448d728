"""Fraud classification using only row-level features, so that a score never depends on other payments."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.functions.literals import quoted
from ledgerloom.models.linear import LinearModel, Term, fit_classifier
from ledgerloom.operators.frames import alias_columns

HOLDOUT_DAYS = 90
HIGH_FRAUD_PROBABILITY = 0.2
REASONS_PER_PAYMENT = 3

_IS_OUTFLOW = "transaction_type <> 'CASH_IN'"
_IS_TRANSFER_OR_CASH_OUT = "transaction_type IN ('TRANSFER', 'CASH_OUT')"


class Feature(NamedTuple):
    """A SQL expression over a fact row, with the reason text for values above and below the training mean."""

    expression: str
    when_high: str
    when_low: str


FEATURES = {
    "transfer": Feature(
        "transaction_type = 'TRANSFER'", "It is a transfer", "It is not a transfer"
    ),
    "cash_out": Feature(
        "transaction_type = 'CASH_OUT'", "It is a cash-out", "It is not a cash-out"
    ),
    "size": Feature(
        "log1p(greatest(amount, 0))", "The amount is large", "The amount is small"
    ),
    "share_of_balance": Feature(
        f"if({_IS_OUTFLOW} AND amount > 0, amount / double(greatest(oldbalanceorg, amount)), 0)",
        "It takes much of the sender's balance",
        "It takes little of the sender's balance",
    ),
    "empties_sender": Feature(
        f"{_IS_TRANSFER_OR_CASH_OUT} AND newbalanceorig = 0",
        "It empties the sender's account",
        "The sender keeps a balance",
    ),
    "empty_receiver": Feature(
        "transaction_type <> 'PAYMENT' AND oldbalancedest = 0",
        "The receiving account was empty",
        "The receiving account was not empty",
    ),
    "share_of_receiver": Feature(
        "if(transaction_type = 'TRANSFER' AND amount > 0, amount / double(greatest(newbalancedest, amount)), 0)",
        "It makes up much of the receiver's balance",
        "It makes up little of the receiver's balance",
    ),
    "whole_hundreds": Feature(
        "amount % 100 = 0",
        "The amount is in whole hundreds",
        "The amount is not in whole hundreds",
    ),
}

_REASON_TYPE = "struct<pull: double, feature: string, reason: string, feature_value: double, typical_value: double>"


def train(payments: DataFrame) -> LinearModel:
    """Train a fraud classifier on labelled fact rows. The source system's own fraud flag is not a feature."""
    return fit_classifier(
        payments,
        {name: feature.expression for name, feature in FEATURES.items()},
        "isfraud = 1",
    )


def score(model: LinearModel, payments: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` of a batch or stream of fact rows, with the true label and ``fraud_probability``."""
    return payments.select(
        *columns,
        *alias_columns(is_fraud="isfraud = 1", fraud_probability=model.probability()),
    )


def explain(
    model: LinearModel,
    payments: DataFrame,
    min_probability: float = HIGH_FRAUD_PROBABILITY,
    max_reasons: int = REASONS_PER_PAYMENT,
) -> DataFrame:
    """Return the top reasons for each high-scoring payment, one row per reason, ranked by contribution.

    ``odds_factor`` is the factor by which a reason multiplies the odds of fraud relative to an average payment.
    """
    reason_array = f"CAST(array({', '.join(map(_build_reason_struct, model.terms))}) AS array<{_REASON_TYPE}>)"
    top_reasons = f"slice(sort_array({reason_array}, false), 1, {max_reasons})"
    return (
        score(model, payments, "*")
        .filter(col("fraud_probability") >= min_probability)
        .selectExpr("*", f"posexplode({top_reasons}) AS (position, entry)")
        .filter("entry.pull > 0")
        .selectExpr(
            "transaction_sk",
            "transaction_type",
            "amount",
            "fraud_probability",
            "position + 1 AS reason_rank",
            "entry.feature",
            "entry.reason",
            "entry.feature_value",
            "entry.typical_value",
            "exp(entry.pull) AS odds_factor",
        )
    )


def _build_reason_struct(term: Term) -> str:
    feature = FEATURES[term.name]
    value = f"double({term.expression})"
    mean = f"{term.mean}D"
    reason_expr = (
        f"if({value} > {mean}, {quoted(feature.when_high)}, {quoted(feature.when_low)})"
    )
    return f"struct({term.contribution()}, {quoted(term.name)}, {reason_expr}, {value}, {mean})"
