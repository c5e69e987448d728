"""Churn prediction and next-quarter transaction value forecasts for active customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expm1, greatest, lit

from ledgerloom.functions.dates import step_to_date
from ledgerloom.functions.numeric import sum_money
from ledgerloom.models.linear import fit_classifier, fit_regression
from ledgerloom.operators.activity import get_last_step, explode_payment_legs
from ledgerloom.operators.frames import alias_columns
from ledgerloom.operators.segments import DORMANCY_DAYS
from ledgerloom.sources.scratch import materialize

# A customer with no payments for this many days after a cutoff has churned (become dormant).
HORIZON_DAYS = DORMANCY_DAYS + 1

_HISTORY_AGGREGATES = {
    "idle_days": "min(age)",
    "known_days": "max(age)",
    "legs": "count(age)",
    "quarter_legs": f"count_if(age <= {DORMANCY_DAYS})",
    "month_legs": "count_if(age <= 30)",
    "incoming_legs": "count_if(age >= 0 AND direction = 'IN')",
    "merchant_legs": "count_if(age >= 0 AND counterparty_type = 'MERCHANT')",
    "value": "sum(if(age >= 0, greatest(amount, 0), 0))",
}
_FEATURES = {
    "idleness": f"idle_days / {DORMANCY_DAYS}",
    "has_returned": "known_days > idle_days",
    "active_span": "log1p(known_days - idle_days)",
    "all_activity": "ln(legs)",
    "quarter_activity": "ln(quarter_legs)",
    "month_activity": "log1p(month_legs)",
    "missed_payments": "log1p(idle_days * (legs - 1) / (known_days - idle_days + 30))",
    "incoming_share": "incoming_legs / legs",
    "merchant_share": "merchant_legs / legs",
    "ticket_size": "log1p(double(value) / legs)",
}


def get_backtest_cutoff(payments: DataFrame) -> int:
    """Return the latest step followed by a full horizon of data, so that predictions can be evaluated."""
    return get_last_step(payments) - HORIZON_DAYS


def build_customer_examples(
    payments: DataFrame, accounts: DataFrame, cutoff: int
) -> tuple[DataFrame, DataFrame]:
    """Build the training set (customers active at earlier cutoffs) and the scoring set (those active at ``cutoff``).

    Each row has history aggregates up to its cutoff, plus ``later_legs`` and ``later_value`` for the next horizon.
    Earlier cutoffs are spaced one horizon apart, back to the first payment, so every complete horizon yields
    examples and no data after ``cutoff`` leaks into a training row or a feature.
    """
    first_step = payments.selectExpr(f"least(min(step), {cutoff})").first()[0]
    cutoffs = ", ".join(map(str, range(cutoff, first_step - 1, -HORIZON_DAYS)))
    legs_by_cutoff = (
        explode_payment_legs(payments, accounts, "step", "amount")
        .selectExpr("*", f"explode(array({cutoffs})) AS cutoff")
        .filter(f"step <= cutoff + {HORIZON_DAYS}")
        .selectExpr("*", "if(step <= cutoff, cutoff - step, NULL) AS age")
    )
    examples = legs_by_cutoff.groupBy("customer_id", "cutoff").agg(
        *alias_columns(
            **_HISTORY_AGGREGATES,
            later_legs="count_if(age IS NULL)",
            later_value=sum_money("if(age IS NULL, amount, NULL)"),
        )
    )
    active_examples = materialize(examples.filter("quarter_legs > 0")).frame
    return active_examples.filter(f"cutoff < {cutoff}"), active_examples.filter(
        f"cutoff = {cutoff}"
    )


def churn_probability(training_set: DataFrame) -> Column:
    """Fit a churn classifier and return its predicted probability as a column expression."""
    return fit_classifier(training_set, _FEATURES, "later_legs = 0").probability()


def predicted_value(training_set: DataFrame, churn_prob: Column) -> Column:
    """Fit a regression and return next quarter's churn-adjusted transaction value as a column expression.

    Most customers have zero value, so the model is fitted on retained customers and weighted by retention
    probability. Both steps use a log scale: the result is a typical value, not a mean, and should not be summed.
    """
    log_value_model = fit_regression(
        training_set.filter("later_legs > 0"),
        _FEATURES,
        "log1p(greatest(later_value, 0))",
    )
    return expm1(greatest((1 - churn_prob) * log_value_model.score(), lit(0.0)))


def predict_churn(payments: DataFrame, accounts: DataFrame, cutoff: int) -> DataFrame:
    """Return the churn probability and actual outcome for each customer active at ``cutoff``."""
    training_set, scoring_set = build_customer_examples(payments, accounts, cutoff)
    columns = alias_columns(
        became_dormant="later_legs = 0",
        churn_probability=churn_probability(training_set),
    )
    return scoring_set.select("customer_id", *columns)


def forecast_value(payments: DataFrame, accounts: DataFrame, cutoff: int) -> DataFrame:
    """Return the predicted and actual next-quarter transaction value for each customer active at ``cutoff``."""
    training_set, scoring_set = build_customer_examples(payments, accounts, cutoff)
    prediction = predicted_value(training_set, churn_probability(training_set))
    return scoring_set.select(
        "customer_id",
        *alias_columns(actual_value="later_value", predicted_value=prediction),
    )


def predict_customer_outcomes(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Predict churn and next-quarter transaction value for the customers active at the latest step."""
    last_step = get_last_step(payments)
    training_set, scoring_set = build_customer_examples(payments, accounts, last_step)
    churn_prob = churn_probability(training_set)
    columns = alias_columns(
        churn_probability=churn_prob,
        predicted_value=predicted_value(training_set, churn_prob),
    )
    return scoring_set.select(
        "customer_id", *columns, step_to_date("cutoff").alias("as_of_date")
    )
