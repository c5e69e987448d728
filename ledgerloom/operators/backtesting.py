"""Backtesting of the risk rules: how well historical risk bands and scores predicted subsequent fraud."""

from pyspark.sql import DataFrame

from ledgerloom.functions.numeric import sum_money, safe_divide
from ledgerloom.operators.activity import explode_payment_legs, split_by_time
from ledgerloom.operators.features import build_customer_features
from ledgerloom.operators.frames import alias_columns
from ledgerloom.operators.ordering import Ordering, RunningSum
from ledgerloom.operators.segments import composite_risk_score, risk_band
from ledgerloom.sources.scratch import materialize

BACKTEST_DAYS = 90


def backtest_risk_rules(
    payments: DataFrame, accounts: DataFrame, holdout_days: int = BACKTEST_DAYS
) -> DataFrame:
    """Return subsequent fraud, hit rate and ROC AUC for each risk band as assigned ``holdout_days`` days ago.

    ``NEW`` contains customers with no score at the cutoff, and ``ALL_SCORED`` all others. AUC is the fraction of
    pairs of active customers, one with subsequent fraud and one without, that the score ranks correctly. Pairs
    are counted with a running sum over distinct scores.
    """
    history, holdout = split_by_time(payments, holdout_days)
    risk_columns = alias_columns(band=risk_band(), score=composite_risk_score())
    scored_customers = build_customer_features(history, accounts).select(
        "customer_id", *risk_columns
    )
    outcomes = (
        explode_payment_legs(holdout, accounts, "amount", "isfraud")
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                has_fraud="max(isfraud = 1)",
                fraud_value="sum(if(isfraud = 1, amount, NULL))",
            )
        )
    )
    count_columns = alias_columns(
        customers="count(*)",
        frauds="count_if(has_fraud)",
        clean="count_if(NOT has_fraud)",
    )
    score_totals = materialize(
        scored_customers.join(outcomes, "customer_id", "full")
        .selectExpr(
            "*",
            "explode(if(band IS NULL, array('NEW'), array(band, 'ALL_SCORED'))) AS risk_band",
        )
        .groupBy("risk_band", *alias_columns(score="coalesce(score, 0)"))
        .agg(*count_columns, sum_money("fraud_value").alias("value"))
    )
    ordering = Ordering(score_totals.frame, ["risk_band", "score"], score_totals.rows)
    ranked = ordering.running_sums(clean_so_far=RunningSum("clean", within=1))
    # Numerator and denominator are both doubled, so a tie counts as 1 and a correctly ranked pair as 2.
    auc_numerator = "sum(CAST(frauds AS decimal(15,0)) * (2 * clean_so_far - clean))"
    auc_denominator = (
        "if(risk_band = 'NEW', 0, 2 * CAST(sum(frauds) AS decimal(15,0)) * sum(clean))"
    )
    return ranked.groupBy("risk_band").agg(
        *alias_columns(
            customers="sum(customers)",
            active_customers="sum(frauds + clean)",
            fraud_customers="sum(frauds)",
            fraud_value=sum_money("value"),
            hit_rate=safe_divide("sum(frauds)", "sum(frauds + clean)"),
            score_auc=safe_divide(auc_numerator, auc_denominator),
        )
    )
