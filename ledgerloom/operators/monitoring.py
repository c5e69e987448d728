"""Mart monitoring: reconciliation against payments and feature drift detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerloom.functions.numeric import MONEY_TOTAL_TYPE
from ledgerloom.functions.rules import label_by_first_match
from ledgerloom.operators.activity import join_account_holders
from ledgerloom.operators.frames import alias_columns, merge_summaries, union_by_name

# Check name -> (expected value over payments with known accounts, actual value over the feature mart).
RECONCILIATION_CHECKS = {
    "two_legs_per_payment": ("2 * count(*)", "sum(frequency)"),
    "value_counted_on_both_sides": ("2 * sum(amount)", "sum(monetary)"),
    "flows_cancel_out": ("0", "sum(net_flow)"),
    "windows_out_of_order": (
        "0",
        "count_if(txns_30d NOT BETWEEN txns_7d AND frequency)",
    ),
    "repeated_customers": ("0", "count(*) - count(DISTINCT customer_id)"),
}

DRIFT_FEATURES = (
    "recency_days",
    "frequency",
    "monetary",
    "avg_txn_amount",
    "fraud_rate",
    "high_value_ratio",
    "merchant_exposure_ratio",
    "velocity_7d_30d_ratio",
    "net_flow",
)
# Standard population stability index (PSI) thresholds.
DRIFT_LEVELS = (
    ("MAJOR", "stability_index >= 0.25"),
    ("MODERATE", "stability_index >= 0.1"),
)


def reconcile_mart(
    payments: DataFrame, accounts: DataFrame, features: DataFrame
) -> DataFrame:
    """Reconcile a feature mart against its source payments, returning one row per check."""

    def compute_totals(df: DataFrame, side: int) -> DataFrame:
        exprs = {
            f"{name}_{side}": f"coalesce({pair[side]}, 0)"
            for name, pair in RECONCILIATION_CHECKS.items()
        }
        return df.selectExpr(
            *(
                f"CAST({expr} AS {MONEY_TOTAL_TYPE}) AS {name}"
                for name, expr in exprs.items()
            )
        )

    totals = merge_summaries(
        compute_totals(join_account_holders(payments, accounts, "amount"), 0),
        compute_totals(features, 1),
    )
    stack_args = ", ".join(
        f"'{name}', {name}_0, {name}_1" for name in RECONCILIATION_CHECKS
    )
    checks = totals.selectExpr(
        f"stack({len(RECONCILIATION_CHECKS)}, {stack_args}) AS (identity, expected, actual)"
    )
    return checks.withColumn("holds", F.expr("expected = actual"))


def compute_feature_drift(
    baseline: DataFrame, current: DataFrame, features: Sequence[str] = DRIFT_FEATURES
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between two marts.

    A rising PSI means that fixed thresholds on the feature are becoming stale. Values are binned by sign
    and power of two, with separate bins for zero and null. These bins need no profiling pass, so each
    mart is read once. A pseudocount of 0.5 is added to every bin to keep the index finite.
    """
    stack_args = ", ".join(f"'{name}', double({name})" for name in features)
    unpivoted = union_by_name(
        mart.selectExpr(
            f"stack({len(features)}, {stack_args}) AS (feature, value)",
            f"{is_current} AS is_present",
        )
        for mart, is_current in ((baseline, False), (current, True))
    )
    bins = unpivoted.groupBy(
        "feature",
        *alias_columns(side="sign(value)", magnitude="floor(log2(abs(value)) + 1e-12)"),
    ).agg(
        *alias_columns(
            earlier="count_if(NOT is_present)", present="count_if(is_present)"
        )
    )
    shares = bins.selectExpr(
        "*",
        *(
            f"({snapshot} + 0.5D) / sum({snapshot} + 0.5D) OVER (PARTITION BY feature) AS {snapshot}_share"
            for snapshot in ("earlier", "present")
        ),
    )
    psi_df = shares.groupBy("feature").agg(
        *alias_columns(
            earlier_customers="sum(earlier)",
            customers="sum(present)",
            stability_index="sum((present_share - earlier_share) * ln(present_share / earlier_share))",
        )
    )
    rounded = psi_df.withColumn(
        "stability_index", col("stability_index").cast("decimal(9,6)")
    )
    return rounded.withColumn("drift", label_by_first_match(DRIFT_LEVELS, "STABLE"))
