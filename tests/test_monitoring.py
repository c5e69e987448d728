"""Test mart reconciliation, feature drift detection and recurring payment detection."""

from datetime import date
from decimal import Decimal

from ledgerloom.operators import history, monitoring
from ledgerloom.operators.features import build_customer_features
from ledgerloom.schemas import ACCOUNT_SCHEMA
from tests.support import (
    LOADED_AT,
    make_fact,
    make_facts_df,
    collect_sorted_rows,
    table,
)


def test_duplicate_customer_fails_reconciliation():
    payments_df = make_facts_df([make_fact("a", "b"), make_fact("a", "unknown")])
    accounts_df = table(
        ACCOUNT_SCHEMA,
        [(name, name, name, "CUSTOMER", "ACTIVE", 1, LOADED_AT) for name in "ab"],
    )
    mart_df = build_customer_features(payments_df, accounts_df)
    report_df = monitoring.reconcile_mart(
        payments_df, accounts_df, mart_df.union(mart_df.filter("customer_id = 'b'"))
    )
    assert collect_sorted_rows(report_df) == [
        ("flows_cancel_out", 0, 10, False),
        ("repeated_customers", 0, 1, False),
        ("two_legs_per_payment", 2, 3, False),
        ("value_counted_on_both_sides", 20, 30, False),
        ("windows_out_of_order", 0, 0, True),
    ]


def test_drift_is_detected_only_for_shifted_feature(spark):
    baseline_df = spark.range(5_000).selectExpr(
        "id % 50 AS steady", "id % 50 AS shifted"
    )
    current_df = spark.range(20_000).selectExpr(
        "id % 50 AS steady", "id % 50 * 3 AS shifted"
    )
    drift_df = monitoring.compute_feature_drift(
        baseline_df, current_df, ["steady", "shifted"]
    )
    assert collect_sorted_rows(drift_df, "feature", "drift") == [
        ("shifted", "MAJOR"),
        ("steady", "STABLE"),
    ]


def test_recurring_payments_require_four_dates_at_regular_intervals():
    steps_by_payee = {
        "landlord": (0, 31, 60, 91, 91),
        "shop": (0, 10, 26, 36),
        "gym": (0, 30, 60),
    }
    payments_df = make_facts_df(
        make_fact("a", payee, step)
        for payee, steps in steps_by_payee.items()
        for step in steps
    )
    assert collect_sorted_rows(history.find_recurring_payments(payments_df)) == [
        (
            "a",
            "landlord",
            4,
            Decimal("30.33"),
            Decimal("12.50"),
            date(2020, 4, 1),
            date(2020, 5, 1),
        )
    ]
