"""Check a synthetic ledger, built from the sample orders with injected defects, against independently computed totals."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ledgerloom.operators import cleaning, modeling, reports
from ledgerloom.operators.features import high_value_thresholds
from ledgerloom.operators.portfolio import segments_from_payments
from ledgerloom.schemas import MONEY_COLUMNS, PAYMENT_COLUMNS
from ledgerloom.sources.scratch import materialize

# Valid payments, with monetary values in cents. Each defect is assigned to one in 101 orders.
VALID_PAYMENTS_SQL = """
    SELECT o_orderkey AS k, o_custkey AS c, k % 101 AS defect,
        int(datediff(o_orderdate, DATE '1995-01-01') div 3 + 1) AS step,
        bigint(round(o_totalprice * 100)) * if(defect = 14, 50, 1) AS amount,
        CASE WHEN defect = 9 THEN 'TRANSFER' WHEN defect = 7 OR c % 20 = 0 OR k % 10 <= 3 THEN 'PAYMENT'
             WHEN k % 10 <= 5 THEN 'CASH_OUT' WHEN k % 10 = 6 THEN 'TRANSFER' WHEN k % 10 = 7 THEN 'DEBIT'
             ELSE 'CASH_IN' END AS type,
        concat('C', c) AS nameorig,
        amount + k % 1000 * 10000 AS oldbalanceorg,
        oldbalanceorg + if(type = 'CASH_IN', amount, -amount) AS newbalanceorig,
        CASE WHEN k % 211 = 0 THEN concat('X', k) WHEN type = 'PAYMENT' THEN concat('M', k % 97)
             ELSE concat('C', c + 1 + k % 7) END AS namedest,
        if(type = 'PAYMENT', 0, k % 2000 * 1000000) AS oldbalancedest,
        if(type = 'PAYMENT', 0, oldbalancedest + amount) AS newbalancedest,
        bigint(c % 50 = 7 AND k % 3 = 0 OR k % 199 = 0) AS isfraud,
        bigint(isfraud = 1 AND amount > 20000000) AS isflaggedfraud
    FROM {orders}
"""
DEFECT_EXPRESSIONS = {
    "amount": "CASE WHEN defect = 1 THEN NULL WHEN defect IN (4, 15) THEN 0 ELSE amount END",
    "nameorig": "if(defect = 2, '  ', nameorig)",
    "type": """CASE WHEN defect IN (3, 15) THEN 'REFUND'
                    WHEN defect = 10 OR defect = 13 AND copy = 2 THEN concat(' ', lower(type), ' ') ELSE type END""",
    "oldbalancedest": "if(defect = 5, -100, oldbalancedest)",
    "namedest": "if(defect = 6, nameorig, namedest)",
    "oldbalanceorg": "if(defect = 7, amount - 1, oldbalanceorg)",
    "newbalanceorig": "newbalanceorig + if(defect = 8, 100, 0)",
    "newbalancedest": "newbalancedest + if(defect = 9, 100, 0)",
    "isflaggedfraud": "if(defect = 11, NULL, isflaggedfraud)",
}


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    valid_df = spark.sql(
        VALID_PAYMENTS_SQL, orders=spark.read.parquet(f"{data_dir}/orders.parquet")
    )
    with_duplicates_df = valid_df.selectExpr(
        "*", "explode(sequence(1, if(defect IN (12, 13), 2, 1))) AS copy"
    )
    dirty_df = with_duplicates_df.withColumns(
        {name: expr(expression) for name, expression in DEFECT_EXPRESSIONS.items()}
    )
    major_units_df = dirty_df.withColumns(
        {name: col(name) / 100 for name in MONEY_COLUMNS}
    )
    return materialize(major_units_df.select(*PAYMENT_COLUMNS)).frame


@pytest.fixture(scope="module")
def staged(raw):
    return materialize(cleaning.select_accepted(cleaning.validate(raw))).frame


def count_by(df, column):
    return dict(df.groupBy(column).count().collect())


def test_total_amount_and_high_value_threshold(staged):
    assert staged.agg(F.sum("amount")).first()[0] == Decimal("5263861856.98")
    thresholds = high_value_thresholds(staged).first()
    assert (thresholds.tile_threshold, thresholds.as_of_date) == (
        Decimal("474028.21"),
        date(2022, 3, 13),
    )


def test_segment_risk_band_and_dormancy_counts(staged):
    accounts_df = modeling.build_account_dimension(modeling.extract_parties(staged))
    segments_df = segments_from_payments(
        modeling.build_payment_facts(staged), accounts_df
    )
    assert count_by(accounts_df, "account_type") == {
        "CUSTOMER": 1_506,
        "MERCHANT": 97,
        "UNKNOWN": 64,
    }
    assert count_by(segments_df, "segment_label") == {
        "HIGH_RISK": 15,
        "DORMANT": 371,
        "PREMIER": 129,
        "MERCHANT_HEAVY": 16,
        "SURGING_HIGH_VALUE": 1,
        "LOYAL_ACTIVE": 132,
        "GROWTH_POTENTIAL": 440,
        "MASS_MARKET": 491,
        "LOW_ENGAGEMENT": 72,
    }
    assert count_by(segments_df, "risk_band") == {
        "HIGH": 21,
        "MEDIUM": 193,
        "LOW": 1_453,
    }
    assert [
        row.dormant_customers for row in reports.dormant_analysis(segments_df).collect()
    ] == [263, 69, 44]
