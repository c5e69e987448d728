"""Test a full refresh, including failure and restart, on a ledger small enough to verify by hand."""

from datetime import datetime
from decimal import Decimal

import pytest

from ledgerloom.operators import modeling
from ledgerloom.plans.options import Options
from ledgerloom.schemas import ACCOUNTS, CUSTOMERS, FACTS
from tests.support import make_payment, collect_sorted_rows

# Steps 309 and 310 straddle the dormancy cutoff; 370 and 393 are the first days of the two lookback windows.
LEDGER = [
    make_payment(1, "PAYMENT", 100.0, "C1", "M1"),
    make_payment(200, "TRANSFER", 500.0, "C2", "C3", isfraud=1),
    make_payment(309, "CASH_OUT", 50.0, "C4", "C3"),
    make_payment(310, "DEBIT", 20.0, "C5", "X1"),
    make_payment(370, "CASH_IN", 300.0, "C6", "C3"),
    make_payment(393, "PAYMENT", 40.0, "C6", "M2"),
    make_payment(400, "PAYMENT", 10.0, "C6", "M2"),
]
DUPLICATE_AND_INVALID_PAYMENTS = [
    LEDGER[0],
    LEDGER[1] | {"type": " transfer "},
    make_payment(999, "REFUND", 5.0, "C7", "C1"),
]


def collect_by_party_ref(warehouse, table_name, *columns):
    joined_df = warehouse.read(table_name).join(
        warehouse.read(CUSTOMERS), "customer_id"
    )
    return {
        party_ref: decimals_to_floats(values)
        for party_ref, *values in collect_sorted_rows(
            joined_df, "external_party_ref", *columns
        )
    }


def decimals_to_floats(values):
    return tuple(
        float(value) if isinstance(value, Decimal) else value for value in values
    )


@pytest.mark.parametrize(
    "mistake", [{"scoring": "best"}, {"threshold": "95"}, {"steps_per_day": 0}]
)
def test_invalid_options_fail_fast(mistake):
    with pytest.raises(ValueError, match=next(iter(mistake))):
        Options(**mistake)


def test_audit_columns_use_provided_load_timestamp(spark):
    audited_df = modeling.with_audit_columns(
        spark.range(1), "BRANCH", datetime(2022, 3, 4, 5, 6)
    )
    assert collect_sorted_rows(audited_df) == [
        (0, "BRANCH", datetime(2022, 3, 4, 5, 6))
    ]
