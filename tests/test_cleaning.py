"""Test each cleaning rule at its boundary, and the handling of dirty rows."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from ledgerloom.operators import cleaning
from ledgerloom.schemas import LINES_SCHEMA
from ledgerloom.session import settings_applied
from ledgerloom.sources.csv_files import parse_by_position
from ledgerloom.sources.scratch import materialize
from tests.support import make_payment, make_raw_payments_df, collect_sorted_rows, table

# Synthetic CSV lines, most deliberately invalid, with the expected strict and lenient reject reasons.
CASES = [
    ("1,PAYMENT,10,C1,100,90,M1,0,0,0,0", None, None),
    ("1,PAYMENT,10,C1,100,90,M1,0,0,0,0", None, None),
    ("1, payment ,10, C1 ,100,90,M1,0,0,0,", None, None),
    ("2,PAYMENT,,C1,100,90,M1,0,0,0,0", "MISSING_CRITICAL", "MISSING_CRITICAL"),
    ("3,PAYMENT,10, ,100,90,M1,0,0,0,0", "MISSING_CRITICAL", "MISSING_CRITICAL"),
    ("4,PAYMENT,abc,C1,100,90,M1,0,0,0,0", "MISSING_CRITICAL", "MISSING_CRITICAL"),
    ("5, ,10,C1,100,90,M1,0,0,0,0", "INVALID_TYPE", "INVALID_TYPE"),
    ("6,REFUND,0,C1,100,100,M1,0,0,0,0", "INVALID_TYPE", "NON_POSITIVE_AMOUNT"),
    ("7,DEBIT,0,C1,100,100,C2,0,0,0,0", "NON_POSITIVE_AMOUNT", "NON_POSITIVE_AMOUNT"),
    ("8,DEBIT,10,C1,100,90,C2,-1,9,0,0", "NEGATIVE_BALANCE", "NEGATIVE_BALANCE"),
    (
        "9,TRANSFER,10,C1,100,90, C1,0,10,0,0",
        "SAME_SENDER_RECEIVER",
        "SAME_SENDER_RECEIVER",
    ),
    ("10,CASH_OUT,10,C1,9.99,0,C2,0,10,0,0", "INSUFFICIENT_FUNDS", None),
    ("11,CASH_IN,10,C1,100,90,C2,0,10,0,0", "SENDER_BALANCE_MISMATCH", None),
    ("12,DEBIT,10,C1,100,90.00001,C2,0,10,0,0", "SENDER_BALANCE_MISMATCH", None),
    ("13,DEBIT,10,C1,100,90.0000001,C2,0,10,0,0", None, None),
    ("14,CASH_IN,10,C1,100,110,C2,50,40,0,0", "RECEIVER_BALANCE_MISMATCH", None),
    ("15,TRANSFER,100,C1,100,0,C2,0,100,1,0", None, None),
    ("16,PAYMENT,0.004,C1,1,0.996,M1,0,0,0,0", None, None),
    ("17,DEBIT\t,10,C1,100,90,c1,0,0,0,0", "INVALID_TYPE", None),
]


@pytest.fixture(scope="module")
def dirty():
    lines = [
        (1, line_no, line)
        for line_no, line in enumerate(["header", *(line for line, *_ in CASES)])
    ]
    return materialize(parse_by_position(table(LINES_SCHEMA, lines))).frame


def test_strict_validation_deduplicates_after_normalization(dirty):
    expected = {
        (int(line.split(",")[0]), strict_reason) for line, strict_reason, _ in CASES
    }
    assert collect_sorted_rows(
        cleaning.validate(dirty), "step", "reject_reason"
    ) == sorted(expected)


def test_lenient_validation_drops_only_exact_duplicates(dirty):
    expected = [
        (int(line.split(",")[0]), lenient_reason)
        for line, _, lenient_reason in CASES[1:]
    ]
    assert (
        collect_sorted_rows(cleaning.validate_leniently(dirty), "step", "reject_reason")
        == expected
    )


def test_amounts_round_half_up_from_shortest_decimal_representation():
    raw_df = make_raw_payments_df(
        *(make_payment(amount=amount) for amount in (0.004, 0.005, 1.005, 2.675))
    )
    amounts = collect_sorted_rows(
        cleaning.select_accepted(cleaning.validate(raw_df)), "amount"
    )
    assert amounts == [(Decimal(text),) for text in ("0.00", "0.01", "1.01", "2.68")]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("too_large", [{"isfraud": 128}, {"oldbalancedest": 1e16}])
def test_overflow_in_accepted_row_fails_job(spark, ansi, too_large):
    raw_df = make_raw_payments_df(make_payment(type="DEBIT", **too_large))
    with settings_applied(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(PySparkException, match="does not fit"):
            cleaning.select_accepted(cleaning.validate(raw_df)).collect()


def test_overflow_in_rejected_row_becomes_null():
    rejected_df = cleaning.select_rejected(
        cleaning.validate(
            make_raw_payments_df(make_payment(newbalanceorig=1e17, isfraud=500))
        )
    )
    assert collect_sorted_rows(
        rejected_df, "newbalanceorig", "isfraud", "reject_reason"
    ) == [(None, None, "SENDER_BALANCE_MISMATCH")]
