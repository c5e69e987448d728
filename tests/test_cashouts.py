"""Test cash-out matching against brute force, and on a hot account where comparing every pair is infeasible."""

import random
from decimal import Decimal

import pytest

from ledgerloom.operators.cashouts import match_cashouts, find_transfer_cashout_pairs
from tests.support import make_fact, make_facts_df, add_fact_keys, collect_sorted_rows


@pytest.mark.usefixtures("as_if_large")
def test_pairs_match_brute_force_at_boundaries():
    rng = random.Random(5)
    amounts_in_cents = [
        0,
        1,
        9,
        10,
        11,
        *range(890, 1140),
        9 * 10**16,
        9 * 10**16 - 1,
        10**17,
        10**18 - 1,
        -10,
    ]
    txn_types = ("TRANSFER", "CASH_OUT")
    rows = [
        make_fact("a", "a", rng.randrange(-6, 12), Decimal(cents) / 100, txn_type)
        for cents in amounts_in_cents
        for txn_type in txn_types
    ]
    expected = sorted(
        (transfer["transaction_sk"], cashout["transaction_sk"])
        for transfer in add_fact_keys(rows)[::2]
        for cashout in add_fact_keys(rows)[1::2]
        if 0 <= cashout["step"] - transfer["step"] <= 7
        and Decimal("0.9") * transfer["amount"]
        <= cashout["amount"]
        <= transfer["amount"]
    )
    assert (
        collect_sorted_rows(
            find_transfer_cashout_pairs(make_facts_df(rows)),
            "transfer_sk",
            "cashout_sk",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("transfer", "cashout"),
    [
        ("1000000", "1000000.01"),
        (
            "1000000 + id % 1000 * 0.01",
            "if(id % 4 = 1, 899999.99 - id * 0.01, 1000010 + id * 0.01)",
        ),
    ],
)
def test_hot_account_with_amounts_just_out_of_range_has_no_matches(
    spark, transfer, cashout
):
    payments_df = spark.range(400_000).selectExpr(
        "id",
        "1 AS step",
        "if(id % 2 = 0, 'TRANSFER', 'CASH_OUT') AS type",
        f"CAST(if(id % 2 = 0, {transfer}, {cashout}) AS decimal(18,2)) AS amount",
        "'mule' AS sender",
        "'mule' AS receiver",
    )
    assert match_cashouts(payments_df, payments_df).count() == 0
