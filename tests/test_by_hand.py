"""Test queries against hand-computed results for six synthetic payments among four accounts.

    key  step  date        from  to  type      amount
    1    0     2020-01-01  a     m   PAYMENT   60
    2    5     2020-01-06  a     b   TRANSFER  100     fraud, flagged, empties a
    3    7     2020-01-08  b     c   TRANSFER  90      fraud
    4    40    2020-02-10  b     m   PAYMENT   30      flagged
    5    100   2020-04-10  a     m   PAYMENT   10
    6    120   2020-04-30  a     m   PAYMENT   20

Fraudulent legs are 1 of 4 for a, 2 of 3 for b and 1 of 1 for c, so all three are HIGH_RISK. Merchant m has none.
"""

from datetime import date
from decimal import Decimal

import pytest

from ledgerloom.operators import versions
from ledgerloom.plans import upkeep
from ledgerloom.queries.catalog import get_all_queries
from tests.support import (
    LOADED_AT,
    add_delivery_metadata,
    make_fact,
    add_fact_keys,
    make_payment,
    collect_sorted_rows,
    table,
    write_inputs,
)


def make_balances(*values):
    return dict(
        zip(
            ("oldbalanceorg", "newbalanceorig", "oldbalancedest", "newbalancedest"),
            map(Decimal, values),
        )
    )


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    payments = [
        make_fact("a", "m", 0, "60", "PAYMENT", **make_balances(160, 100)),
        make_fact(
            "a",
            "b",
            5,
            "100",
            isfraud=1,
            isflaggedfraud=1,
            **make_balances(100, 0, 0, 100),
        ),
        make_fact("b", "c", 7, "90", isfraud=1, **make_balances(100, 10, 0, 90)),
        make_fact(
            "b", "m", 40, "30", "PAYMENT", isflaggedfraud=1, **make_balances(35, 5)
        ),
        make_fact("a", "m", 100, "10", "PAYMENT", **make_balances(50, 40)),
        make_fact("a", "m", 120, "20", "PAYMENT", **make_balances(40, 20)),
    ]
    payment_to_c = make_payment(121, sender="Mm", receiver="Cc")
    data_dir = write_inputs(
        tmp_path_factory.mktemp("by_hand"),
        booked_payments=add_fact_keys(payments),
        booked_accounts=[
            (
                name,
                f"{account_type[0]}{name}",
                name,
                account_type,
                "ACTIVE",
                0,
                LOADED_AT,
            )
            for name, account_type in zip("abcm", ["CUSTOMER"] * 3 + ["MERCHANT"])
        ],
        payment_feed=add_delivery_metadata(
            [
                payment_to_c,
                make_payment(amount=0.0),
                payment_to_c | {"type": " transfer"},
            ]
        ),
        payment_lines=[
            (1, n, line)
            for n, line in enumerate(["id,price,note,gap", "1,2,x,", "-7,1e3,4"])
        ],
    )
    return lambda name: get_all_queries()[name](spark, data_dir)


def test_rolling_velocity(run):
    assert collect_sorted_rows(
        run("rolling_velocity").filter("customer_id = 'a'").drop("customer_id")
    ) == [
        (date(2020, 1, 1), 1, 1, 1, 60, 1),
        (date(2020, 1, 6), 1, 2, 2, 160, 1),
        (date(2020, 4, 10), 1, 1, 1, 10, 1),
        (date(2020, 4, 30), 1, 1, 2, 30, 0.5),
    ]


def test_dashboard_totals(run):
    assert collect_sorted_rows(
        run("dashboard_totals").filter(
            "sender_band = 'HIGH' AND transaction_type = 'ALL'"
        )
    ) == [
        ("2020-01-01", "ALL", "HIGH", 3, 250, 2, Decimal("0.666667")),
        ("2020-02-01", "ALL", "HIGH", 1, 30, 1, 0),
        ("2020-04-01", "ALL", "HIGH", 2, 30, 1, 0),
        ("ALL", "ALL", "HIGH", 6, 310, 2, Decimal("0.333333")),
    ]


def test_account_statements(run):
    # The balance of b is 100 for 2 days of January and 10 for 24; then 10 for 9 days of February and 5 for 20.
    assert collect_sorted_rows(
        run("account_statements").filter("account_id = 'b'").drop("account_id")
    ) == [
        ("2020-01-01", 2, 0, 100, 90, 10, 0, Decimal("14.19")),
        ("2020-02-01", 1, 10, 0, 30, 5, 25, Decimal("6.55")),
        ("2020-04-01", 0, 5, 0, 0, 5, 0, 5),
    ]


def test_reconcile_feed(run):
    outcomes = collect_sorted_rows(
        run("reconcile_feed"), "delivery_id", "first_delivery_id", "outcome"
    )
    assert outcomes == [(0, 0, "NEW"), (1, 1, "REJECTED"), (2, 0, "REPEAT")]


def test_incremental_scd2_history_is_idempotent_and_matches_full_build(warehouse):
    months = [date(2020, month, 28) for month in (1, 2, 4, 5)]
    rows = [
        ("x", month, "DORMANT", band)
        for month, band in zip(months, ("LOW", "LOW", "HIGH", "LOW"))
    ]
    schema = (
        "customer_id string, as_of_date date, segment_label string, risk_band string"
    )
    batches = (rows[:1], rows[1:3], rows, rows)
    rows_written = [
        upkeep.update_segment_history(warehouse, table(schema, batch)).rows
        for batch in batches
    ]
    assert rows_written == [1, 2, 2, 0]
    assert (
        collect_sorted_rows(warehouse.read(upkeep.SEGMENT_HISTORY))
        == collect_sorted_rows(versions.build_scd2_versions(table(schema, rows)))
        == [
            ("x", 1, "DORMANT", "LOW", months[0], months[2], False),
            ("x", 2, "DORMANT", "HIGH", months[2], months[3], False),
            ("x", 3, "DORMANT", "LOW", months[3], None, True),
        ]
    )
