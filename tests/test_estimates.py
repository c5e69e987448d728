"""Test that each approximate query stays within its documented error bound."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate

import pytest

from ledgerloom.functions.dates import EPOCH_DATE
from ledgerloom.operators import estimates
from ledgerloom.queries import exploring
from ledgerloom.queries.definitions import render_sql_template
from tests.support import make_fact, make_facts_df, collect_sorted_rows, fetch_sql_rows


def assert_quantiles_within_tolerance(estimated, payments):
    amounts_by_type = defaultdict(list)
    for txn_type, amount in sorted(payments, key=lambda row: row[1]):
        amounts_by_type[txn_type].append(amount)
        amounts_by_type["ALL"].append(amount)
    assert len(estimated) == 5 * len(amounts_by_type)
    for txn_type, percentile, count, amount in estimated:
        min_rank = bisect_left(amounts_by_type[txn_type], amount) + 1
        max_rank = bisect_right(amounts_by_type[txn_type], amount)
        tolerance = 0.001 * count + 1
        assert count == len(amounts_by_type[txn_type]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_amount_quantiles(spark, large_data_dir):
    payments = fetch_sql_rows(
        large_data_dir, "SELECT transaction_type, amount FROM booked_payments"
    )
    assert_quantiles_within_tolerance(
        collect_sorted_rows(exploring.approx_amount_quantiles(spark, large_data_dir)),
        payments,
    )


def test_quantiles_return_input_amounts_beyond_double_precision():
    payments = [("DEBIT", Decimal("9999999999999990.01") + n) for n in range(9)] + [
        ("CASH_IN", Decimal("0.07"))
    ]
    quantiles_df = estimates.estimate_amount_quantiles(
        make_facts_df(
            make_fact("a", "b", type=txn_type, amount=amount)
            for txn_type, amount in payments
        )
    )
    assert_quantiles_within_tolerance(collect_sorted_rows(quantiles_df), payments)


def test_active_accounts(spark, large_data_dir):
    accounts_by_step = defaultdict(set)
    payments = fetch_sql_rows(
        large_data_dir,
        "SELECT step, origin_account_id, destination_account_id FROM booked_payments",
    )
    for step, *accounts in payments:
        accounts_by_step[step].update(accounts)
    daily_rows = collect_sorted_rows(
        exploring.approx_active_accounts(spark, large_data_dir)
    )
    estimated = {(day - EPOCH_DATE).days: counts for day, *counts in daily_rows}
    assert estimated.keys() == accounts_by_step.keys()
    for step, counts in estimated.items():
        exact_counts = [
            len(
                set().union(
                    *(
                        accounts_by_step.get(step - lag, ())
                        for lag in range(lookback_days + 1)
                    )
                )
            )
            for lookback_days in (0, 7, 30)
        ]
        assert counts == pytest.approx(exact_counts, rel=0.03, abs=2)


def test_top_receivers(spark, large_data_dir):
    receivers = fetch_sql_rows(
        large_data_dir, "SELECT destination_account_id FROM booked_payments"
    )
    exact_counts = Counter(account for (account,) in receivers)
    total = exact_counts.total()
    estimated = collect_sorted_rows(
        exploring.approx_top_receivers(spark, large_data_dir)
    )
    assert {
        account for account, count in exact_counts.items() if count >= 0.005 * total
    } <= {row[0] for row in estimated}
    for account, count, reported_total in estimated:
        assert (
            reported_total == total
            and exact_counts[account] >= 0.004 * total
            and abs(count - exact_counts[account]) <= 0.001 * total
        )


def test_top_receivers_when_sketch_exceeds_capacity(spark):
    receiver_expr = "CASE WHEN id % 200 = 0 THEN 'just in' WHEN id % 260 = 1 THEN 'just out' ELSE string(id) END"
    payments_df = spark.range(0, 400_000, 1, 12).selectExpr(
        f"{receiver_expr} AS destination_account_id"
    )
    assert collect_sorted_rows(estimates.estimate_top_receivers(payments_df)) == [
        ("just in", pytest.approx(2_000, abs=400), 400_000)
    ]


def test_rfm_scores_approximate_quintiles(spark, large_data_dir):
    scored_rows = exploring.approx_rfm_scores(spark, large_data_dir).collect()
    for measure, sign in (("recency_days", -1), ("frequency", 1), ("monetary", 1)):
        score_column = f"{measure[0]}_score"
        signed_values = sorted(sign * row[measure] for row in scored_rows)
        scores = sorted(
            {(sign * row[measure], row[score_column]) for row in scored_rows}
        )
        assert len(scores) == len(set(signed_values))
        assert [score for _, score in scores] == sorted(score for _, score in scores)
        for value, score in scores:
            assert (
                bisect_left(signed_values, value) / len(signed_values)
                <= score / 5 + 0.01
            )
            assert (
                bisect_right(signed_values, value) / len(signed_values)
                >= (score - 1) / 5 - 0.01
            )


def test_pareto_curve(spark, large_data_dir):
    values = fetch_sql_rows(
        large_data_dir,
        render_sql_template(
            "SELECT monetary FROM {{ customer_features }} ORDER BY monetary DESC"
        ),
    )
    running_totals = list(accumulate(float(value) for (value,) in values))
    top_counts = [
        max(1, len(running_totals) * percent // 100) for percent in range(1, 101)
    ]
    curve = collect_sorted_rows(exploring.approx_pareto_curve(spark, large_data_dir))
    assert [(percent, top_n) for percent, top_n, _ in curve] == list(
        enumerate(top_counts, start=1)
    )
    assert [share for *_, share in curve] == pytest.approx(
        [running_totals[top_n - 1] / running_totals[-1] for top_n in top_counts],
        abs=0.001,
    )
    assert curve[-1][2] == 1
