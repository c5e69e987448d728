"""Customer history: monthly snapshots, rolling velocity, cohort retention, reactivations and recurring payments.

Legs are pre-aggregated by day or month before any window function runs, so the number of periods bounds
the window partition size even for the most active customer.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Collection
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import month_end_step, step_to_date, step_to_month
from ledgerloom.functions.literals import array_literal
from ledgerloom.functions.numeric import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    divide_by_count,
    sum_money,
    safe_divide,
)
from ledgerloom.operators.activity import aggregate_daily_activity, explode_payment_legs
from ledgerloom.operators.features import (
    LEG_MEASURES,
    LONG_WINDOW_DAYS,
    SHORT_WINDOW_DAYS,
    Basis,
    derive_features,
    get_high_value_position,
    measured_legs,
    aggregate_legs,
)
from ledgerloom.operators.frames import alias_columns
from ledgerloom.operators.ordering import Ordering
from ledgerloom.operators.segments import DORMANCY_DAYS
from ledgerloom.session import get_shuffle_partitions, get_slice_rows

# Recurring payment criteria: minimum distinct payment days, and maximum ratio of longest to shortest gap.
MIN_RECURRING_DAYS = 4
MAX_RECURRING_GAP_SPREAD = "1.5"

# Snapshot rows per task, in multiples of the slice size. Reached only if every customer is in every snapshot.
_SNAPSHOT_SLICES_PER_TASK = 16


def compute_month_end_bases(payments: DataFrame) -> list[Basis]:
    """Return the point-in-time basis at the end of every month that has payments.

    All thresholds are computed in the same two passes. The first counts rows per month and amount range to
    locate the range containing each threshold, and the second searches only those ranges.
    """
    amounts = Ordering(
        payments.select("amount", month_end_step().alias("month_end")), ["amount"]
    )
    monthly_counts = defaultdict(Counter)
    for month_end, amount_range, row_count in (
        amounts.ranged.groupBy("month_end", "_range").count().collect()
    ):
        monthly_counts[month_end][amount_range] = row_count
    targets, cumulative_counts = [], Counter()
    for month_end in sorted(monthly_counts):
        cumulative_counts += monthly_counts[month_end]
        position = get_high_value_position(cumulative_counts.total())
        for amount_range, row_count in sorted(cumulative_counts.items()):
            if position <= row_count:
                targets.append(
                    {
                        "as_of_step": month_end,
                        "home": amount_range,
                        "position": position,
                    }
                )
                break
            position -= row_count
    thresholds = (
        dict(_get_amounts_at_positions(amounts, targets).collect()) if targets else {}
    )
    return [
        Basis(month_end, thresholds.get(month_end))
        for month_end in sorted(monthly_counts)
    ]


def _get_amounts_at_positions(amounts: Ordering, targets: list[dict]) -> DataFrame:
    """For each target, find the amount at ``position`` within range ``home``, among payments up to ``as_of_step``."""
    targets_literal = array_literal(
        targets, "struct<as_of_step: int, home: int, position: bigint>"
    )
    return (
        amounts.only_ranges(target["home"] for target in targets)
        .groupBy("_range", "amount", "month_end")
        .count()
        .selectExpr("*", f"inline({targets_literal})")
        .filter("_range = home AND month_end <= as_of_step")
        .selectExpr(
            "*", "sum(count) OVER (PARTITION BY as_of_step ORDER BY amount) AS reached"
        )
        .filter("reached >= position")
        .groupBy("as_of_step")
        .agg(F.min("amount"))
    )


def build_monthly_features(
    payments: DataFrame, accounts: DataFrame, as_of_steps: Collection[int] | None = None
) -> DataFrame:
    """Build point-in-time snapshots of the feature mart for every month end, or only those in ``as_of_steps``.

    Legs that contribute identically to every snapshot are pre-aggregated: same customer and month, dropping
    out of the trailing windows at the same month ends, and on the same side of every threshold. These aggregates
    are exploded per snapshot after the final shuffle, whose partition count is based on the estimated output rows.
    """
    bases = [
        basis
        for basis in compute_month_end_bases(payments)
        if as_of_steps is None or basis.as_of_step in as_of_steps
    ]
    thresholds = sorted({basis.high_value for basis in bases} - {None})
    threshold_flags = [f"int(amount >= {threshold:f}BD)" for threshold in thresholds]
    period_keys = alias_columns(
        month_end=month_end_step(),
        short_window_exit=month_end_step(f"step + {SHORT_WINDOW_DAYS + 1}"),
        long_window_exit=month_end_step(f"step + {LONG_WINDOW_DAYS + 1}"),
    )
    partial_aggregates = (
        measured_legs(payments, accounts)
        .selectExpr("*", f"{' + '.join(['0', *threshold_flags])} AS thresholds_reached")
        .groupBy("customer_id", "thresholds_reached", *period_keys)
        .agg(
            *alias_columns(
                step="max(step)",
                amount="max(amount)",
                **{name: f"sum({name})" for name in LEG_MEASURES},
            )
        )
    )
    bases_literal = array_literal(
        map(asdict, bases), f"struct<as_of_step: int, high_value: {MONEY_TYPE}>"
    )
    repartitioned_df = partial_aggregates.repartition(
        _estimate_snapshot_partitions(accounts, len(bases)), "customer_id"
    )
    exploded_df = repartitioned_df.selectExpr("*", f"inline({bases_literal})").filter(
        "step <= as_of_step"
    )
    return derive_features(aggregate_legs(exploded_df, "as_of_step"))


def _estimate_snapshot_partitions(accounts: DataFrame, num_snapshots: int) -> int:
    """Estimate the partition count for one row per customer and snapshot.

    Spark would otherwise size the partitions from the much smaller shuffle input.
    """
    spark = accounts.sparkSession
    max_rows = accounts.count() * num_snapshots
    return max(
        get_shuffle_partitions(spark),
        math.ceil(max_rows / (_SNAPSHOT_SLICES_PER_TASK * get_slice_rows(spark))),
    )


def rolling_velocity(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute rolling transaction counts, amount and velocity for each customer and active day."""

    def rolling_sum_sql(measure: str, days: int) -> str:
        return f"sum({measure}) OVER (PARTITION BY customer_id ORDER BY step RANGE {days} PRECEDING)"

    rolling_totals = aggregate_daily_activity(payments, accounts).select(
        "customer_id",
        *alias_columns(
            txn_date=step_to_date(),
            txns_day="txns",
            txns_7d=rolling_sum_sql("txns", SHORT_WINDOW_DAYS),
            txns_30d=rolling_sum_sql("txns", LONG_WINDOW_DAYS),
            amount_30d=f"CAST({rolling_sum_sql('amount', LONG_WINDOW_DAYS)} AS {MONEY_TOTAL_TYPE})",
        ),
    )
    return rolling_totals.withColumn(
        "velocity_7d_30d_ratio", divide_by_count("txns_7d", "txns_30d")
    )


def compute_cohort_retention(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute monthly active customers, value and retention per cohort, defined by first active month."""
    active_months = (
        explode_payment_legs(payments, accounts, "step", "amount")
        .groupBy("customer_id", step_to_month().alias("month"))
        .agg(F.sum("amount").alias("amount"))
        .selectExpr(
            "month", "amount", "min(month) OVER (PARTITION BY customer_id) AS cohort"
        )
    )
    cohort_activity = active_months.groupBy("cohort", "month").agg(
        *alias_columns(active_customers="count(*)", monetary=sum_money("amount"))
    )
    return cohort_activity.selectExpr(
        "string(cohort) AS cohort_month",
        "12 * (year(month) - year(cohort)) + month(month) - month(cohort) AS months_since",
        "first(active_customers) OVER (PARTITION BY cohort ORDER BY month) AS cohort_size",
        "active_customers",
        "monetary",
    ).withColumn("retention", safe_divide("active_customers", "cohort_size"))


def find_reactivations(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find each reactivation of a dormant customer, with total activity over that day and the following 30 days."""
    customer_window = "PARTITION BY customer_id ORDER BY step"
    forward_window = (
        f"{customer_window} RANGE BETWEEN CURRENT ROW AND {LONG_WINDOW_DAYS} FOLLOWING"
    )
    previous_step = f"lag(step) OVER ({customer_window})"
    daily_activity = aggregate_daily_activity(payments, accounts).select(
        "customer_id",
        *alias_columns(
            return_date=step_to_date(),
            last_active_date=step_to_date(previous_step),
            idle_days=f"step - {previous_step}",
            txns_after=f"sum(txns) OVER ({forward_window})",
            amount_after=f"CAST(sum(amount) OVER ({forward_window}) AS {MONEY_TOTAL_TYPE})",
        ),
    )
    return daily_activity.filter(f"idle_days > {DORMANCY_DAYS}")


def find_recurring_payments(payments: DataFrame) -> DataFrame:
    """Find account pairs with payments at near-regular intervals, such as rent or wages, and the next due date."""
    pair_keys = ("origin_account_id", "destination_account_id")
    daily_totals = payments.groupBy(*pair_keys, "step").agg(
        F.sum("amount").alias("amount")
    )
    return (
        daily_totals.selectExpr(
            "*",
            f"step - lag(step) OVER (PARTITION BY {', '.join(pair_keys)} ORDER BY step) AS gap",
        )
        .groupBy(*pair_keys)
        .agg(
            *alias_columns(
                is_even=f"max(gap) <= {MAX_RECURRING_GAP_SPREAD} * min(gap)",
                payment_days="count(*)",
                avg_gap_days=safe_divide(
                    "sum(gap)", "count(gap)", precision=12, scale=2
                ),
                avg_amount=safe_divide(
                    "sum(amount)", "count(*)", precision=28, scale=2
                ),
                last_date=step_to_date("max(step)"),
            )
        )
        .filter(f"is_even AND payment_days >= {MIN_RECURRING_DAYS}")
        .selectExpr(
            "* EXCEPT (is_even)",
            "date_add(last_date, int(round(avg_gap_days))) AS next_due_date",
        )
    )
