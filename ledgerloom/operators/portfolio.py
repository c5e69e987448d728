"""Customer portfolio analysis: segment migration and flows, dashboard totals and merchant concentration."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ledgerloom.functions.dates import step_to_month
from ledgerloom.functions.numeric import MONEY_TOTAL_TYPE, sum_money, safe_divide
from ledgerloom.operators.activity import (
    PAYMENT_AGGREGATES,
    join_both_accounts,
    split_by_time,
)
from ledgerloom.operators.features import build_customer_features
from ledgerloom.operators.frames import alias_columns
from ledgerloom.operators.ordering import Ordering, RunningSum
from ledgerloom.operators.reports import PARETO_SHARE
from ledgerloom.operators.segments import (
    build_customer_segments,
    quantile_scores,
    segment_label,
    tile_scores,
)
from ledgerloom.operators.skew import SkewedKey, join_skewed
from ledgerloom.session import run_concurrently
from ledgerloom.sources.scratch import materialize

MIGRATION_DAYS = 90


def segments_from_payments(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Segment customers without a warehouse. Features are materialized, so the result is cheap to reuse."""
    features = materialize(build_customer_features(payments, accounts))
    return build_customer_segments(features.frame, rows=features.rows)


def compare_scorings(features: DataFrame, row_count: int | None = None) -> DataFrame:
    """Cross-tabulate customer segments under default scoring and quantile scoring."""
    with_default = tile_scores(features, row_count).withColumn(
        "default_segment", segment_label()
    )
    with_both = quantile_scores(with_default, row_count).withColumn(
        "quantile_segment", segment_label()
    )
    return _aggregate_customers_by(with_both, "default_segment", "quantile_segment")


def compute_segment_migration(
    payments: DataFrame, accounts: DataFrame, days: int = MIGRATION_DAYS
) -> DataFrame:
    """Cross-tabulate each customer's point-in-time segment from ``days`` ago against their current segment."""
    previous, current = run_concurrently(
        payments.sparkSession,
        partial(segments_from_payments, split_by_time(payments, days)[0], accounts),
        partial(segments_from_payments, payments, accounts),
    )
    transitions = (
        current.selectExpr("customer_id", "segment_label AS to_segment", "monetary")
        .join(
            previous.selectExpr("customer_id", "segment_label AS from_segment"),
            "customer_id",
            "left",
        )
        .fillna({"from_segment": "NEW"})
    )
    share = safe_divide("customers", "sum(customers) OVER (PARTITION BY from_segment)")
    return _aggregate_customers_by(
        transitions, "from_segment", "to_segment"
    ).withColumn("from_share", share)


def compute_segment_flows(
    payments: DataFrame, accounts: DataFrame, segments: DataFrame
) -> DataFrame:
    """Aggregate payments by sender and receiver segment, with each flow's share of the sender segment's outflow."""
    account_segments = materialize(
        _join_segments_to_accounts(accounts, segments, "segment_label")
    ).frame
    flows = join_both_accounts(payments, account_segments, "amount", "isfraud")
    group_keys = alias_columns(
        sender_segment="origin_segment_label",
        receiver_segment="destination_segment_label",
    )
    totals = flows.groupBy(*group_keys).agg(*alias_columns(**PAYMENT_AGGREGATES))
    return totals.withColumn(
        "sender_share",
        safe_divide("txn_value", "sum(txn_value) OVER (PARTITION BY sender_segment)"),
    )


def dashboard_totals(
    payments: DataFrame, accounts: DataFrame, segments: DataFrame
) -> DataFrame:
    """Build a payment cube over month, transaction type and sender risk band; ``ALL`` marks a subtotal.

    Distinct sender counts are exact without shuffling eight copies of the data. Per-sender subtotals are
    computed within each partition and then counted. Each sender has one band, so counts are additive across bands.
    """
    sums = alias_columns(
        txn_count="sum(txn_count)",
        txn_value=sum_money("txn_value"),
        fraud_sum="sum(fraud_sum)",
    )
    sender_month = alias_columns(
        account_id="origin_account_id", month_start=step_to_month()
    )
    per_sender = payments.groupBy(*sender_month, "transaction_type").agg(
        *alias_columns(
            txn_count="count(*)", txn_value="sum(amount)", fraud_sum="sum(isfraud)"
        )
    )
    with_band = per_sender.join(
        _join_segments_to_accounts(accounts, segments, "risk_band"),
        "account_id",
        "left",
    ).withColumn("sender_band", expr("coalesce(risk_band, 'UNKNOWN')"))
    dimensions = ("month_start", "transaction_type", "sender_band")
    band_totals = (
        _expand_grouping_sets(with_band, "month_start", "transaction_type")
        .groupBy("account_id", *dimensions)
        .agg(*sums)
        .groupBy(*dimensions)
        .agg(*sums, *alias_columns(senders="count(*)"))
    )
    cube = (
        _expand_grouping_sets(band_totals, "sender_band")
        .groupBy(*dimensions)
        .agg(*sums, *alias_columns(senders="sum(senders)"))
    )
    return cube.select(
        *alias_columns(
            **{name: f"coalesce(string({name}), 'ALL')" for name in dimensions}
        ),
        "txn_count",
        "txn_value",
        "senders",
        safe_divide("fraud_sum", "txn_count").alias("fraud_rate"),
    )


def merchant_concentration(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each merchant's top payer share and the minimum number of payers that make up 80% of its revenue.

    Payers can be heavily skewed toward one merchant, so the running sum is distributed across many tasks.
    """
    received = payments.filter("amount > 0").selectExpr(
        "destination_account_id AS account_id",
        "origin_account_id AS payer_id",
        "amount",
    )
    merchant_key = SkewedKey(received, ["account_id"])
    merchants = accounts.filter("account_type = 'MERCHANT'").select("account_id")
    sales = merchant_key.join(received, merchants, "left_semi")
    payer_totals = materialize(
        sales.groupBy("account_id", "payer_id").agg(F.sum("amount").alias("paid"))
    )
    ranked = Ordering(
        payer_totals.frame, ["account_id", "-paid", "payer_id"], payer_totals.rows
    ).running_sums(paid_so_far=RunningSum("paid", within=1))
    merchant_totals = payer_totals.frame.groupBy("account_id").agg(
        sum_money("paid").alias("received_value")
    )
    return (
        merchant_key.join(ranked, merchant_totals)
        .groupBy("account_id")
        .agg(
            *alias_columns(
                payers="count(*)",
                received_value="max(received_value)",
                top_payer_id="max(payer_id) FILTER (WHERE paid_so_far = paid)",
                top_payer_share=safe_divide("max(paid)", "sum(paid)"),
                payers_for_80=f"count_if(CAST(paid_so_far AS {MONEY_TOTAL_TYPE}) < {PARETO_SHARE} * received_value) + 1",
            )
        )
    )


def _aggregate_customers_by(customers: DataFrame, *group_keys: str) -> DataFrame:
    return customers.groupBy(*group_keys).agg(
        *alias_columns(customers="count(*)", monetary=sum_money("monetary"))
    )


def _join_segments_to_accounts(
    accounts: DataFrame, segments: DataFrame, column: str
) -> DataFrame:
    """Look up ``column`` for each account's holder. One customer may hold many accounts, which skews the join."""
    account_holders = accounts.select("account_id", "customer_id")
    joined = join_skewed(
        account_holders, segments.select("customer_id", column), ["customer_id"]
    )
    return joined.select("account_id", column)


def _expand_grouping_sets(df: DataFrame, *dimensions: str) -> DataFrame:
    """Replicate each row with every subset of the dimensions set to null. Unlike ``cube``, this preserves partitioning."""
    for name in dimensions:
        df = df.withColumn(name, expr(f"explode(array({name}, NULL))"))
    return df
