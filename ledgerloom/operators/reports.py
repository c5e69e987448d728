"""Standard reports on the fact table and the marts.

Unpartitioned windows are used only over monthly or segment aggregates. Customer rankings use
``Ordering``, which reads its input more than once, so pass materialized marts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from ledgerloom.functions.dates import step_to_month
from ledgerloom.functions.numeric import (
    MONEY_TOTAL_TYPE,
    divide_by_count,
    sum_money,
    safe_divide,
)
from ledgerloom.functions.rules import label_by_first_match
from ledgerloom.operators.frames import alias_columns
from ledgerloom.operators.ordering import Ordering, RunningSum, row_number
from ledgerloom.operators.segments import (
    IS_DORMANT,
    RISK_WEIGHTS,
    SEGMENT_RULES,
    composite_risk_score,
    dormancy_bucket,
    risk_band,
)
from ledgerloom.sources.scratch import materialize

# Cumulative share of total value used as the Pareto cutoff.
PARETO_SHARE = "0.8"

# Risk watchlist predicate. HIGH_RISK is the first segment rule, so it can be evaluated without RFM scores.
IS_WATCHLISTED = (
    f"risk_band IN ('HIGH', 'MEDIUM') OR {dict(SEGMENT_RULES)['HIGH_RISK']}"
)


def rank_by_value(customers: DataFrame) -> DataFrame:
    """Add ``value_rank`` and cumulative ``value_so_far`` by descending value, plus total customer count and value."""
    row_count, total_value = customers.selectExpr("count(*)", "sum(monetary)").first()
    ordering = Ordering(customers, ["-monetary", "customer_id"], row_count)
    return ordering.running_sums(
        value_rank=row_number(), value_so_far=RunningSum("monetary")
    ).withColumns(
        {
            "value_so_far": col("value_so_far").cast(MONEY_TOTAL_TYPE),
            "all_customers": lit(row_count).cast("bigint"),
            "all_value": lit(total_value).cast(MONEY_TOTAL_TYPE),
        }
    )


def pareto_ranking(features: DataFrame) -> DataFrame:
    """Rank customers by value and label the top 80% of cumulative value. The customer crossing 80% is in the long tail."""
    within_share = f"all_value <> 0 AND sign(all_value) * sign(value_so_far - {PARETO_SHARE} * all_value) <= 0"
    ranked = rank_by_value(
        features.select("customer_id", "monetary")
    ).sortWithinPartitions("value_rank")
    return ranked.select(
        "customer_id",
        *alias_columns(
            customer_value="monetary",
            value_rank="value_rank",
            value_share_pct=safe_divide("monetary", "all_value"),
            cumulative_value_pct=safe_divide("value_so_far", "all_value"),
            cumulative_customer_pct=divide_by_count("value_rank", "all_customers"),
            pareto_band=f"if({within_share}, 'TOP_80_VALUE_CLUSTER', 'LONG_TAIL')",
        ),
    )


def compute_monthly_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payment count, value and fraud count by calendar month. Totals are additive across disjoint batches."""
    monthly_totals = payments.groupBy(step_to_month().alias("month_start")).agg(
        *alias_columns(
            txn_count="count(*)", txn_value="sum(amount)", fraud_sum="sum(isfraud)"
        )
    )
    return monthly_totals.withColumn("month_start", col("month_start").cast("string"))


def monthly_trends(payments: DataFrame) -> DataFrame:
    """Report monthly metrics with growth relative to the most recent prior month that has payments."""

    def growth_rate(measure: str):
        previous = f"lag({measure}) OVER (ORDER BY month_start)"
        return safe_divide(f"{measure} - {previous}", previous, precision=28)

    return (
        compute_monthly_totals(payments)
        .select(
            "month_start",
            "txn_count",
            "txn_value",
            *alias_columns(
                avg_ticket_size=safe_divide(
                    "txn_value", "txn_count", precision=18, scale=2
                ),
                fraud_rate=safe_divide("fraud_sum", "txn_count"),
                mom_txn_count_growth=growth_rate("txn_count"),
                mom_txn_value_growth=growth_rate("txn_value"),
            ),
        )
        .orderBy("month_start")
    )


def compute_segment_totals(segments: DataFrame) -> DataFrame:
    """Aggregate customer count and total monetary value by segment."""
    return segments.groupBy("segment_label").agg(
        *alias_columns(customers="count(*)", monetary=sum_money("monetary"))
    )


def segment_contribution(segments: DataFrame) -> DataFrame:
    """Report each segment's value, share of total value and dense rank."""
    return (
        compute_segment_totals(segments)
        .select(
            "segment_label",
            "customers",
            *alias_columns(
                segment_value="monetary",
                avg_value_per_customer=safe_divide(
                    "monetary", "customers", precision=28, scale=2
                ),
                value_contribution_pct=safe_divide("monetary", "sum(monetary) OVER ()"),
                value_rank="dense_rank() OVER (ORDER BY monetary DESC)",
            ),
        )
        .orderBy("value_rank")
    )


def get_watchlist_customers(features: DataFrame) -> DataFrame:
    """Return watchlisted customers with their risk band and score, for jobs that don't need percentile ranks."""
    score = composite_risk_score().cast("decimal(9,6)").alias("composite_risk_score")
    return (
        features.withColumn("risk_band", risk_band())
        .filter(IS_WATCHLISTED)
        .select("customer_id", "risk_band", score)
    )


def risk_watchlist(segments: DataFrame) -> DataFrame:
    """Return watchlisted customers by descending risk, with the fraction of all other customers who score higher.

    Only watchlisted customers are sorted individually. The rest are pre-aggregated to one count per score.
    """
    report_columns = ("segment_label", "risk_band", *RISK_WEIGHTS, "monetary")
    scored = segments.select(
        "customer_id",
        *report_columns,
        *alias_columns(score=composite_risk_score(), customers="1L"),
    )
    unlisted_by_score = scored.filter(f"({IS_WATCHLISTED}) IS NOT TRUE").groupBy(
        "score"
    )
    counts = unlisted_by_score.agg(
        *alias_columns(customers="count(*)", customer_id="''")
    )
    combined = materialize(
        scored.filter(IS_WATCHLISTED).unionByName(counts, allowMissingColumns=True),
        everyone="coalesce(sum(customers), 0)",
    )
    ranked = Ordering(
        combined.frame, ["-score", "customer_id"], combined.rows
    ).running_sums(
        place=RunningSum("customers"), place_in_tie=RunningSum("customers", within=1)
    )
    return (
        ranked.filter(IS_WATCHLISTED)
        .sortWithinPartitions("place")
        .select(
            "customer_id",
            "segment_label",
            "risk_band",
            "fraud_rate",
            "high_value_ratio",
            "merchant_exposure_ratio",
            *alias_columns(
                velocity_7d_30d_ratio="coalesce(velocity_7d_30d_ratio, 0.0)",
                monetary="monetary",
                composite_risk_score="CAST(score AS decimal(9,6))",
                risk_percentile=divide_by_count(
                    "place - place_in_tie",
                    f"{max(1, combined.totals['everyone'] - 1)}L",
                ),
            ),
        )
    )


def compare_customer_status(
    previous_segments: DataFrame,
    segments: DataFrame,
    ranking: DataFrame,
    watchlist: DataFrame,
) -> DataFrame:
    """Compare each customer's previous and current segment and risk band, and flag watchlist additions and removals."""
    previous_status = previous_segments.select(
        "customer_id",
        *alias_columns(
            previous_segment="segment_label",
            previous_band="risk_band",
            was_listed=IS_WATCHLISTED,
        ),
    )
    is_listed = "risk_percentile IS NOT NULL"
    change_rules = (
        ("KEPT", f"was_listed AND {is_listed}"),
        ("ADDED", is_listed),
        ("REMOVED", "was_listed"),
    )
    return (
        segments.select(
            "customer_id",
            "monetary",
            "rfm_score_total",
            "segment_label",
            "risk_band",
            "as_of_date",
        )
        .join(previous_status, "customer_id", "left")
        .join(ranking.select("customer_id", "value_rank"), "customer_id")
        .join(watchlist.select("customer_id", "risk_percentile"), "customer_id", "left")
        .withColumn("watchlist_change", label_by_first_match(change_rules, "NONE"))
        .drop("was_listed")
    )


def dormant_analysis(segments: DataFrame) -> DataFrame:
    """Summarize dormant customers by dormancy bucket, including those in the HIGH_RISK segment."""
    return (
        segments.filter(IS_DORMANT)
        .groupBy(dormancy_bucket().alias("dormant_bucket"))
        .agg(
            *alias_columns(
                dormant_customers="count(*)",
                dormant_value=sum_money("monetary"),
                avg_dormant_value=safe_divide(
                    "sum(monetary)", "count(*)", precision=28, scale=2
                ),
                high_risk_ratio=safe_divide("count_if(risk_band = 'HIGH')", "count(*)"),
            )
        )
        .orderBy(desc("dormant_customers"), "dormant_bucket")
    )


def dormant_customers(features: DataFrame) -> DataFrame:
    """Return all dormant customers, ranked by value within each dormancy bucket, for reactivation."""
    dormant = features.filter(IS_DORMANT).select(
        "customer_id",
        "recency_days",
        "monetary",
        "net_flow",
        dormancy_bucket().alias("dormant_bucket"),
    )
    ordering = Ordering(dormant, ["dormant_bucket", "-monetary", "customer_id"])
    return ordering.running_sums(bucket_rank=row_number(within=1))
