"""Key business metrics. In this module, columns ending in ``_pct`` range from 0 to 100."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from ledgerloom.functions.numeric import sum_money, percent, safe_divide
from ledgerloom.operators.frames import alias_columns, merge_summaries
from ledgerloom.operators.reports import (
    PARETO_SHARE,
    rank_by_value,
    compute_segment_totals,
)
from ledgerloom.operators.segments import IS_DORMANT


def summarize_segments(segments: DataFrame) -> DataFrame:
    """Return each segment's share of customers and of monetary value, largest segment first."""
    return (
        compute_segment_totals(segments)
        .select(
            "segment_label",
            "customers",
            percent("customers", "sum(customers) OVER ()").alias("customer_pct"),
            "monetary",
            percent("monetary", "sum(monetary) OVER ()").alias("revenue_pct"),
        )
        .orderBy(desc("customers"), "segment_label")
    )


def summarize_risk_bands(segments: DataFrame) -> DataFrame:
    """Return each risk band's share of customers and mean fraud rate, largest band first."""
    bands = segments.groupBy("risk_band").agg(
        *alias_columns(customers="count(*)", avg_fraud_rate=_mean_rate("fraud_rate"))
    )
    customer_pct = percent("customers", "sum(customers) OVER ()").alias("customer_pct")
    return bands.select(
        "risk_band", "customers", customer_pct, "avg_fraud_rate"
    ).orderBy(desc("customers"), "risk_band")


def summarize_concentration(features: DataFrame) -> DataFrame:
    """Return the smallest share of customers that holds 80% of total value, and the value share of the top 20%."""
    pareto_filter = f"FILTER (WHERE value_so_far >= {PARETO_SHARE} * all_value)"
    top_quintile_filter = "FILTER (WHERE value_rank = greatest(1, all_customers div 5))"
    return rank_by_value(features.select("customer_id", "monetary")).agg(
        *alias_columns(
            pareto_customer_pct=percent(f"min(value_rank) {pareto_filter}", "count(*)"),
            pareto_value_pct=percent(
                f"min_by(value_so_far, value_rank) {pareto_filter}", "max(all_value)"
            ),
            top20_value_pct=percent(
                f"max(value_so_far) {top_quintile_filter}", "max(all_value)"
            ),
        )
    )


def risk_summary(segments: DataFrame) -> DataFrame:
    """Return the shares of HIGH and MEDIUM risk customers, and the mean fraud rate overall and for HIGH."""
    return segments.agg(
        *alias_columns(
            high_risk_pct=percent("count_if(risk_band = 'HIGH')", "count(*)"),
            medium_risk_pct=percent("count_if(risk_band = 'MEDIUM')", "count(*)"),
            avg_fraud_rate=_mean_rate("fraud_rate"),
            high_band_fraud_rate=_mean_rate("if(risk_band = 'HIGH', fraud_rate, NULL)"),
        )
    )


def summarize_dormancy(features: DataFrame) -> DataFrame:
    """Return the percentage of dormant customers and their total monetary value."""
    return features.agg(
        *alias_columns(
            dormant_pct=percent(f"count_if({IS_DORMANT})", "count(*)"),
            dormant_value=sum_money(f"if({IS_DORMANT}, monetary, NULL)"),
        )
    )


def summarize_payments(payments: DataFrame) -> DataFrame:
    """Return the count, total and mean amount, and fraud percentage of all payments."""
    return payments.agg(
        *alias_columns(
            txn_count="count(*)",
            total_value=sum_money("amount"),
            avg_txn_amount=safe_divide(
                "sum(amount)", "count(*)", precision=20, scale=4
            ),
            fraud_pct=percent("sum(isfraud)", "count(*)"),
        )
    )


def compute_business_metrics(payments: DataFrame, segments: DataFrame) -> DataFrame:
    """Combine the concentration, risk, dormancy and payment metrics into a single row."""
    return merge_summaries(
        summarize_concentration(segments),
        risk_summary(segments),
        summarize_dormancy(segments),
        summarize_payments(payments),
    )


def _mean_rate(rate_expr: str) -> Column:
    return safe_divide(f"sum({rate_expr})", f"count({rate_expr})", scale=4)
