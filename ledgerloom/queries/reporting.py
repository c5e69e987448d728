"""Business reports on the star schema tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import portfolio, reports, summary
from ledgerloom.operators.features import (
    build_activity_features,
    build_customer_features,
)
from ledgerloom.operators.segments import build_customer_segments, risk_band
from ledgerloom.plans import publishing
from ledgerloom.queries.common import (
    materialize_features,
    materialize_rfm,
    build_segments_from_inputs,
    create_temp_warehouse,
)
from ledgerloom.sources.inputs import InputTables


def pareto_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by value and flag those who make up the first 80% of cumulative value."""
    return reports.pareto_ranking(materialize_rfm(InputTables(spark, data_dir)).frame)


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report count, value, ticket size and fraud rate by month, with month-over-month growth."""
    return reports.monthly_trends(InputTables(spark, data_dir).payments)


def segment_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report and rank the value that each segment contributes."""
    return reports.segment_contribution(
        build_segments_from_inputs(InputTables(spark, data_dir))
    )


def risk_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List risky customers with their composite score and their rank among all customers."""
    mart = materialize_features(InputTables(spark, data_dir))
    return reports.risk_watchlist(build_customer_segments(mart.frame, rows=mart.rows))


def dormant_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, value and risk of dormant customers by dormancy bucket."""
    return reports.dormant_analysis(_assign_risk_bands(InputTables(spark, data_dir)))


def dormant_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every dormant customer, ranked by value within their dormancy bucket."""
    return reports.dormant_customers(
        materialize_rfm(InputTables(spark, data_dir), "txns_30d", "net_flow").frame
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each segment's share of customers and share of value."""
    return summary.summarize_segments(
        build_segments_from_inputs(InputTables(spark, data_dir))
    )


def risk_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of customers across risk bands, with each band's fraud rate."""
    return summary.summarize_risk_bands(
        _assign_risk_bands(InputTables(spark, data_dir))
    )


def pareto_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many top customers hold 80% of total value, and the share held by the top 20%."""
    return summary.summarize_concentration(
        materialize_rfm(InputTables(spark, data_dir)).frame
    )


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shares of the upper risk bands, and the mean fraud rate overall and in the highest band."""
    return summary.risk_summary(_assign_risk_bands(InputTables(spark, data_dir)))


def dormant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share and value of dormant customers."""
    inputs = InputTables(spark, data_dir)
    return summary.summarize_dormancy(
        build_activity_features(inputs.payments, inputs.accounts)
    )


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, total and mean amount, and fraud percentage of all payments."""
    return summary.summarize_payments(InputTables(spark, data_dir).payments)


def business_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the business summary as text and return its metrics as a single row."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    publishing.publish_business_summary(
        warehouse, inputs.payments, build_segments_from_inputs(inputs)
    )
    return warehouse.read(publishing.BUSINESS_METRICS)


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by every combination of month, type and sender risk band, with subtotals."""
    inputs = InputTables(spark, data_dir)
    return portfolio.dashboard_totals(
        inputs.payments, inputs.accounts, _assign_risk_bands(inputs)
    )


def segment_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payment flows between segments."""
    inputs = InputTables(spark, data_dir)
    return portfolio.compute_segment_flows(
        inputs.payments, inputs.accounts, build_segments_from_inputs(inputs)
    )


def merchant_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each merchant's revenue is among its largest payers."""
    inputs = InputTables(spark, data_dir)
    return portfolio.merchant_concentration(inputs.payments, inputs.accounts)


def _assign_risk_bands(inputs: InputTables) -> DataFrame:
    """Return customer features with ``risk_band``, skipping the RFM ranking because bands do not depend on it."""
    return build_customer_features(inputs.payments, inputs.accounts).withColumn(
        "risk_band", risk_band()
    )
