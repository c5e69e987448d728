"""Exact and approximate distributions of payments and customers."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import estimates, exploration
from ledgerloom.operators.features import build_activity_features
from ledgerloom.operators.frames import union_by_name
from ledgerloom.operators.segments import build_customer_segments
from ledgerloom.plans import exporting
from ledgerloom.queries.common import materialize_features, materialize_rfm
from ledgerloom.sources.inputs import InputTables
from ledgerloom.sources.scratch import new_scratch_path


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by type."""
    return exploration.type_counts(InputTables(spark, data_dir).payments)


def fraud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by fraud label."""
    return exploration.count_by_fraud_label(InputTables(spark, data_dir).payments)


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 60-bin histogram of payment amounts, capped at the 99th percentile."""
    return exploration.histogram(InputTables(spark, data_dir).payments, "amount")


def customer_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 60-bin histograms of customer frequency, monetary value and recency."""
    return exploration.compute_customer_histograms(
        materialize_rfm(InputTables(spark, data_dir)).frame
    )


def rfm_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of customer recency, frequency and monetary value."""
    inputs = InputTables(spark, data_dir)
    return exploration.compute_correlation_matrix(
        build_activity_features(inputs.payments, inputs.accounts)
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of 200,000 customers for plotting frequency against monetary value."""
    mart = materialize_rfm(InputTables(spark, data_dir))
    return exploration.sample_customers(mart.frame, rows=mart.rows)


def export_chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each chart's data as CSV, then read back and return the rows of the nine bar charts."""
    inputs = InputTables(spark, data_dir)
    mart = materialize_features(inputs)
    segments = build_customer_segments(mart.frame, rows=mart.rows)
    exports = exporting.export_charts(
        inputs.payments, mart.frame, segments, new_scratch_path(spark, "charts")
    )
    bar_charts = {
        name: export
        for name, export in exports.items()
        if "bar_no" in export.schema.names
    }
    return union_by_name(
        export.read().selectExpr(f"'{name}' AS chart", "*")
        for name, export in bar_charts.items()
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles overall and by payment type."""
    return estimates.estimate_amount_quantiles(InputTables(spark, data_dir).payments)


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active accounts for every day."""
    return estimates.estimate_active_accounts(InputTables(spark, data_dir).payments)


def approx_top_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that receive at least 0.5% of all payments."""
    return estimates.estimate_top_receivers(InputTables(spark, data_dir).payments)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quintiles. Ties get the same score, and the best score is always 5."""
    return estimates.score_by_approx_quintiles(
        materialize_rfm(InputTables(spark, data_dir)).frame
    )


def approx_pareto_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cumulative share of value held by the top customers, in 1% increments."""
    inputs = InputTables(spark, data_dir)
    return estimates.estimate_pareto_curve(
        build_activity_features(inputs.payments, inputs.accounts)
    )
