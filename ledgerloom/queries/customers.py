"""Current and historical customer features, scores and segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerloom.operators import (
    activity,
    features,
    history,
    monitoring,
    portfolio,
    segments,
    versions,
)
from ledgerloom.plans import stages, upkeep
from ledgerloom.queries.common import (
    materialize_features,
    materialize_rfm,
    create_temp_warehouse,
)
from ledgerloom.schemas import FEATURES, SEGMENTS
from ledgerloom.sources.inputs import InputTables
from ledgerloom.sources.scratch import materialize


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each payment into two legs, one for the sending customer and one for the receiving customer."""
    inputs = InputTables(spark, data_dir)
    return activity.build_customer_activity(inputs.payments, inputs.accounts)


def high_value_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact high-value threshold under both definitions, along with the as-of date."""
    return features.high_value_thresholds(InputTables(spark, data_dir).payments)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the feature mart."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    stages.build_features(warehouse, inputs.payments, inputs.accounts)
    return warehouse.read(FEATURES)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature mart, then derive and return the segment mart."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    stages.build_features(warehouse, inputs.payments, inputs.accounts)
    stages.build_segments(warehouse)
    return warehouse.read(SEGMENTS)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from equal-sized quintiles. The highest frequency and monetary value score 1."""
    mart = materialize_rfm(InputTables(spark, data_dir))
    return segments.tile_scores(mart.frame, mart.rows)


def rfm_scores_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from rank quantiles. The best score is always 5."""
    mart = materialize_rfm(InputTables(spark, data_dir))
    return segments.quantile_scores(mart.frame, mart.rows)


def compare_segment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number and value of customers whose segment differs between the two scoring methods."""
    mart = materialize_features(InputTables(spark, data_dir))
    return portfolio.compare_scorings(mart.frame, mart.rows)


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer migration between segments over the last 90 days."""
    inputs = InputTables(spark, data_dir)
    return portfolio.compute_segment_migration(inputs.payments, inputs.accounts)


def backfill_monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return point-in-time snapshots of the feature mart for every month end."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    upkeep.backfill_snapshots(warehouse, inputs.payments, inputs.accounts)
    return warehouse.read(upkeep.SNAPSHOTS)


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 segment and risk band history, upsert the latest month last, and return all versions."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    snapshots = materialize(
        history.build_monthly_features(inputs.payments, inputs.accounts),
        newest="max(as_of_date)",
    )
    labels = versions.label_snapshots(snapshots.frame)
    is_latest = col("as_of_date") == lit(snapshots.totals["newest"])
    for month_filter in (~is_latest, is_latest):
        upkeep.update_segment_history(warehouse, labels.filter(month_filter))
    return warehouse.read(upkeep.SEGMENT_HISTORY)


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every account's monthly balances, credits, debits and average daily balance."""
    warehouse = create_temp_warehouse(spark)
    return warehouse.read_load(
        upkeep.replace_statements(warehouse, InputTables(spark, data_dir).payments)
    )


def rolling_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day and 30-day activity for each customer and active day."""
    inputs = InputTables(spark, data_dir)
    return history.rolling_velocity(inputs.payments, inputs.accounts)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many customers in each monthly cohort remain active in later months."""
    inputs = InputTables(spark, data_dir)
    return history.compute_cohort_retention(inputs.payments, inputs.accounts)


def dormancy_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each reactivation of a dormant customer, with their activity over the next 30 days."""
    inputs = InputTables(spark, data_dir)
    return history.find_reactivations(inputs.payments, inputs.accounts)


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with recurring payments at near-regular intervals."""
    return history.find_recurring_payments(InputTables(spark, data_dir).payments)


def reconcile_feature_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feature mart's totals against the source payments."""
    inputs = InputTables(spark, data_dir)
    return monitoring.reconcile_mart(
        inputs.payments, inputs.accounts, materialize_features(inputs).frame
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift of each feature over the last 90 days."""
    inputs = InputTables(spark, data_dir)
    baseline, _ = activity.split_by_time(inputs.payments, portfolio.MIGRATION_DAYS)
    marts = (
        features.build_customer_features(payments, inputs.accounts)
        for payments in (baseline, inputs.payments)
    )
    return monitoring.compute_feature_drift(*marts)
