"""Models trained on the star schema tables. Predictions cover past dates so they can be compared with actuals."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.models import anomalies, clusters, customers, fraud, volume
from ledgerloom.operators.activity import split_by_time
from ledgerloom.plans import training
from ledgerloom.queries.common import materialize_rfm, create_temp_warehouse
from ledgerloom.sources.inputs import InputTables


def fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud classifier on earlier payments and score the most recent 90 days."""
    return training.backtest_fraud_model(
        create_temp_warehouse(spark), InputTables(spark, data_dir).payments
    )


def explain_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing features for each high fraud score in the most recent 90 days."""
    train, holdout = split_by_time(
        InputTables(spark, data_dir).payments, fraud.HOLDOUT_DAYS
    )
    return fraud.explain(fraud.train(train), holdout)


def churn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn (dormancy) for customers who were active a quarter ago."""
    inputs = InputTables(spark, data_dir)
    return training.backtest_churn_model(
        create_temp_warehouse(spark), inputs.payments, inputs.accounts
    )


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last quarter's transaction value for each customer who was active at its start."""
    inputs = InputTables(spark, data_dir)
    return customers.forecast_value(
        inputs.payments, inputs.accounts, customers.get_backtest_cutoff(inputs.payments)
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five clusters by recency, frequency and monetary value."""
    return clusters.cluster_customers(
        materialize_rfm(InputTables(spark, data_dir)).frame
    )


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each payment and flag the top 1%."""
    return anomalies.score_anomalies(InputTables(spark, data_dir).payments)


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily payment counts by type for the last four weeks, training on the preceding days."""
    return volume.forecast_daily_volume(InputTables(spark, data_dir).payments)
