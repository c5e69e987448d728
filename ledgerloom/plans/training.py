"""Training jobs: fit a model, persist it, and record its evaluation metrics on a time-based holdout set."""

import logging
from uuid import uuid4

from pyspark.sql import DataFrame

from ledgerloom.models import customers, fraud, volume
from ledgerloom.models.linear import LinearModel, evaluate_classifier
from ledgerloom.operators.activity import split_by_time
from ledgerloom.plans.options import read_daily_facts
from ledgerloom.schemas import ACCOUNTS
from ledgerloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FRAUD_QUALITY = "fraud_model_quality"
CHURN_QUALITY = "churn_model_quality"
OUTLOOK = "mart_customer_outlook"
VOLUME_FORECAST = "volume_forecast"


def train_fraud_model(warehouse: Warehouse, payments: DataFrame) -> str:
    """Train a fraud model on all given payments, save it in the warehouse, and return its path."""
    path = f"{warehouse.root}/_models/fraud-{uuid4().hex}.json"
    fraud.train(payments).save(warehouse.spark, path)
    log.info("Saved the fraud model as %s", path)
    return path


def backtest_fraud_model(warehouse: Warehouse, payments: DataFrame) -> DataFrame:
    """Train and save a fraud model with the latest days held out, record holdout metrics, and return holdout scores."""
    train, holdout = split_by_time(payments, fraud.HOLDOUT_DAYS)
    model = LinearModel.load(warehouse.spark, train_fraud_model(warehouse, train))
    scores = fraud.score(model, holdout, "transaction_sk")
    _record(
        warehouse,
        FRAUD_QUALITY,
        evaluate_classifier(scores, "is_fraud", "fraud_probability"),
    )
    return scores


def backtest_churn_model(
    warehouse: Warehouse, payments: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Predict churn as of a quarter ago, record metrics against the actual outcomes, and return the predictions."""
    predictions = customers.predict_churn(
        payments, accounts, customers.get_backtest_cutoff(payments)
    )
    _record(
        warehouse,
        CHURN_QUALITY,
        evaluate_classifier(predictions, "became_dormant", "churn_probability"),
    )
    return predictions


def refresh_predictions(warehouse: Warehouse) -> str:
    """Backtest both classifiers, then retrain on the warehouse's full history and generate forecasts.

    Overwrites the model quality tables, the customer outlook and the volume forecast.
    Returns the path of the new fraud model.
    """
    payments = read_daily_facts(warehouse)
    accounts = warehouse.read(ACCOUNTS)
    backtest_fraud_model(warehouse, payments)
    backtest_churn_model(warehouse, payments, accounts)
    warehouse.replace(OUTLOOK, customers.predict_customer_outcomes(payments, accounts))
    warehouse.replace(
        VOLUME_FORECAST,
        volume.forecast_daily_volume(payments, held_out_days=0).drop("actual_count"),
    )
    return train_fraud_model(warehouse, payments)


def _record(warehouse: Warehouse, table: str, metrics: DataFrame) -> None:
    log.info(
        "%s: %s",
        table,
        warehouse.read_load(warehouse.replace(table, metrics)).first().asDict(),
    )
