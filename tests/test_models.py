"""Test model accuracy on the holdout period and check that holdout data does not leak into training."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from ledgerloom.models import anomalies, clusters, customers, fraud, volume
from ledgerloom.models.linear import LinearModel
from ledgerloom.operators.activity import split_by_time
from ledgerloom.plans import training
from ledgerloom.queries import predicting
from ledgerloom.queries.definitions import render_sql_template
from ledgerloom.sources.inputs import InputTables
from tests.support import make_fact, make_facts_df, collect_sorted_rows, run_sql, table


def area_under_roc(labels, scores):
    labels = np.asarray(labels, dtype=bool)
    ranks = pd.Series(np.asarray(scores, dtype=float)).rank().to_numpy()
    num_positives = labels.sum()
    return (
        (ranks[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (len(labels) - num_positives)
    )


def to_pandas(df):
    return df.toArrow().to_pandas()


def run_sql_to_pandas(data_dir, template):
    return run_sql(data_dir, render_sql_template(template)).to_pandas()


@pytest.fixture(scope="module")
def booked(large_data_dir):
    return run_sql_to_pandas(large_data_dir, "FROM booked_payments")


@pytest.fixture(scope="module")
def outcomes(large_data_dir):
    """Return actual churn and transaction value for customers active at the cutoff, 91 days before the as-of date."""
    return run_sql_to_pandas(
        large_data_dir,
        """
        SELECT customer_id, min(age) FILTER (age >= 0) AS idle_days, min(age) >= 0 AS silent,
            coalesce(sum(amount) FILTER (age < 0), 0) AS moved
        FROM (SELECT *, as_of_date - 91 - txn_date AS age FROM {{ customer_activity }}, {{ high_value_thresholds }})
        GROUP BY customer_id HAVING idle_days <= 90
        """,
    )


def test_fraud_model_beats_amount_baseline_and_reports_auc(
    spark, large_data_dir, booked, warehouse
):
    scores = to_pandas(
        training.backtest_fraud_model(
            warehouse, InputTables(spark, large_data_dir).payments
        )
    ).merge(booked)
    auc = area_under_roc(scores.is_fraud, scores.fraud_probability)
    assert set(scores.transaction_sk) == set(
        booked.transaction_sk[booked.step > booked.step.max() - 90]
    )
    assert (
        scores.fraud_probability.between(0, 1).all()
        and (scores.is_fraud == (scores.isfraud == 1)).all()
    )
    assert auc > max(0.80, area_under_roc(scores.is_fraud, scores.amount))
    assert warehouse.read(
        training.FRAUD_QUALITY
    ).first().area_under_roc == pytest.approx(auc, abs=0.001)


def test_fraud_scores_are_independent_of_holdout_labels_fraud_flags_and_partitioning(
    inputs,
):
    def train_and_score(payments_df):
        train_df, holdout_df = split_by_time(payments_df, fraud.HOLDOUT_DAYS)
        return dict(
            collect_sorted_rows(
                fraud.score(fraud.train(train_df), holdout_df, "*"),
                "transaction_sk",
                "fraud_probability",
            )
        )

    altered_df = inputs.payments.withColumns(
        {"isfraud": expr("if(step > 640, 1, isfraud)"), "isflaggedfraud": lit(1)}
    )
    assert train_and_score(altered_df.repartition(5)) == pytest.approx(
        train_and_score(inputs.payments), abs=1e-9
    )


def test_single_class_training_gives_constant_scores_and_no_explanations(
    spark, tmp_path
):
    payments_df = make_facts_df(
        make_fact("a", "b", amount=amount) for amount in (-1, 0, 5, 10**15)
    )
    fraud.train(payments_df).save(spark, str(tmp_path / "model.json"))
    model = LinearModel.load(spark, str(tmp_path / "model.json"))
    assert len(set(collect_sorted_rows(fraud.score(model, payments_df)))) == 1
    assert fraud.explain(model, payments_df, min_probability=0).count() == 0


def test_fraud_explanations_are_ranked_accurate_and_calibrated(
    spark, large_data_dir, booked
):
    reasons = to_pandas(
        predicting.explain_fraud_scores(spark, large_data_dir)
    ).sort_values("reason_rank")
    assert (reasons.odds_factor > 1).all() and (
        reasons.fraud_probability >= fraud.HIGH_FRAUD_PROBABILITY
    ).all()
    for _, payment_reasons in reasons.groupby("transaction_sk"):
        assert (
            list(payment_reasons.reason_rank) == [1, 2, 3]
            and payment_reasons.odds_factor.is_monotonic_decreasing
        )
    explained = reasons.merge(booked, on="transaction_sk")
    assert (explained.isfraud == 1).mean() == pytest.approx(
        reasons.fraud_probability.mean(), abs=0.1
    )
    assert (
        explained[explained.reason == "The receiving account was empty"].oldbalancedest
        == 0
    ).all()


def test_churn_model_beats_idle_days_baseline(spark, large_data_dir, outcomes):
    scores = to_pandas(predicting.churn_classifier(spark, large_data_dir)).merge(
        outcomes, how="outer"
    )
    assert (
        len(scores) == len(outcomes) and (scores.became_dormant == scores.silent).all()
    )
    baseline_auc = area_under_roc(scores.silent, scores.idle_days)
    assert area_under_roc(scores.silent, scores.churn_probability) > max(
        0.80, baseline_auc
    )


def test_value_forecast_meets_minimum_r_squared(spark, large_data_dir, outcomes):
    forecast = to_pandas(
        predicting.customer_value_forecast(spark, large_data_dir)
    ).merge(outcomes, how="outer")
    assert (forecast.actual_value == forecast.moved).all() and (
        forecast.predicted_value >= 0
    ).all()
    log_actual = np.log1p(forecast.moved.astype(float))
    assert (
        (np.log1p(forecast.predicted_value) - log_actual) ** 2
    ).mean() <= 0.6 * log_actual.var()


@pytest.mark.parametrize("predict", [customers.predict_churn, customers.forecast_value])
def test_payments_after_cutoff_do_not_leak_into_predictions(inputs, predict):
    def collect_predictions(payments_df):
        return {
            customer_id: prediction
            for customer_id, _, prediction in predict(
                payments_df, inputs.accounts, 600
            ).collect()
        }

    assert collect_predictions(inputs.payments.where("step <= 600")) == pytest.approx(
        collect_predictions(inputs.payments), rel=1e-7
    )


def test_refresh_publishes_future_predictions(spark, inputs, warehouse):
    warehouse.replace_all(inputs.star)
    assert LinearModel.load(spark, training.refresh_predictions(warehouse)).terms
    outlook = to_pandas(warehouse.read(training.OUTLOOK))
    volume_forecast = to_pandas(warehouse.read(training.VOLUME_FORECAST))
    active_customers = run_sql_to_pandas(
        inputs.folder, "FROM {{ customer_features }} WHERE recency_days <= 90"
    )
    assert sorted(outlook.customer_id) == sorted(active_customers.customer_id)
    assert (
        outlook.churn_probability.between(0, 1).all()
        and (outlook.predicted_value >= 0).all()
    )
    assert sorted(
        {(day - outlook.as_of_date[0]).days for day in volume_forecast.txn_date}
    ) == list(range(1, 29))


def test_clusters_are_compact_and_converged(spark, large_data_dir):
    assignments = to_pandas(predicting.customer_clusters(spark, large_data_dir))
    points = np.column_stack(
        [
            assignments.recency_days,
            np.log1p(assignments.frequency),
            np.log1p(assignments.monetary.astype(float)),
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(assignments.cluster_id) == set(range(5))
    centroids = np.array(
        [points[assignments.cluster_id == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert ((points - centroids[assignments.cluster_id]) ** 2).sum() <= 0.30 * (
        points**2
    ).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        == assignments.cluster_id
    ).mean() >= 0.95


@pytest.mark.parametrize("kinds", [1, 2])
def test_clustering_handles_fewer_distinct_points_than_clusters(kinds):
    rows = [(str(n), n % kinds, 1, -5) for n in range(9)]
    features_df = table(
        "customer_id string, recency_days int, frequency int, monetary int", rows
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    clusters.cluster_customers(features_df), "cluster_id"
                )
            )
        )
        == kinds
    )


def test_anomaly_scores_detect_fraud_without_labels(spark, large_data_dir, booked):
    unlabelled_df = InputTables(spark, large_data_dir).payments.drop(
        "isfraud", "isflaggedfraud"
    )
    scores = to_pandas(anomalies.score_anomalies(unlabelled_df)).merge(booked)
    ranked = scores.sort_values(
        ["anomaly_score", "transaction_sk"], ascending=[False, True]
    )
    assert list(ranked.is_anomaly) == list(
        np.arange(len(booked)) < np.ceil(len(booked) / 100)
    )
    assert (
        np.isfinite(scores.anomaly_score).all()
        and area_under_roc(scores.isfraud == 1, scores.anomaly_score) > 0.70
    )


def test_volume_forecast_beats_recent_mean_baseline(spark, large_data_dir, booked):
    forecast = to_pandas(predicting.daily_volume_forecast(spark, large_data_dir))
    age_days = booked.step.max() - booked.step
    recent_mean = forecast.transaction_type.map(
        booked[age_days.between(28, 55)].transaction_type.value_counts() / 28
    )
    assert (
        len(forecast) == 28 * 5 and forecast.actual_count.sum() == (age_days < 28).sum()
    )
    baseline_error = (recent_mean - forecast.actual_count).abs().sum()
    assert (
        forecast.forecast_count - forecast.actual_count
    ).abs().sum() <= 0.9 * baseline_error


def test_holdout_payments_do_not_leak_into_volume_forecast(inputs):
    columns = ("txn_date", "transaction_type", "forecast_count")
    train_only_forecast_df = volume.forecast_daily_volume(
        inputs.payments.where("step <= 702"), held_out_days=0
    )
    assert collect_sorted_rows(train_only_forecast_df, *columns) == collect_sorted_rows(
        volume.forecast_daily_volume(inputs.payments), *columns
    )


def test_volume_forecast_extrapolates_trend_and_weekly_seasonality():
    series = 1000 * 1.01 ** np.arange(84) * np.tile([1, 1, 1, 1, 1.5, 0.7, 0.4], 12)
    assert volume.forecast_relative_volume(series[:70], 14) * series[
        :70
    ].sum() == pytest.approx(series[70:], rel=0.01)


def test_volume_forecast_includes_earliest_payments_and_inactive_types():
    recent_payments = [make_fact("a", "b", step) for step in range(300, 400)]
    forecasts = [
        volume.forecast_daily_volume(
            make_facts_df(
                recent_payments + [make_fact("a", "b", 1, type="DEBIT")] * early_count
            )
        )
        for early_count in (1, 9)
    ]
    low_forecast, high_forecast = (
        collect_sorted_rows(df.where("transaction_type = 'DEBIT'"), "forecast_count")
        for df in forecasts
    )
    assert len(low_forecast) == 28 and (0,) < low_forecast[0] < high_forecast[0]
