"""Daily payment volume forecasts per transaction type, using an exponential trend and weekly seasonality."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerloom.functions.dates import step_to_date
from ledgerloom.functions.literals import array_literal
from ledgerloom.operators.frames import alias_columns
from ledgerloom.sources.scratch import checkpoint

FORECAST_DAYS = 28
# Each day is weighted by (1 + age / 90) ** -4: the weight is 1/16 after 90 days and never reaches zero.
_DECAY_DAYS = 90
_DECAY_EXPONENT = -4


def forecast_daily_volume(
    payments: DataFrame,
    horizon_days: int = FORECAST_DAYS,
    held_out_days: int = FORECAST_DAYS,
) -> DataFrame:
    """Forecast ``horizon_days`` days for every known type, training on all but the last ``held_out_days`` days.

    By default the forecast covers the holdout period and includes its ``actual_count``; hold out 0 days to
    forecast future dates. Trend and seasonality are fitted across all types, which stabilises the rare ones,
    and each type keeps its share of the volume. The full history is used, with recent days weighted most.
    """
    counts = checkpoint(
        payments.groupBy("transaction_type", "step").count(), last="max(step)"
    )
    cutoff = (counts.totals["last"] or 0) - held_out_days
    history = counts.frame.filter(f"step <= {cutoff}")
    count_by_step = dict(history.groupBy("step").sum("count").collect())
    daily_counts = np.array(
        [
            count_by_step.get(step, 0)
            for step in range(min(count_by_step, default=cutoff), cutoff + 1)
        ]
    )
    weighted_total = (
        daily_counts @ _decay_weight(np.arange(len(daily_counts))[::-1]) or 1.0
    )
    daily_factors = (
        forecast_relative_volume(daily_counts, horizon_days)
        * daily_counts.sum()
        / weighted_total
    )
    # Decimal sums do not depend on summation order, which keeps the forecast deterministic across reruns.
    weighted_count = (col("count") * _decay_weight(cutoff - col("step"))).cast(
        "decimal(38,18)"
    )
    forecast = history.groupBy("transaction_type").agg(
        F.sum(weighted_count).alias("weighted_count")
    )
    forecast = forecast.selectExpr(
        "*",
        f"posexplode({array_literal(daily_factors.tolist(), 'double')}) AS (day, share)",
    )
    return (
        forecast.withColumn("step", col("day") + cutoff + 1)
        .join(counts.frame, ["transaction_type", "step"], "left")
        .select(
            step_to_date().alias("txn_date"),
            "transaction_type",
            *alias_columns(
                actual_count="coalesce(count, 0)",
                forecast_count="weighted_count * share",
            ),
        )
    )


def forecast_relative_volume(daily_counts: np.ndarray, horizon_days: int) -> np.ndarray:
    """Forecast the next ``horizon_days`` daily counts, each as a fraction of the historical total."""
    history_days = len(daily_counts)
    if daily_counts.sum() == 0:
        return np.zeros(horizon_days)
    weights = _decay_weight(np.arange(history_days)[::-1])
    weekly_counts = daily_counts[history_days % 7 :].reshape(-1, 7).sum(axis=1) + 0.5
    fit_weights = np.sqrt(weekly_counts * weights[history_days % 7 :: 7])
    growth_rate = (
        np.polyfit(
            7 * np.arange(len(weekly_counts)), np.log(weekly_counts), 1, w=fit_weights
        )[0]
        if len(weekly_counts) > 2
        else 0.0
    )
    trend = np.exp(
        growth_rate * (np.arange(history_days + horizon_days) - history_days)
    )
    weekday = np.arange(history_days + horizon_days) % 7
    observed = weights * daily_counts
    expected = (
        weights
        * trend[:history_days]
        * observed.sum()
        / (weights @ trend[:history_days])
    )
    seasonality = (np.bincount(weekday[:history_days], observed, 7) + 1) / (
        np.bincount(weekday[:history_days], expected, 7) + 1
    )
    curve = trend * seasonality[weekday]
    return (
        curve[history_days:]
        * observed.sum()
        / (weights @ curve[:history_days])
        / daily_counts.sum()
    )


def _decay_weight(age):
    return (1 + age / _DECAY_DAYS) ** _DECAY_EXPONENT
