"""Approximate aggregations with known error bounds, using mergeable sketches instead of sorts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg, lit, percentile_approx, xxhash64

from ledgerloom.functions.dates import step_to_date
from ledgerloom.functions.numeric import MONEY_TYPE
from ledgerloom.operators.features import LONG_WINDOW_DAYS, SHORT_WINDOW_DAYS
from ledgerloom.operators.frames import alias_columns
from ledgerloom.operators.segments import MAX_SCORE, with_rfm_scores
from ledgerloom.session import get_shuffle_partitions

PERCENTILES = (25, 50, 75, 95, 99)
TOP_RECEIVER_SHARE = 0.005

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4_000
# A KLL sketch of this size has a rank error under 0.02% with 99% confidence.
_AMOUNT_SKETCH_SIZE = 16_384
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# Ratio between consecutive bucket boundaries in the log-scale value histogram.
_VALUE_BAND_RATIO = 1.002


def estimate_amount_quantiles(
    payments: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate amount quantiles per payment type and for ``ALL`` in one scan, with rank error well under 0.1%.

    The sketch stores integer cents, so every estimate is an actual amount from the data, however large.
    """
    sketch_expr = f"kll_sketch_agg_bigint(bigint(amount * 100), {_AMOUNT_SKETCH_SIZE})"
    sketches = (
        _limit_partitions(payments)
        .rollup("transaction_type")
        .agg(*alias_columns(txn_count="count(*)", sketch=sketch_expr))
    )
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles_expr = f"posexplode(kll_sketch_get_quantile_bigint(sketch, array({probabilities}))) AS (point, cents)"
    return sketches.selectExpr(
        "transaction_type", "txn_count", quantiles_expr
    ).selectExpr(
        "coalesce(transaction_type, 'ALL') AS transaction_type",
        f"array({', '.join(map(str, percentiles))})[point] AS percent_point",
        "txn_count",
        f"CAST(cents * 0.01 AS {MONEY_TYPE}) AS amount",
    )


def estimate_active_accounts(payments: DataFrame) -> DataFrame:
    """Estimate the distinct accounts active on each day, and in the trailing windows that end on it.

    One scan builds a HyperLogLog sketch per day. Each window is the union of its daily sketches.
    """
    daily_sketches = (
        payments.selectExpr(
            "step",
            "explode(array(origin_account_id, destination_account_id)) AS account_id",
        )
        .groupBy("step")
        .agg(
            hll_sketch_agg(xxhash64("account_id"), _DISTINCT_SKETCH_BITS).alias(
                "sketch"
            )
        )
    )

    def active_count_sql(lookback_days: int) -> str:
        return f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age <= {lookback_days}))"

    return (
        daily_sketches.selectExpr(
            "step", "sketch", f"explode(sequence(0, {LONG_WINDOW_DAYS})) AS age"
        )
        .groupBy(step_to_date("step + age").alias("txn_date"))
        .agg(
            *alias_columns(
                has_payments="min(age) = 0",
                active_1d=active_count_sql(0),
                active_7d=active_count_sql(SHORT_WINDOW_DAYS),
                active_30d=active_count_sql(LONG_WINDOW_DAYS),
            )
        )
        .filter("has_payments")
        .drop("has_payments")
    )


def estimate_top_receivers(
    payments: DataFrame, min_share: float = TOP_RECEIVER_SHARE
) -> DataFrame:
    """Find the accounts that receive at least ``min_share`` of all payments, in one scan with a frequent-items sketch.

    The count error is under 7% of ``min_share``. Filtering at 90% of ``min_share`` therefore gives no
    false negatives, and no false positives below 83% of it.
    """
    summary = _limit_partitions(payments).selectExpr(
        f"approx_top_k(destination_account_id, {round(2 / min_share)}, {round(50 / min_share)}) AS leaders",
        "count(*) AS total_payments",
    )
    top_receivers = summary.selectExpr(
        "inline(leaders) AS (destination_account_id, txn_count)", "total_payments"
    )
    return top_receivers.filter(f"txn_count >= {0.9 * min_share}D * total_payments")


def score_by_approx_quintiles(features: DataFrame) -> DataFrame:
    """Add RFM scores based on approximate quintiles. Ties get the same score, and 5 is always best."""
    metrics = [
        expr(f"double({measure})")
        for measure in ("-recency_days", "frequency", "monetary")
    ]
    probabilities = [quintile / MAX_SCORE for quintile in range(1, MAX_SCORE)]
    quantile_aggs = (
        percentile_approx(metric, probabilities, _QUANTILE_ACCURACY)
        for metric in metrics
    )
    cut_points = _limit_partitions(features).agg(*quantile_aggs).first()

    def score_metric(metric: Column, thresholds: list[float] | None) -> Column:
        return sum(
            ((metric > threshold).cast("int") for threshold in thresholds or []), lit(1)
        )

    return with_rfm_scores(features, *map(score_metric, metrics, cut_points))


def estimate_pareto_curve(features: DataFrame) -> DataFrame:
    """Estimate the share of value held by the top 1%, 2% and so on of customers, in one pass.

    Customers are aggregated into narrow log-scale value buckets, which number a few thousand regardless
    of the customer count. Only the bucket that contains each percentage cutoff is interpolated.
    """
    bucket_expr = f"sign(monetary) * ceil(log({_VALUE_BAND_RATIO}, 1 + abs(double(monetary)) * 100))"
    buckets = features.groupBy(*alias_columns(band=bucket_expr)).agg(
        *alias_columns(customers="count(*)", value="sum(monetary)")
    )
    running_totals = buckets.selectExpr(
        "*",
        "sum(customers) OVER (ORDER BY band DESC) AS customers_so_far",
        "sum(value) OVER (ORDER BY band DESC) AS value_so_far",
        "sum(customers) OVER () AS all_customers",
        "sum(value) OVER () AS all_value",
    )
    top_value_expr = "double(value_so_far) - double(value) * (customers_so_far - top_customers) / customers"
    return (
        running_totals.selectExpr("*", "explode(sequence(1, 100)) AS customer_pct")
        .selectExpr(
            "*", "greatest(1, all_customers * customer_pct div 100) AS top_customers"
        )
        .filter(
            "top_customers BETWEEN customers_so_far - customers + 1 AND customers_so_far"
        )
        .selectExpr(
            "customer_pct",
            "top_customers",
            f"try_divide({top_value_expr}, double(all_value)) AS value_share",
        )
        .orderBy("customer_pct")
    )


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count by cluster size, not data size, because one task merges every partition's sketches."""
    spark = df.sparkSession
    return df.coalesce(
        max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    )
