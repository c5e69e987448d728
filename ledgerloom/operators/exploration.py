"""Summary tables for exploratory charts. Spark aggregates the data; any plotting tool can render it."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc

from ledgerloom.functions.rules import label_by_first_match
from ledgerloom.operators.frames import alias_columns, merge_summaries, union_by_name
from ledgerloom.operators.ordering import Ordering
from ledgerloom.operators.reports import compute_segment_totals
from ledgerloom.operators.segments import IS_DORMANT, RFM_MEASURES
from ledgerloom.session import run_concurrently

# Chart settings: bin count, the quantile at which long tails are clipped, and scatter plot sampling.
NUM_BINS = 60
CAP_QUANTILE = Decimal("0.99")
CAP_QUANTILE_BY_COLUMN = {
    "frequency": CAP_QUANTILE,
    "monetary": CAP_QUANTILE,
    "recency_days": None,
}
SAMPLE_SIZE = 200_000
SAMPLE_SEED = 42

FRAUD_LABELS = (("Non-Fraud", "isfraud = 0"), ("Fraud", "isfraud = 1"))


def type_counts(
    payments: DataFrame, type_column: str = "transaction_type"
) -> DataFrame:
    """Count payments by type, most common first."""
    return (
        payments.groupBy(type_column)
        .agg(count("*").alias("txn_count"))
        .orderBy(desc("txn_count"), type_column)
    )


def count_by_fraud_label(payments: DataFrame) -> DataFrame:
    """Count payments by fraud label. A value other than 0 or 1 gets its own row with a null ``fraud_label``."""
    counts = payments.filter("isfraud IS NOT NULL").groupBy("isfraud").count()
    return counts.select(
        "isfraud",
        *alias_columns(
            fraud_label=label_by_first_match(FRAUD_LABELS), txn_count="count"
        ),
    ).orderBy("isfraud")


def histogram(
    table: DataFrame,
    column: str,
    cap: Decimal | None = CAP_QUANTILE,
    bins: int = NUM_BINS,
) -> DataFrame:
    """Compute an equal-width histogram of an integer or decimal column in exact arithmetic, including empty bins.

    Values above the quantile ``cap`` are clipped rather than dropped. The last bin includes its
    upper edge, and the range of a constant column is padded by 0.5 on each side.
    """
    values = table.filter(f"{column} IS NOT NULL").selectExpr(f"{column} AS value")
    row_count, min_value, max_value = values.selectExpr(
        "count(*)", "coalesce(min(value), 0)", "coalesce(max(value), 0)"
    ).first()
    if row_count and cap is not None:
        max_value = Ordering(values, ["value"], row_count).quantile(cap)
    margin = Decimal("0.5") if min_value == max_value else Decimal(0)
    start = min_value - margin
    span = max_value - min_value + 2 * margin
    bin_expr = f"int(least((least(value, {Decimal(max_value):f}BD) - {start:f}BD) * {bins} div {span:f}BD + 1, {bins}))"
    all_bins = table.sparkSession.range(
        1, bins + 1 if row_count else 1, numPartitions=1
    )
    placeholders = all_bins.selectExpr("int(id) AS bin_no", "0 AS mark")
    binned_df = union_by_name(
        [values.selectExpr(f"{bin_expr} AS bin_no", "1 AS mark"), placeholders]
    )

    def bin_edge_sql(edge_index: str) -> str:
        return f"double({start:f}BD * {bins} + {span:f}BD * ({edge_index})) / {bins}"

    counts = binned_df.groupBy("bin_no").agg(
        *alias_columns(
            lower_edge=bin_edge_sql("bin_no - 1"),
            upper_edge=bin_edge_sql("bin_no"),
            row_count="sum(mark)",
        )
    )
    return counts.orderBy("bin_no")


def compute_customer_histograms(features: DataFrame) -> DataFrame:
    """Compute histograms of frequency and monetary value, both clipped, and of recency, which has no long tail."""
    builders = (
        partial(histogram, features, name, cap)
        for name, cap in CAP_QUANTILE_BY_COLUMN.items()
    )
    histograms = run_concurrently(features.sparkSession, *builders)
    return union_by_name(
        histogram_df.selectExpr(f"'{name}' AS metric", "*").withColumnRenamed(
            "row_count", "customers"
        )
        for name, histogram_df in zip(CAP_QUANTILE_BY_COLUMN, histograms)
    )


def compute_correlation_matrix(
    table: DataFrame, columns: tuple[str, ...] = RFM_MEASURES
) -> DataFrame:
    """Compute the Pearson correlation matrix to four decimal places in one scan. Constant columns yield null."""

    def pearson_sql(x: str, y: str) -> str:
        pair = ", ".join(sorted((x, y)))
        corr_expr = f"try_divide(regr_sxy({pair}), sqrt(regr_sxx({pair})) * sqrt(regr_syy({pair})))"
        return f"CAST(if(min({x}) < max({x}) AND min({y}) < max({y}), {corr_expr}, NULL) AS decimal(5,4))"

    correlations = table.selectExpr(
        *(
            f"{pearson_sql(row, column)} AS {row}_{column}"
            for row in columns
            for column in columns
        )
    )
    stack_args = ", ".join(
        f"'{row}', " + ", ".join(f"{row}_{column}" for column in columns)
        for row in columns
    )
    return correlations.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (metric, {', '.join(columns)})"
    )


def sample_customers(
    features: DataFrame,
    size: int = SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
    rows: int | None = None,
) -> DataFrame:
    """Sample exactly ``size`` customers, or all if there are fewer, by taking the smallest seeded hashes of their IDs."""
    customers = features.select("customer_id", "frequency", "monetary")
    return customers.filter(
        Ordering(
            customers, [f"xxhash64({seed}L, customer_id)", "customer_id"], rows
        ).is_leading(size)
    )


def ensure_monetary_column(segments: DataFrame, features: DataFrame) -> DataFrame:
    """Join ``monetary`` from the features if the segments lack that column."""
    if "monetary" in segments.columns:
        return segments
    return segments.join(
        features.select("customer_id", "monetary"), "customer_id", "left"
    )


def headline_figures(
    payments: DataFrame, features: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return the key exploratory metrics as one row of counts and unrounded percentages."""
    value_ordering = Ordering(features, ["-coalesce(monetary, 0)", "customer_id"])
    customer_stats = features.withColumn(
        "leading", value_ordering.is_leading(max(1, value_ordering.rows // 5))
    ).agg(
        *alias_columns(
            customers="count(*)",
            top20_value_pct=_percentage_sql(
                "sum(if(`leading`, monetary, 0))", "sum(monetary)"
            ),
            dormant_pct=_percentage_sql(f"count_if({IS_DORMANT})", "count(*)"),
        )
    )
    risk_stats = segments.agg(
        *alias_columns(
            high_risk_pct=_percentage_sql("count_if(risk_band = 'HIGH')", "count(*)"),
            medium_risk_pct=_percentage_sql(
                "count_if(risk_band = 'MEDIUM')", "count(*)"
            ),
        )
    )
    largest_segment = compute_segment_totals(
        ensure_monetary_column(segments, features)
    ).agg(
        *alias_columns(
            largest_segment="min_by(segment_label, (-customers, segment_label))",
            largest_segment_pct=_percentage_sql("max(customers)", "sum(customers)"),
            largest_segment_revenue_pct=_percentage_sql(
                "min_by(monetary, (-customers, segment_label))", "sum(monetary)"
            ),
        )
    )
    fraud_stats = payments.agg(
        *alias_columns(
            transactions="count(*)",
            fraud_pct=_percentage_sql("sum(isfraud)", "count(isfraud)"),
        )
    )
    summary = merge_summaries(fraud_stats, customer_stats, risk_stats, largest_segment)
    return summary.select(
        "transactions",
        *customer_stats.columns,
        *risk_stats.columns,
        "fraud_pct",
        *largest_segment.columns,
    )


def _percentage_sql(numerator: str, denominator: str) -> str:
    return f"try_divide(double(100 * {numerator}), double({denominator}))"
