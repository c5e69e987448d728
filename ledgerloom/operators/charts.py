"""Exploratory bar chart data in a common schema, so that a single plotting routine can render every chart."""

from functools import partial

from pyspark.sql import DataFrame

from ledgerloom.functions.numeric import MONEY_TOTAL_TYPE
from ledgerloom.operators import exploration, summary
from ledgerloom.session import run_concurrently

# Columns that a chart does not use are null.
BAR_COLUMNS = {
    "bar_no": "int",
    "label": "string",
    "lower_edge": "double",
    "upper_edge": "double",
    "row_count": "bigint",
    "monetary": MONEY_TOTAL_TYPE,
    "revenue_pct": "decimal(9,4)",
}


def build_bar_charts(
    payments: DataFrame, features: DataFrame, segments: DataFrame
) -> dict[str, DataFrame]:
    """Return four histograms and five categorical charts keyed by name, with bars numbered in display order."""
    builders = {"amount": partial(exploration.histogram, payments, "amount")}
    builders |= {
        name: partial(exploration.histogram, features, name, cap)
        for name, cap in exploration.CAP_QUANTILE_BY_COLUMN.items()
    }
    histograms = dict(
        zip(builders, run_concurrently(payments.sparkSession, *builders.values()))
    )
    histogram_columns = {
        "lower_edge": "lower_edge",
        "upper_edge": "upper_edge",
        "row_count": "row_count",
    }
    by_segment = partial(
        _select_bar_columns,
        summary.summarize_segments(segments),
        label="segment_label",
        row_count="customers",
    )
    by_type = partial(
        _select_bar_columns,
        exploration.type_counts(payments),
        label="transaction_type",
        row_count="txn_count",
    )
    by_band = partial(
        _select_bar_columns,
        segments.groupBy("risk_band").count(),
        label="risk_band",
        row_count="count",
    )
    return {
        name: _select_bar_columns(bins, "bin_no", **histogram_columns)
        for name, bins in histograms.items()
    } | {
        "fraud": _select_bar_columns(
            exploration.count_by_fraud_label(payments),
            "isfraud",
            label="fraud_label",
            row_count="txn_count",
        ),
        "type": by_type("txn_count DESC, transaction_type"),
        "segment": by_segment("customers DESC, segment_label"),
        "risk_band": by_band("count DESC, risk_band"),
        "revenue": by_segment(
            "monetary DESC, segment_label",
            monetary="monetary",
            revenue_pct="revenue_pct",
        ),
    }


def _select_bar_columns(totals: DataFrame, order: str, **sources: str) -> DataFrame:
    sources["bar_no"] = f"row_number() OVER (ORDER BY {order})"
    columns = (
        f"CAST({sources.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in BAR_COLUMNS.items()
    )
    return totals.selectExpr(*columns)
