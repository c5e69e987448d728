"""Publish the business summary as a metrics table and a human-readable text report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from ledgerloom.operators import summary
from ledgerloom.session import run_concurrently
from ledgerloom.sources.files import Files
from ledgerloom.sources.warehouse import Warehouse

BUSINESS_METRICS = "report_business_metrics"
# Spark's readers ignore files whose name starts with an underscore.
SUMMARY_FILE = "_summary.txt"


def publish_business_summary(
    warehouse: Warehouse,
    payments: DataFrame,
    segments: DataFrame,
    currency: str = "INR",
) -> str:
    """Replace the single-row business metrics table, write the text summary alongside it and return the text."""
    draft, segment_rows = run_concurrently(
        warehouse.spark,
        lambda: warehouse.draft(
            BUSINESS_METRICS, summary.compute_business_metrics(payments, segments)
        ),
        lambda: summary.summarize_segments(segments).collect(),
    )
    text = format_summary(warehouse.read_load(draft).first(), segment_rows, currency)
    Files(warehouse.spark, warehouse.root).write_text(
        f"{warehouse.path_of(draft)}/{SUMMARY_FILE}", text
    )
    warehouse.publish(draft)
    return text


_SUMMARY_TEMPLATE = """\
Concentration
  The leading {pareto_customer_pct}% of customers hold {pareto_value_pct}% of all value.
  The leading fifth of customers hold {top20_value_pct}%.

Segments
{segments}

Risk
  Band HIGH holds {high_risk_pct}% of customers, and band MEDIUM {medium_risk_pct}%.
  The mean fraud rate is {avg_fraud_rate}, and {high_band_fraud_rate} within band HIGH.

Dormancy
  {dormant_pct}% of customers are dormant. They have sent and received {currency} {dormant_value}.

Payments
  {txn_count} payments moved {currency} {total_value}, on average {currency} {avg_txn_amount}.
  {fraud_pct}% are labelled as fraud.
"""
_SEGMENT_TEMPLATE = "  {segment_label}: {customers} customers ({customer_pct}%), {currency} {monetary} ({revenue_pct}% of value)"


def format_summary(metrics: Row, segment_rows: Sequence[Row], currency: str) -> str:
    """Format the business metrics and the segment summary as plain text."""

    def format_row(row: Row) -> dict[str, str]:
        values = {
            name: "n/a" if value is None else value
            for name, value in row.asDict().items()
        }
        return {
            name: value if isinstance(value, str) else f"{value:,}"
            for name, value in values.items()
        }

    lines = [
        _SEGMENT_TEMPLATE.format(currency=currency, **format_row(row))
        for row in segment_rows
    ]
    return _SUMMARY_TEMPLATE.format(
        currency=currency,
        segments="\n".join(lines) or "  No customers.",
        **format_row(metrics),
    )
