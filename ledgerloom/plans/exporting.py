"""CSV exports for downstream tools, and exploratory analysis of exported data."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom.functions.dates import step_to_date, step_to_month
from ledgerloom.functions.numeric import MONEY_TYPE, MONEY_TOTAL_TYPE
from ledgerloom.operators import charts, exploration
from ledgerloom.schemas import FACTS, FEATURES, SEGMENTS, STAGING
from ledgerloom.session import run_concurrently
from ledgerloom.sources.exports import (
    Export,
    read_export,
    read_first_export,
    select_and_cast,
    write_export,
    write_exports,
)
from ledgerloom.sources.scratch import materialize

PAYMENTS_BY_MONTH = "payments_by_month"

# The columns and types that exploratory analysis requires from each export.
_PAYMENT_TYPES = {"type": "string", "amount": MONEY_TYPE, "isfraud": "int"}
_FEATURE_TYPES = {
    "customer_id": "string",
    "recency_days": "int",
    "frequency": "bigint",
    "monetary": MONEY_TOTAL_TYPE,
    "txns_30d": "bigint",
}
_SEGMENT_TYPES = {
    "customer_id": "string",
    "segment_label": "string",
    "risk_band": "string",
}


def export_payments_by_month(payments: DataFrame, output_dir: str) -> Export:
    """Overwrite the fact table export, partitioned by month, adding ``txn_date`` and dropping internal columns."""
    export_df = payments.drop("transaction_sk", "created_at").withColumns(
        {"txn_date": step_to_date(), "month_start": step_to_month().cast("string")}
    )
    return write_export(
        export_df, output_dir, PAYMENTS_BY_MONTH, partition_by="month_start"
    )


def export_charts(
    payments: DataFrame, features: DataFrame, segments: DataFrame, output_dir: str
) -> dict[str, Export]:
    """Overwrite each chart's data in ``<output_dir>/<chart>/``. All three inputs should be materialized."""
    tables = charts.build_bar_charts(payments, features, segments) | {
        "rfm_correlation": exploration.compute_correlation_matrix(features),
        "scatter_sample": exploration.sample_customers(
            features.dropna(subset=["frequency", "monetary"])
        ),
    }
    return write_exports(payments.sparkSession, tables, output_dir)


@dataclass(frozen=True)
class Exploration:
    """Inputs for exploratory analysis, read from a directory of CSV exports."""

    payment_source: str
    payments: DataFrame
    features: DataFrame
    segments: DataFrame

    @classmethod
    def of_exports(cls, spark: SparkSession, input_dir: str) -> "Exploration":
        """Read both marts and the staging export, falling back to the fact export. Fails on a missing column."""
        (source, payments), features, segments = run_concurrently(
            spark,
            partial(read_first_export, spark, input_dir, STAGING, FACTS),
            partial(read_export, spark, input_dir, FEATURES),
            partial(read_export, spark, input_dir, SEGMENTS),
        )
        optional_types = (
            {"monetary": MONEY_TOTAL_TYPE} if "monetary" in segments.columns else {}
        )
        payments = select_and_cast(payments, _PAYMENT_TYPES)
        segments = select_and_cast(segments, _SEGMENT_TYPES | optional_types)
        features = materialize(select_and_cast(features, _FEATURE_TYPES)).frame
        payment_source = "staging" if source == STAGING else "fact"
        return cls(
            payment_source,
            payments,
            features,
            exploration.ensure_monetary_column(segments, features),
        )

    def headline_figures(self) -> DataFrame:
        """Return the key metrics as a single row."""
        metrics_df = exploration.headline_figures(
            self.payments, self.features, self.segments
        )
        return metrics_df.select(lit(self.payment_source).alias("tx_source"), "*")

    def export_charts(self, output_dir: str) -> dict[str, Export]:
        """Export the data for each chart."""
        payments = materialize(
            self.payments.withColumnRenamed("type", "transaction_type")
        ).frame
        return export_charts(
            payments, self.features, materialize(self.segments).frame, output_dir
        )
