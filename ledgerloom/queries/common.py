"""Shared setup helpers for queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.features import (
    build_activity_features,
    build_customer_features,
)
from ledgerloom.operators.modeling import repartition_by_period
from ledgerloom.operators.portfolio import segments_from_payments
from ledgerloom.operators.segments import RFM_MEASURES
from ledgerloom.schemas import FACTS
from ledgerloom.sources.inputs import InputTables
from ledgerloom.sources.scratch import MaterializedResult, materialize, new_scratch_path
from ledgerloom.sources.warehouse import Warehouse


def create_temp_warehouse(
    spark: SparkSession, tables: Mapping[str, DataFrame] | None = None
) -> Warehouse:
    """Create a warehouse in scratch storage, optionally seeded with copies of ``tables``."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    seed_tables = dict(tables or {})
    if FACTS in seed_tables:
        seed_tables[FACTS] = repartition_by_period(seed_tables[FACTS], is_stored=True)
    warehouse.replace_all(seed_tables)
    return warehouse


def materialize_features(inputs: InputTables) -> MaterializedResult:
    """Compute and materialize customer features from the input tables."""
    return materialize(build_customer_features(inputs.payments, inputs.accounts))


def materialize_rfm(inputs: InputTables, *extra_columns: str) -> MaterializedResult:
    """Materialize only the RFM measures and ``extra_columns``, which must not depend on the high-value threshold."""
    features = build_activity_features(inputs.payments, inputs.accounts)
    return materialize(features.select("customer_id", *RFM_MEASURES, *extra_columns))


def build_segments_from_inputs(inputs: InputTables) -> DataFrame:
    """Build customer segments from the input tables."""
    return segments_from_payments(inputs.payments, inputs.accounts)
