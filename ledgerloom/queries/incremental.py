"""Incremental loads of the feed into copies of the star schema tables."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators import changes, reports
from ledgerloom.plans import gatekeeping, loading, stages, upkeep
from ledgerloom.queries.common import create_temp_warehouse
from ledgerloom.schemas import ACCOUNTS, CUSTOMERS, FACTS, FEATURES, SEGMENTS
from ledgerloom.sources.inputs import InputTables
from ledgerloom.sources.warehouse import Load, Stopped, Warehouse


def reconcile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every feed record as rejected, already loaded, duplicate or new."""
    inputs = InputTables(spark, data_dir)
    return changes.reconcile(inputs.feed, inputs.payments)


def merge_new_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the feed's new payments, quarantine its rejected records, and return the full fact table."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_temp_warehouse(spark, {FACTS: inputs.payments})
    loading.load_delivery(warehouse, inputs.feed, "feed", [loading.QUARANTINE, FACTS])
    return warehouse.read(FACTS)


def merge_new_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the feed's new accounts and return the full account dimension."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_temp_warehouse(spark, {ACCOUNTS: inputs.accounts})
    loading.load_delivery(warehouse, inputs.feed, "feed", [ACCOUNTS])
    return warehouse.read(ACCOUNTS)


def merge_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the feed's new customers and return the full customer dimension."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_temp_warehouse(spark, {CUSTOMERS: inputs.customers})
    loading.load_delivery(warehouse, inputs.feed, "feed", [CUSTOMERS])
    return warehouse.read(CUSTOMERS)


def resume_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed by month, simulate a failure and restart during the last month, and return the load history."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_temp_warehouse(spark, inputs.star)
    months = loading.list_delivery_months(inputs.feed)

    def is_last_write(load: Load) -> bool:
        return load.table == FACTS and months[-1] in load.load_ids

    with suppress(Stopped):
        loading.load_by_month(
            Warehouse(spark, warehouse.root, stop_before=is_last_write),
            inputs.feed,
            months,
        )
    loading.load_by_month(warehouse, inputs.feed, months)
    return loading.get_load_history(warehouse).withColumnRenamed(
        "load_id", "load_month"
    )


def upsert_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature mart, load the feed, and return the updated mart with new customers flagged."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_temp_warehouse(
        spark, {ACCOUNTS: inputs.accounts, FACTS: inputs.payments}
    )
    existing = warehouse.read_load(upkeep.update_features(warehouse)).selectExpr(
        "customer_id", "false AS is_new"
    )
    loading.load_delivery(
        warehouse, inputs.feed, "feed", [loading.QUARANTINE, ACCOUNTS, FACTS]
    )
    upkeep.update_features(warehouse)
    return (
        warehouse.read(FEATURES)
        .join(existing, "customer_id", "left")
        .fillna({"is_new": True})
    )


def restate_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly totals, load the feed, and return every month's restated totals and changes."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_temp_warehouse(spark, {FACTS: inputs.payments})
    upkeep.update_monthly_totals(warehouse)
    loading.load_delivery(warehouse, inputs.feed, "feed", [loading.QUARANTINE, FACTS])
    return upkeep.update_monthly_totals(warehouse)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, update both marts and the reports, and return each customer's status before and after."""
    inputs = InputTables(spark, data_dir)
    warehouse = create_temp_warehouse(spark, inputs.star)
    upkeep.update_features(warehouse)
    before = warehouse.read_load(*stages.build_segments(warehouse))
    upkeep.incremental_refresh(warehouse, inputs.feed, "feed")
    after = map(
        warehouse.read, (SEGMENTS, stages.PARETO_REPORT, stages.WATCHLIST_REPORT)
    )
    return reports.compare_customer_status(before, *after)


def audit_and_publish_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only feed rows that pass uniqueness, foreign key and length checks; return each candidate's outcome."""
    inputs = InputTables(spark, data_dir)
    return gatekeeping.load_valid_rows(
        create_temp_warehouse(spark, inputs.star), inputs.feed, "feed"
    )
