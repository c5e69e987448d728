"""Incremental maintenance of derived tables.

Each table's manifest records the latest source loads it covers as a watermark. An update processes the loads
after that watermark, so it is idempotent. Refreshing or compacting the star schema triggers a full rebuild.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerloom.functions.dates import last_step_of_month
from ledgerloom.functions.numeric import sum_money
from ledgerloom.functions.rules import label_by_first_match
from ledgerloom.operators.changes import update_customer_totals
from ledgerloom.operators.features import (
    Basis,
    derive_features,
    measured_legs,
    aggregate_legs,
)
from ledgerloom.operators.frames import alias_columns, union_by_name
from ledgerloom.operators.history import build_monthly_features
from ledgerloom.operators.modeling import convert_steps_to_days
from ledgerloom.operators.reports import compute_monthly_totals
from ledgerloom.operators.statements import account_statements
from ledgerloom.operators.versions import get_changed_versions, build_scd2_versions
from ledgerloom.plans.loading import STAR_TABLES, load_delivery
from ledgerloom.plans.options import THRESHOLDS, Options
from ledgerloom.plans.stages import (
    REPORTS,
    build_segments,
    publish_reports,
    validate_and_replace,
)
from ledgerloom.schemas import ACCOUNTS, FACTS, FEATURES, SEGMENTS
from ledgerloom.sources.warehouse import LOAD_COLUMN, Load, Warehouse

CUSTOMER_AGGREGATES = "mart_customer_tallies"
MONTHLY_TOTALS = "mart_monthly_totals"
SNAPSHOTS = "mart_customer_feature_snapshots"
SEGMENT_HISTORY = "mart_segment_history"
STATEMENTS = "mart_account_statements"

_CHANGE_TYPES = (("INSERTED", "bool_and(added)"), ("UPDATED", "bool_or(added)"))


def incremental_refresh(
    warehouse: Warehouse, delivery_df: DataFrame, load_id: str
) -> dict[str, int]:
    """Load a delivery, update the marts and reports, and return the row count of each table."""
    load_delivery(warehouse, delivery_df, load_id)
    update_marts_and_reports(warehouse)
    return {
        table: warehouse.row_count(table)
        for table in (*STAR_TABLES, FEATURES, SEGMENTS, *REPORTS)
    }


def update_marts_and_reports(warehouse: Warehouse) -> None:
    """Update both customer marts, the monthly totals and the five reports from the star schema."""
    update_features(warehouse)
    build_segments(warehouse)
    update_monthly_totals(warehouse)
    publish_reports(warehouse)


def update_features(warehouse: Warehouse) -> Load:
    """Update existing customers and insert new ones in the feature mart, or build it if it does not exist.

    The as-of date and the threshold change with every load, so every row is rewritten. Reusing the
    stored customer aggregates avoids joining the full payment history with the accounts.
    """
    pending = _PendingChanges(warehouse, CUSTOMER_AGGREGATES, (FACTS, ACCOUNTS))
    payments_df = pending.rows(FACTS)
    accounts_df = pending.rows(ACCOUNTS)
    basis = Basis.of(payments_df, THRESHOLDS[Options.of(warehouse).threshold])
    if pending.before:
        aggregates_df = update_customer_totals(
            warehouse.read(CUSTOMER_AGGREGATES),
            payments_df,
            accounts_df,
            Basis.from_notes(pending.before),
            basis,
        )
    else:
        aggregates_df = aggregate_legs(
            basis.attach(measured_legs(payments_df, accounts_df))
        )
    warehouse.replace(
        CUSTOMER_AGGREGATES, aggregates_df, notes=pending.after | basis.as_notes()
    )
    return validate_and_replace(
        warehouse,
        {FEATURES: derive_features(basis.attach(warehouse.read(CUSTOMER_AGGREGATES)))},
    )[0]


def update_monthly_totals(warehouse: Warehouse) -> DataFrame:
    """Add newly loaded payments, including late arrivals, to the stored totals of the months they occurred in.

    Only affected months are written. Returns every month with its added count, added value and ``change_kind``.
    """
    pending = _PendingChanges(warehouse, MONTHLY_TOTALS, (FACTS,))
    totals_dfs = [
        compute_monthly_totals(pending.rows(FACTS).filter("is_new")).withColumn(
            "added", lit(True)
        )
    ]
    if pending.before:
        totals_dfs.append(
            warehouse.read(MONTHLY_TOTALS).withColumn("added", lit(False))
        )
    merged_df = (
        union_by_name(totals_dfs)
        .groupBy("month_start")
        .agg(
            *alias_columns(
                txn_count="sum(txn_count)",
                txn_value=sum_money("txn_value"),
                fraud_sum="sum(fraud_sum)",
                added_count="sum(if(added, txn_count, 0))",
                added_value=sum_money("if(added, txn_value, NULL)"),
                change_kind=label_by_first_match(_CHANGE_TYPES, "UNCHANGED"),
            )
        )
    )
    changed_df = merged_df.filter("added_count > 0").select(
        "month_start", "txn_count", "txn_value", "fraud_sum"
    )
    store = warehouse.upsert if pending.before else warehouse.replace
    store(MONTHLY_TOTALS, changed_df, key=["month_start"], notes=pending.after)
    return merged_df


def backfill_snapshots(
    warehouse: Warehouse,
    payments_df: DataFrame,
    accounts_df: DataFrame,
    months: Collection[date] | None = None,
) -> Load:
    """Write month-end feature snapshots, one partition each. If ``months`` is given, overwrite only those partitions."""
    if months is None:
        return warehouse.replace(
            SNAPSHOTS,
            build_monthly_features(payments_df, accounts_df),
            partition_by="as_of_date",
        )
    snapshots_df = build_monthly_features(
        payments_df, accounts_df, {last_step_of_month(month) for month in months}
    )
    return warehouse.replace_partitions(SNAPSHOTS, snapshots_df, "as_of_date")


def update_segment_history(warehouse: Warehouse, labels_df: DataFrame) -> Load:
    """Build the SCD Type 2 segment history from labelled snapshots, or upsert the versions later snapshots close or open."""
    key = ["customer_id", "version_no"]
    if not warehouse.loads(SEGMENT_HISTORY):
        return warehouse.replace(
            SEGMENT_HISTORY, build_scd2_versions(labels_df), key=key
        )
    return warehouse.upsert(
        SEGMENT_HISTORY,
        get_changed_versions(warehouse.read(SEGMENT_HISTORY), labels_df),
        key,
    )


def replace_statements(warehouse: Warehouse, payments_df: DataFrame) -> Load:
    """Replace the monthly statements of all accounts."""
    return warehouse.replace(STATEMENTS, account_statements(payments_df))


class _PendingChanges:
    """Tracks the source loads that a derived table has not processed yet.

    ``before`` holds the table's manifest notes, including its watermarks, or is empty if a full rebuild is needed.
    ``after`` holds the notes to store once the table is up to date.
    """

    def __init__(
        self, warehouse: Warehouse, derived_table: str, source_tables: Sequence[str]
    ):
        steps_per_day = Options.of(warehouse).steps_per_day
        self._warehouse = warehouse
        self.after = {"steps_per_day": steps_per_day} | {
            table: warehouse.latest_load(table).number for table in source_tables
        }
        notes = warehouse.notes(derived_table)
        is_append_only = all(
            notes.get(table) in {load.number for load in warehouse.loads(table)}
            for table in source_tables
        )
        self.before = (
            notes if is_append_only and notes["steps_per_day"] == steps_per_day else {}
        )

    def rows(self, source_table: str) -> DataFrame:
        """Read a source table, flagging rows loaded after the stored watermark as ``is_new``."""
        df = self._warehouse.read(source_table, with_load=True).filter(
            col(LOAD_COLUMN) <= self.after[source_table]
        )
        df = df.withColumn(
            "is_new", col(LOAD_COLUMN) > self.before.get(source_table, 0)
        )
        return (
            convert_steps_to_days(df, self.after["steps_per_day"])
            if source_table == FACTS
            else df
        )
