"""Strict loading for warehouses replicated to a database: only rows that satisfy its constraints are published.

``loading.load_delivery`` loads every valid payment and reports integrity issues. This job instead quarantines a
row if its natural key is too long, its id collides or its parent is missing. Quarantine cascades to child rows.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerloom.functions.rules import label_by_first_match
from ledgerloom.operators import changes, cleaning, integrity
from ledgerloom.operators.activity import join_both_accounts
from ledgerloom.operators.frames import union_by_name
from ledgerloom.plans.loading import (
    QUARANTINE,
    STAR_TABLES,
    find_new_facts,
    build_delivery_members,
    draft_facts,
    validate_delivery,
)
from ledgerloom.schemas import ACCOUNTS, CUSTOMERS, FACTS
from ledgerloom.session import run_concurrently
from ledgerloom.sources.scratch import MaterializedResult, checkpoint
from ledgerloom.sources.warehouse import Load, Warehouse

log = logging.getLogger(__name__)

PUBLISHED = "PUBLISHED"
# The column that identifies each table's rows in the source system.
NATURAL_KEYS = {
    CUSTOMERS: "external_party_ref",
    ACCOUNTS: "account_number",
    FACTS: "source_hash",
}


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table for ``table``, which stores each row once with its ``outcome``."""
    return f"{table}_held_back"


def load_valid_rows(
    warehouse: Warehouse, delivery: DataFrame, load_id: str
) -> DataFrame:
    """Publish a delivery's new valid rows, parent tables first, and return the ``outcome`` of every candidate.

    To resume an interrupted load, call this again with the same ``load_id``.
    """
    with validate_delivery(delivery) as validated:
        warehouse.append(QUARANTINE, cleaning.select_rejected(validated.frame), load_id)
        candidates = _validate_candidates(warehouse, validated)
    pending_tables = [
        table for table in STAR_TABLES if not warehouse.find_load(table, load_id)
    ]
    drafts = [
        _quarantine_and_draft(warehouse, table, candidates[table], load_id)
        for table in pending_tables
    ]
    if drafts:
        integrity.enforce(
            {draft.table: warehouse.read_load(draft) for draft in drafts}, references=()
        )
    for draft in drafts:
        warehouse.publish(draft)
        log.info(
            "%s: %d published, %d held back",
            draft.table,
            draft.rows,
            candidates[draft.table].rows - draft.rows,
        )
    return union_by_name(
        result.frame.selectExpr(
            f"'{table}' AS table_name",
            f"{NATURAL_KEYS[table]} AS source_key",
            "outcome",
        )
        for table, result in candidates.items()
    )


def _validate_candidates(
    warehouse: Warehouse, validated: MaterializedResult
) -> dict[str, MaterializedResult]:
    customers, accounts, facts = run_concurrently(
        warehouse.spark,
        lambda: build_delivery_members(warehouse, CUSTOMERS, validated).frame,
        lambda: build_delivery_members(warehouse, ACCOUNTS, validated).frame,
        lambda: find_new_facts(warehouse, validated).frame,
    )
    customers = _validate_members(
        customers.withColumn("has_parent", lit(True)), CUSTOMERS
    )
    accounts = _validate_members(
        accounts.join(
            _get_parent_keys(customers, "customer_id"), "customer_id", "left"
        ),
        ACCOUNTS,
    )
    passthrough_columns = (
        column for column in facts.columns if not column.endswith("_account_id")
    )
    facts = join_both_accounts(
        facts,
        _get_parent_keys(accounts, "account_id"),
        *passthrough_columns,
        how="left",
    ).withColumn(
        "outcome",
        label_by_first_match(
            [(PUBLISHED, "origin_has_parent AND destination_has_parent")],
            "MISSING_PARENT",
        ),
    )
    is_new = "NOT name_known"
    candidates = {
        CUSTOMERS: customers.filter(is_new),
        ACCOUNTS: accounts.filter(is_new),
        FACTS: facts,
    }
    return {
        table: checkpoint(df, sound=f"count_if(outcome = '{PUBLISHED}')")
        for table, df in candidates.items()
    }


def _validate_members(members: DataFrame, table: str) -> DataFrame:
    rules = (
        ("KNOWN", "name_known"),
        ("TOO_LONG", f"length({NATURAL_KEYS[table]}) > {integrity.MAX_NAME_LENGTH}"),
        ("KEY_TAKEN", "id_known OR claims > 1"),
        ("MISSING_PARENT", "has_parent IS NULL"),
    )
    return members.withColumn("outcome", label_by_first_match(rules, PUBLISHED))


def _get_parent_keys(members: DataFrame, id_column: str) -> DataFrame:
    return (
        members.filter(f"id_known OR outcome = '{PUBLISHED}'")
        .selectExpr(id_column, "true AS has_parent")
        .distinct()
    )


def _quarantine_and_draft(
    warehouse: Warehouse, table: str, candidates: MaterializedResult, load_id: str
) -> Load:
    columns = [
        column for column in warehouse.read(table).columns if column != "transaction_sk"
    ]
    is_valid = col("outcome") == PUBLISHED
    quarantine_table = quarantine_table_name(table)
    valid_df = candidates.frame.filter(is_valid).select(*columns)
    quarantined_df = candidates.frame.filter(~is_valid).select(*columns, "outcome")
    if warehouse.loads(quarantine_table):
        quarantined_df = changes.find_new_rows(
            quarantined_df, warehouse.read(quarantine_table), NATURAL_KEYS[table]
        )
    warehouse.append(quarantine_table, quarantined_df, load_id)
    if table == FACTS:
        return draft_facts(
            warehouse,
            MaterializedResult(valid_df, candidates.totals["sound"], {}),
            load_id,
        )
    return warehouse.draft(table, valid_df, load_id, replaces_table=False)
