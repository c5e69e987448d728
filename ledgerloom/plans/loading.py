"""Incremental, append-only loads into an existing star schema. Existing rows are never updated."""

import logging
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from ledgerloom.functions.dates import STEP_PERIOD
from ledgerloom.functions.literals import array_literal, quoted
from ledgerloom.operators import changes, cleaning, integrity, modeling
from ledgerloom.operators.frames import union_by_name
from ledgerloom.operators.integrity import FOREIGN_KEYS, UNIQUE_KEYS
from ledgerloom.plans.options import Options
from ledgerloom.plans.stages import build_dimension_tables
from ledgerloom.schemas import ACCOUNTS, CUSTOMERS, FACTS
from ledgerloom.session import run_concurrently
from ledgerloom.sources.scratch import MaterializedResult, checkpoint, materialized
from ledgerloom.sources.warehouse import LOAD_COLUMN, Load, Warehouse

log = logging.getLogger(__name__)

QUARANTINE = "delivery_rejects"
MISSING_PARENTS = "delivery_missing_parents"
# Parent tables come first, so readers never see a row whose parent is still unpublished.
STAR_TABLES = (CUSTOMERS, ACCOUNTS, FACTS)


def conflicts_table_name(dimension: str) -> str:
    """Return the name of the table of new members excluded from ``dimension`` because of an id collision."""
    return f"{dimension}_id_conflicts"


def load_delivery(
    warehouse: Warehouse,
    delivery: DataFrame,
    load_id: str,
    tables: Sequence[str] = (QUARANTINE, *STAR_TABLES),
) -> dict[str, int]:
    """Quarantine a delivery's rejects, append its new rows to ``tables`` and return the count added per table.

    Nothing is published unless the new rows pass key and domain checks. Orphaned foreign keys, caused by a
    natural key stored under a different id, are recorded in ``MISSING_PARENTS``; the payments are still loaded.

    Tables that already contain ``load_id`` are skipped, so calling this again resumes an interrupted load.
    Replaying a delivery under a new id also adds nothing to the star schema.
    """
    pending_tables = [
        table for table in tables if not warehouse.find_load(table, load_id)
    ]
    if pending_tables:
        with validate_delivery(delivery) as validated:
            drafts = _draft_and_audit(warehouse, validated, pending_tables, load_id)
        for draft in drafts:
            warehouse.publish(draft)
            log.info(
                "%s now has %d rows", draft.table, warehouse.row_count(draft.table)
            )
    else:
        log.info("Load %s is already complete", load_id)
    return {table: warehouse.find_load(table, load_id).rows for table in tables}


def validate_delivery(
    delivery: DataFrame,
) -> AbstractContextManager[MaterializedResult]:
    """Validate and materialize a delivery for a ``with`` block, collecting its accepted ``periods`` in ``totals``."""
    periods_expr = f"collect_set(if(reject_reason IS NULL, {STEP_PERIOD}, NULL))"
    return materialized(cleaning.validate(delivery), periods=periods_expr)


def build_delivery_members(
    warehouse: Warehouse, dimension: str, validated: MaterializedResult
) -> MaterializedResult:
    """Build dimension rows for the parties in accepted payments, flagged by ``changes.lookup_dimension``."""
    parties = modeling.extract_parties(cleaning.select_accepted(validated.frame))
    incoming_df = build_dimension_tables(parties, Options.of(warehouse))[dimension]
    members = changes.lookup_dimension(
        incoming_df, warehouse.read(dimension), *UNIQUE_KEYS[dimension]
    )
    return checkpoint(
        members,
        conflicts="count_if(id_taken AND NOT name_known)",
        foreign="count_if(name_known AND NOT id_known)",
    )


def find_new_facts(
    warehouse: Warehouse, validated: MaterializedResult
) -> MaterializedResult:
    """Build facts for accepted payments not yet loaded. The hash includes the step, so only their periods are read."""
    existing_df = warehouse.read(FACTS, periods=validated.totals["periods"])
    incoming_df = modeling.build_payment_facts(
        cleaning.select_accepted(validated.frame)
    )
    # Payments that differ only beyond the sixth decimal place share a hash and are deduplicated.
    new_df = changes.find_new_rows(
        incoming_df, existing_df, "source_hash"
    ).dropDuplicates(["source_hash"])
    return checkpoint(modeling.with_audit_columns(new_df))


def draft_facts(warehouse: Warehouse, facts: MaterializedResult, load_id: str) -> Load:
    """Draft new facts with gapless surrogate keys after the last key, recording the new last key for the next load."""
    last_key = warehouse.latest_load(FACTS).notes.get("last_key")
    if last_key is None:
        last_key = modeling.last_key(warehouse.read(FACTS), "transaction_sk")
    keyed_df = modeling.with_sequential_key(
        facts.frame, "transaction_sk", last_key, facts.rows
    )
    output_df = keyed_df.select("transaction_sk", *facts.frame.columns)
    return warehouse.draft(
        FACTS,
        output_df,
        load_id,
        replaces_table=False,
        notes={"last_key": last_key + facts.rows},
    )


def list_delivery_months(feed: DataFrame) -> list[str]:
    """List the calendar months in which a feed's deliveries were received, oldest first, as ``YYYY-MM-01``."""
    return sorted(
        str(row[0])
        for row in feed.selectExpr("trunc(date(received_at), 'MM')")
        .distinct()
        .collect()
    )


def load_by_month(warehouse: Warehouse, feed: DataFrame, months: Sequence[str]) -> None:
    """Load the deliveries received in each of ``months``, one month at a time.

    The month is used as the load id, so a restart skips months already loaded. Only pass months that have ended.
    """
    received_at = col("received_at")
    for month in months:
        start = lit(month).cast(feed.schema["received_at"].dataType)
        end = start + expr("INTERVAL 1 MONTH")
        load_delivery(
            warehouse, feed.filter((received_at >= start) & (received_at < end)), month
        )


def get_load_history(
    warehouse: Warehouse, tables: Sequence[str] = STAR_TABLES
) -> DataFrame:
    """Return rows added and the cumulative row count per table and load id, computed from the stored data."""
    return union_by_name(_get_table_load_history(warehouse, table) for table in tables)


def _get_table_load_history(warehouse: Warehouse, table: str) -> DataFrame:
    load_records = (
        {LOAD_COLUMN: load.number, "load_id": max(load.load_ids, default=None)}
        for load in warehouse.loads(table)
    )
    loads_literal = array_literal(
        load_records, f"struct<{LOAD_COLUMN}: int, load_id: string>"
    )
    loads_df = warehouse.spark.range(1, numPartitions=1).selectExpr(
        f"inline({loads_literal})"
    )
    row_counts_df = warehouse.read(table, with_load=True).groupBy(LOAD_COLUMN).count()
    return (
        loads_df.join(row_counts_df, LOAD_COLUMN, "left")
        .selectExpr(
            "load_id",
            f"{quoted(table)} AS table_name",
            "coalesce(count, 0) AS rows_added",
            LOAD_COLUMN,
        )
        .selectExpr(
            f"* EXCEPT ({LOAD_COLUMN})",
            f"sum(rows_added) OVER (ORDER BY {LOAD_COLUMN}) AS rows_after",
        )
        .filter("load_id IS NOT NULL")
    )


def _draft_and_audit(
    warehouse: Warehouse,
    validated: MaterializedResult,
    tables: Sequence[str],
    load_id: str,
) -> list[Load]:
    members = {}

    def draft_table(table: str) -> Load:
        if table == FACTS:
            return draft_facts(warehouse, find_new_facts(warehouse, validated), load_id)
        if table == QUARANTINE:
            df = cleaning.select_rejected(validated.frame)
        else:
            members[table] = build_delivery_members(warehouse, table, validated)
            df = _filter_new_members(warehouse, table, members[table], load_id)
        return warehouse.draft(table, df, load_id, replaces_table=False)

    drafts = run_concurrently(
        warehouse.spark, *(partial(draft_table, table) for table in tables)
    )
    if new_rows := {
        load.table: warehouse.read_load(load)
        for load in drafts
        if load.table in STAR_TABLES and load.rows
    }:
        integrity.enforce(new_rows, references=())
        _record_missing_parents(warehouse, new_rows, members, load_id)
    return drafts


def _filter_new_members(
    warehouse: Warehouse, dimension: str, members: MaterializedResult, load_id: str
) -> DataFrame:
    new_df = members.frame.filter("NOT name_known")
    columns = warehouse.read(dimension).columns
    if members.totals["conflicts"]:
        report = warehouse.append(
            conflicts_table_name(dimension),
            new_df.filter("id_taken").select(*columns),
            load_id,
        )
        log.warning(
            "%d new names have an id that is taken in %s; see %s",
            report.rows,
            dimension,
            report.table,
        )
    return new_df.filter("NOT id_taken").select(*columns)


def _record_missing_parents(
    warehouse: Warehouse,
    new_rows: Mapping[str, DataFrame],
    members: Mapping[str, MaterializedResult],
    load_id: str,
) -> None:
    """Record orphaned foreign keys in new rows. Each refers to a delivery member, so no dimension is re-read."""
    mismatched_parents = {
        parent: result.frame
        for parent, result in members.items()
        if result.totals["foreign"]
    }
    orphan_dfs = [
        integrity.find_orphan_keys(
            new_rows[fk.child],
            fk,
            mismatched_parents[fk.parent].filter("id_known OR NOT name_known"),
        )
        for fk in FOREIGN_KEYS
        if fk.child in new_rows and fk.parent in mismatched_parents
    ]
    if (
        orphan_dfs
        and (
            report := warehouse.append(
                MISSING_PARENTS, union_by_name(orphan_dfs), load_id
            )
        ).rows
    ):
        log.warning(
            "Added rows refer to %d ids that no dimension has; see %s",
            report.rows,
            report.table,
        )
