"""Change detection for incremental loads, limiting shuffles of stored tables to roughly the keys in the batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from ledgerloom.functions.numeric import MONEY_TOTAL_TYPE
from ledgerloom.operators.activity import join_both_accounts
from ledgerloom.operators.cleaning import validate_without_dedup
from ledgerloom.operators.features import (
    BASIS_COUNTS,
    LEG_MEASURES,
    LONG_WINDOW_DAYS,
    Basis,
    measured_legs,
    aggregate_legs,
)
from ledgerloom.operators.frames import alias_columns, union_by_name
from ledgerloom.operators.screening import screened
from ledgerloom.operators.skew import SkewedKey, can_broadcast
from ledgerloom.schemas import PAYMENT_COLUMNS
from ledgerloom.sources.scratch import materialize


def prefilter_by_keys(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prefilter a large stored table before joining it to a materialized batch on ``key``.

    The filter uses hashes of the batch's keys, so rows with no matching hash are dropped during the scan.
    """
    key_hash = f"xxhash64({key})"
    return (
        target
        if can_broadcast(target)
        else screened(target, key_hash, batch.selectExpr(key_hash))
    )


def find_new_rows(batch: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``batch`` whose ``key`` is not in ``target``."""
    return batch.join(
        prefilter_by_keys(target.select(key), batch, key), key, "left_anti"
    ).selectExpr(*batch.columns)


def lookup_dimension(
    batch: DataFrame, dimension: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    """Check whether each incoming row's ID and name exist in the dimension, using a single scan of it.

    Adds ``id_known``, ``name_known``, ``claims`` (the number of new names with the row's ID) and ``id_taken``,
    which is true if the ID already exists or an earlier new name hashes to the same ID.
    """
    unpivot_expr = f"stack(2, true, {id_column}, false, {name_column}) AS (is_id, key)"
    lookup_keys = batch.selectExpr("*", unpivot_expr)
    existing_keys = prefilter_by_keys(
        dimension.selectExpr(unpivot_expr, "true AS found"), lookup_keys, "key"
    )
    flags = alias_columns(
        id_known="count_if(found AND is_id) > 0",
        name_known="count_if(found AND NOT is_id) > 0",
    )
    count_new_names = (
        f"count_if(NOT name_known) OVER (PARTITION BY {id_column} {{}})".format
    )
    return (
        lookup_keys.join(existing_keys, ["is_id", "key"], "left")
        .groupBy(*batch.columns)
        .agg(*flags)
        .select(
            "*",
            *alias_columns(
                claims=count_new_names(""),
                id_taken=f"id_known OR {count_new_names(f'ORDER BY {name_column}')} > 1",
            ),
        )
    )


def reconcile(feed: DataFrame, facts: DataFrame) -> DataFrame:
    """Classify each delivery as REJECTED, ALREADY_BOOKED, REPEAT (a duplicate of an earlier delivery) or NEW."""
    # Unlike the source hash, this hash distinguishes any two payments that differ in any column.
    content_hash = expr(
        f"unhex(sha2(to_json(struct({', '.join(PAYMENT_COLUMNS)})), 256))"
    ).alias("content")
    deliveries = materialize(
        validate_without_dedup(feed).select(
            "delivery_id", "received_at", "source_hash", "reject_reason", content_hash
        )
    ).frame
    duplicates = (
        deliveries.groupBy("content")
        .agg(
            *alias_columns(
                copies="count(*)",
                earliest="min_by(delivery_id, (received_at, delivery_id))",
            )
        )
        .filter("copies > 1")
        .drop("copies")
    )
    booked = prefilter_by_keys(
        facts.select("source_hash", "transaction_sk"), deliveries, "source_hash"
    )
    booked_keys = booked.groupBy("source_hash").agg(
        F.min("transaction_sk").alias("transaction_sk")
    )
    joined = SkewedKey(deliveries, ["content"]).join(deliveries, duplicates, "left")
    joined = SkewedKey(deliveries, ["source_hash"]).join(joined, booked_keys, "left")
    return joined.selectExpr(
        "delivery_id",
        "source_hash",
        "reject_reason",
        "coalesce(earliest, delivery_id) AS first_delivery_id",
        """CASE WHEN reject_reason IS NOT NULL THEN 'REJECTED'
                WHEN transaction_sk IS NOT NULL THEN 'ALREADY_BOOKED'
                WHEN earliest <> delivery_id THEN 'REPEAT'
                ELSE 'NEW' END AS outcome""",
        "if(reject_reason IS NULL, transaction_sk, NULL) AS booked_sk",
    )


def update_customer_totals(
    customer_totals: DataFrame,
    payments: DataFrame,
    accounts: DataFrame,
    old_basis: Basis,
    new_basis: Basis,
) -> DataFrame:
    """Incrementally update customer totals. ``is_new`` marks the payments and accounts not yet included in them.

    Only a few existing payments are affected: those in the old trailing windows, those between the old and new
    thresholds, and those involving a new account. Their contributions under the old basis are retracted and they
    are re-aggregated with the new payments. All other history is filtered out before the account joins.
    """
    affected_payments = materialize(
        select_affected_payments(payments, accounts, old_basis, new_basis)
    ).frame
    new_contributions = aggregate_legs(
        new_basis.attach(measured_legs(affected_payments, accounts))
    )
    old_contributions = aggregate_legs(
        old_basis.attach(
            measured_legs(
                affected_payments.filter("NOT is_new"), accounts.filter("NOT is_new")
            )
        )
    )
    additive_columns = (*LEG_MEASURES, *BASIS_COUNTS)
    retractions = old_contributions.withColumns(
        {name: -col(name) for name in additive_columns}
    )
    sum_exprs = {name: f"sum({name})" for name in additive_columns}
    sum_exprs |= {
        name: f"CAST(sum({name}) AS {MONEY_TOTAL_TYPE})"
        for name in ("monetary", "net_flow")
    }
    return (
        union_by_name([customer_totals, retractions, new_contributions])
        .groupBy("customer_id")
        .agg(*alias_columns(last_step="max(last_step)", **sum_exprs))
    )


def select_affected_payments(
    payments: DataFrame, accounts: DataFrame, old_basis: Basis, new_basis: Basis
) -> DataFrame:
    """Select the payments whose contribution to the totals changes, using a predicate pushed down to the scan.

    The remaining history is joined only to late-arriving accounts (new accounts it already references), if any.
    """
    low, high = sorted(
        (old_basis.first_high_cent, new_basis.first_high_cent),
        key=lambda amount: (amount is None, amount),
    )
    is_affected = col("is_new")
    if old_basis.as_of_step is not None:
        is_affected |= col("step") >= old_basis.as_of_step - LONG_WINDOW_DAYS
    if low != high:
        is_affected |= (col("amount") >= low) & (
            lit(True) if high is None else col("amount") < high
        )
    columns = ("step", "amount", "isfraud", "is_new")
    account_columns = ("origin_account_id", "destination_account_id")
    affected = payments.filter(is_affected).select(*columns, *account_columns)
    remaining = payments.filter(~is_affected)

    new_accounts = accounts.filter("is_new").select("account_id")
    referenced_ids = prefilter_by_keys(
        remaining.select(explode(array(*account_columns)).alias("account_id")),
        new_accounts,
        "account_id",
    )
    late_account_ids = new_accounts.join(
        referenced_ids.distinct(), "account_id", "left_semi"
    )
    late_accounts = materialize(late_account_ids.withColumn("found", lit(True)))
    if not late_accounts.rows:
        return affected
    late_account_payments = join_both_accounts(
        remaining, late_accounts.frame, *columns, how="left"
    ).filter("origin_found OR destination_found")
    return affected.unionByName(
        late_account_payments.select(*columns, *account_columns)
    )
