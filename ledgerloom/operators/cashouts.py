"""Matching of transfers to subsequent cash-outs by their receivers, an indicator of mule accounts.

This is a range join on day and amount, rewritten as an equi-join so that cost scales with output size.
Transfers are first restricted to the cells (account, day block, amount band) that contain cash-outs. Within
a cell, each transfer's range of cents is decomposed into aligned power-of-two blocks, and each cash-out emits
its enclosing block for every block size. Equal day and block imply a match, so no post-join filter is needed.
"""

from pyspark.sql import DataFrame

from ledgerloom.operators.frames import alias_columns
from ledgerloom.operators.skew import SkewedKey, can_broadcast, join_skewed
from ledgerloom.session import get_slice_rows

# A transfer counts as cashed out if at least this fraction of it is withdrawn within this many days.
MIN_CASHOUT_RATIO = "0.9"
CASHOUT_WINDOW_DAYS = 7

_CELL_JOIN_KEYS = ("account", "day_block", "amount_band")
# Rows in a hot block can have high join fan-out, so blocks use a much lower skew threshold than ordinary keys.
_SLICES_PER_ORDINARY_SLICE = 50


def find_transfer_cashout_pairs(payments: DataFrame) -> DataFrame:
    """Match each booked transfer to the cash-outs in which its receiver withdrew 90% to 100% of it within a week."""
    transactions = payments.selectExpr(
        "transaction_sk AS id",
        "step",
        "transaction_type AS type",
        "amount",
        "origin_account_id AS sender",
        "destination_account_id AS receiver",
        "isfraud",
    )
    return match_cashouts(transactions, transactions).selectExpr(
        "transfer_id AS transfer_sk",
        "cashout_id AS cashout_sk",
        "account AS account_id",
        "cashout_step - transfer_step AS days_between",
        "transfer_amount",
        "cashout_amount",
        "1 IN (transfer_isfraud, cashout_isfraud) AS any_fraud",
    )


def match_cashouts(transfer_source: DataFrame, cashout_source: DataFrame) -> DataFrame:
    """Match the transfers in ``transfer_source`` to the cash-outs in ``cashout_source``.

    Both inputs should be materialized and have the columns ``(id, step, type, amount, sender, receiver)``. Each
    output row has the shared ``account`` and the columns of both sides, prefixed with ``transfer_`` and ``cashout_``.
    """
    min_cents_expr = f"bigint(ceil({MIN_CASHOUT_RATIO} * cents)) AS least"
    transfers = _prepare_join_side(
        transfer_source, "TRANSFER", "transfer", "receiver"
    ).selectExpr("*", min_cents_expr)
    transfers = _explode_range_cells(
        transfers,
        ("transfer_step", f"transfer_step + {CASHOUT_WINDOW_DAYS}L"),
        ("least", "cents"),
    )
    cashouts = _explode_range_cells(
        _prepare_join_side(cashout_source, "CASH_OUT", "cashout", "sender"),
        ("cashout_step",) * 2,
        ("cents",) * 2,
    )

    cell_aggregates = alias_columns(
        days="collect_set(cashout_step)", low="min(cents)", high="max(cents)"
    )
    cell_stats = cashouts.groupBy(*_CELL_JOIN_KEYS).agg(*cell_aggregates)
    transfer_blocks = _explode_covering_blocks(
        join_skewed(transfers, cell_stats, _CELL_JOIN_KEYS)
    )
    cashout_blocks = (
        join_skewed(cashouts, cell_stats, _CELL_JOIN_KEYS)
        .selectExpr(
            "* EXCEPT (days, low, high)",
            f"{_block_levels_sql('high - low + 1')} AS level",
        )
        .selectExpr(
            "* EXCEPT (cents)",
            "cashout_step AS day",
            "shiftright(cents, level) AS block",
        )
    )
    join_keys = [*_CELL_JOIN_KEYS, "day", "level", "block"]
    if can_broadcast(transfer_source) and can_broadcast(cashout_source):
        return transfer_blocks.join(cashout_blocks, join_keys)
    skew_threshold = max(
        1, get_slice_rows(transfer_source.sparkSession) // _SLICES_PER_ORDINARY_SLICE
    )
    return SkewedKey(transfer_blocks, join_keys, skew_threshold).join(
        transfer_blocks, cashout_blocks
    )


def _explode_covering_blocks(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into one row per cash-out ``day`` in its window and ``block`` covering its range of cents.

    A block is included if it lies inside the range and its sibling (the other half of its parent block) does not.
    """
    start = "greatest(least, low)"
    stop = "least(cents, high) + 1"
    first_block = f"-shiftright(-{start}, level)"
    last_block = f"shiftright({stop}, level) - 1"
    boundary_blocks = f"array(if(({first_block}) % 2 = 1, {first_block}, NULL), if(({last_block}) % 2 = 0, {last_block}, NULL))"
    return (
        transfers.selectExpr("* EXCEPT (days)", "explode(days) AS day")
        .filter(
            f"{start} < {stop} AND bigint(day) - transfer_step BETWEEN 0 AND {CASHOUT_WINDOW_DAYS}"
        )
        .selectExpr("*", f"{_block_levels_sql(f'{stop} - {start}')} AS level")
        .filter(f"{first_block} <= {last_block}")
        .selectExpr(
            "* EXCEPT (cents, least, low, high)", f"explode({boundary_blocks}) AS block"
        )
        .filter("block IS NOT NULL")
    )


def _block_levels_sql(width: str) -> str:
    """Return SQL that generates a row for each ``level`` where ``2 ** level`` is at most ``width`` cents."""
    return f"explode(sequence(0, length(bin({width})) - 1))"


def _prepare_join_side(
    transactions: DataFrame, payment_type: str, prefix: str, account_column: str
) -> DataFrame:
    prefixed_columns = (
        f"{column} AS {prefix}_{column}"
        for column in transactions.drop("type", "sender", "receiver").columns
    )
    filtered = transactions.filter(f"type = '{payment_type}' AND amount >= 0")
    return filtered.selectExpr(
        f"{account_column} AS account",
        "bigint(amount * 100) AS cents",
        *prefixed_columns,
    )


def _explode_range_cells(
    df: DataFrame, day_range: tuple[str, str], cents_range: tuple[str, str]
) -> DataFrame:
    """Explode each row into one row per cell that its day and amount ranges overlap (at most four)."""
    block_bounds = ", ".join(
        f"floor(({day}) / {CASHOUT_WINDOW_DAYS + 1})" for day in day_range
    )
    band_bounds = ", ".join(
        f"floor(log(1.12, 1 + double({amount})))" for amount in cents_range
    )
    with_day_block = df.selectExpr(
        "*", f"explode(sequence({block_bounds})) AS day_block"
    )
    return with_day_block.selectExpr(
        "*", f"explode(sequence({band_bounds})) AS amount_band"
    )
