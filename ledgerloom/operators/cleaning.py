"""Normalise, deduplicate and validate raw payments, recording a reject reason for each invalid row.

The strict rules are the default. The lenient rules skip the balance reconciliation checks and drop only
exact duplicates, so they retain more rows from a source whose balances are unreliable.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, upper

from ledgerloom.functions.hashing import positional_hash, source_hash
from ledgerloom.functions.numeric import MONEY_TYPE, cast_or_fail, finite_or_null
from ledgerloom.functions.rules import Rule, label_by_first_match, sql_in
from ledgerloom.functions.text import strip_white_space
from ledgerloom.operators.frames import alias_columns
from ledgerloom.schemas import (
    BALANCE_COLUMNS,
    FLAG_COLUMNS,
    MONEY_COLUMNS,
    PAYMENT_COLUMNS,
    PAYMENT_TYPES,
)

# Floating-point tolerance for the balance reconciliation checks.
BALANCE_TOLERANCE = 0.000001

# SQL condition for each reject reason. The last three assume a valid type and non-null values.
REJECT_CONDITIONS = {
    "MISSING_CRITICAL": " OR ".join(
        [*(f"{name} IS NULL" for name in PAYMENT_COLUMNS), "'' IN (nameorig, namedest)"]
    ),
    "INVALID_TYPE": f"NOT {sql_in('type', PAYMENT_TYPES)}",
    "NON_POSITIVE_AMOUNT": "amount <= 0",
    "NEGATIVE_BALANCE": f"least({', '.join(BALANCE_COLUMNS)}) < 0",
    "SAME_SENDER_RECEIVER": "nameorig = namedest",
    "INSUFFICIENT_FUNDS": "amount > oldbalanceorg AND type <> 'CASH_IN'",
    "SENDER_BALANCE_MISMATCH": (
        f"abs(oldbalanceorg + if(type = 'CASH_IN', amount, -amount) - newbalanceorig) > {BALANCE_TOLERANCE}D"
    ),
    "RECEIVER_BALANCE_MISMATCH": (
        f"abs(oldbalancedest + amount - newbalancedest) > {BALANCE_TOLERANCE}D AND type IN ('TRANSFER', 'CASH_IN')"
    ),
}

# Evaluation order of each rule set; the first matching rule is reported.
STRICT_RULES = tuple(REJECT_CONDITIONS.items())
_LENIENT_RULE_ORDER = (
    "MISSING_CRITICAL",
    "NON_POSITIVE_AMOUNT",
    "NEGATIVE_BALANCE",
    "SAME_SENDER_RECEIVER",
    "INVALID_TYPE",
)
LENIENT_RULES = tuple(
    (reason, REJECT_CONDITIONS[reason]) for reason in _LENIENT_RULE_ORDER
)

_STORAGE_TYPES = {
    **dict.fromkeys(MONEY_COLUMNS, MONEY_TYPE),
    **dict.fromkeys(FLAG_COLUMNS, "tinyint"),
}


def nullify_non_finite(payments: DataFrame) -> DataFrame:
    """Replace NaN and infinite values in the money columns with null."""
    return payments.withColumns({name: finite_or_null(name) for name in MONEY_COLUMNS})


def normalize(payments: DataFrame, all_white_space: bool = False) -> DataFrame:
    """Trim text columns, upper-case ``type``, default ``isflaggedfraud`` to 0 and nullify non-finite money values.

    Only plain spaces are trimmed unless ``all_white_space`` is set. Other columns pass through.
    """
    trim = strip_white_space if all_white_space else F.trim
    return nullify_non_finite(payments).withColumns(
        {
            "type": upper(trim("type")),
            "nameorig": trim("nameorig"),
            "namedest": trim("namedest"),
            "isflaggedfraud": expr("coalesce(isflaggedfraud, 0)"),
        }
    )


def normalize_and_deduplicate(raw_df: DataFrame) -> DataFrame:
    """Normalise before deduplicating, so that rows differing only in formatting count as duplicates."""
    return normalize(raw_df.selectExpr(*PAYMENT_COLUMNS)).distinct()


def drop_exact_duplicates(raw_df: DataFrame) -> DataFrame:
    """Drop exact duplicates only; rows that differ in case or padding remain distinct."""
    return nullify_non_finite(raw_df.selectExpr(*PAYMENT_COLUMNS)).distinct()


def with_reject_reason(
    normalized_df: DataFrame, rules: Sequence[Rule] = STRICT_RULES
) -> DataFrame:
    """Add ``reject_reason``: the first rule that a payment violates, or null if it is valid."""
    return normalized_df.withColumn("reject_reason", label_by_first_match(rules))


def validate(raw_df: DataFrame) -> DataFrame:
    """Return each distinct normalised payment with its strict ``reject_reason`` and ``source_hash``."""
    return with_reject_reason(normalize_and_deduplicate(raw_df)).withColumn(
        "source_hash", source_hash()
    )


def validate_without_dedup(raw_df: DataFrame) -> DataFrame:
    """Validate and hash every row as ``validate`` does, but keep duplicates and extra columns."""
    return with_reject_reason(normalize(raw_df)).withColumn(
        "source_hash", source_hash()
    )


def validate_leniently(raw_df: DataFrame) -> DataFrame:
    """Validate payments against the lenient rules.

    Rows that differ only in formatting are kept, so the positional ``source_hash`` may not be unique.
    """
    normalized_df = normalize(drop_exact_duplicates(raw_df), all_white_space=True)
    return with_reject_reason(normalized_df, LENIENT_RULES).withColumn(
        "source_hash", positional_hash()
    )


def select_accepted(validated_df: DataFrame, wide_balances: bool = False) -> DataFrame:
    """Return the accepted payments, with money cast to two decimal places. An overflow fails the job.

    The lenient rules allow arbitrarily large balances; ``wide_balances`` stores them with a precision of 38.
    Spark pushes the filter below the deduplication, so staging the accepted and the rejected rows
    separately still shuffles each row once.
    """
    casts = {
        name: cast_or_fail(name, data_type)
        for name, data_type in _STORAGE_TYPES.items()
    }
    if wide_balances:
        casts |= {name: cast_or_fail(name, "decimal(38,2)") for name in BALANCE_COLUMNS}
    return validated_df.filter("reject_reason IS NULL").select(
        *_build_storage_columns(casts), "source_hash"
    )


def select_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rejected payments and their reason, with money cast to two decimal places. Overflows become null."""
    casts = {
        name: f"try_cast({name} AS {data_type})"
        for name, data_type in _STORAGE_TYPES.items()
    }
    return validated_df.filter("reject_reason IS NOT NULL").select(
        *_build_storage_columns(casts), "reject_reason", "source_hash"
    )


def _build_storage_columns(casts: dict[str, Column | str]) -> list[Column]:
    return alias_columns(**{name: casts.get(name, name) for name in PAYMENT_COLUMNS})
