"""Unique key, foreign key and domain checks. File storage enforces no constraints, so jobs validate before publishing."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerloom.functions.literals import quoted
from ledgerloom.functions.rules import sql_in
from ledgerloom.operators.frames import alias_columns, union_by_name
from ledgerloom.operators.skew import SkewedKey
from ledgerloom.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    FACTS,
    FEATURES,
    FLAG_COLUMNS,
    MONEY_COLUMNS,
    PAYMENT_COLUMNS,
    PAYMENT_TYPES,
    SEGMENTS,
    STAGING,
)
from ledgerloom.sources.scratch import MaterializedResult, checkpoint

# SQL hash function used to find candidate duplicate keys. Collisions affect performance, never correctness.
KEY_HASH_FUNCTION = "xxhash64"
# Maximum name length, in characters, that fits a conventional warehouse schema.
MAX_NAME_LENGTH = 64


class IntegrityError(ValueError):
    """Raised when rows about to be published violate a table constraint."""


class DomainRule(NamedTuple):
    """A single-column constraint; ``broken_when`` is the SQL predicate that matches violating rows."""

    column: str
    name: str
    broken_when: str


class ForeignKey(NamedTuple):
    """A foreign key constraint: every value in the child columns must exist in the parent column."""

    child: str
    columns: tuple[str, ...]
    parent: str
    parent_column: str


def not_null_rules(*columns: str) -> list[DomainRule]:
    """Build a not-null rule for each column."""
    return [DomainRule(column, "not_null", f"{column} IS NULL") for column in columns]


def allowed_values_rule(column: str, values: Sequence[str]) -> DomainRule:
    """Build a rule that restricts a column to the given string values."""
    return DomainRule(column, "allowed_values", f"NOT {sql_in(column, values)}")


def max_length_rule(column: str, max_length: int) -> DomainRule:
    """Build a rule that limits a string column to ``max_length`` characters."""
    return DomainRule(column, "max_length", f"length({column}) > {max_length}")


# Constraints that raw values must satisfy to load into a conventional warehouse schema unchanged.
RAW_DOMAIN_RULES = (
    *not_null_rules(*PAYMENT_COLUMNS),
    allowed_values_rule("type", PAYMENT_TYPES),
    max_length_rule("type", 20),
    max_length_rule("nameorig", MAX_NAME_LENGTH),
    max_length_rule("namedest", MAX_NAME_LENGTH),
    *(
        DomainRule(column, "in_range", f"isnan({column}) OR abs({column}) >= 1e16")
        for column in MONEY_COLUMNS
    ),
    *(
        DomainRule(column, "in_range", f"{column} NOT BETWEEN -128 AND 127")
        for column in FLAG_COLUMNS
    ),
)

UNIQUE_KEYS = {
    STAGING: ("source_hash",),
    CUSTOMERS: ("customer_id", "external_party_ref"),
    ACCOUNTS: ("account_id", "account_number"),
    FACTS: ("transaction_sk", "source_hash"),
    FEATURES: ("customer_id",),
    SEGMENTS: ("customer_id",),
}

# Rules for columns other than unique keys, which are always checked for nulls.
DOMAIN_RULES = {
    CUSTOMERS: (
        *not_null_rules("customer_type", "source_system", "created_at"),
        allowed_values_rule("customer_type", ("RETAIL", "MERCHANT", "UNKNOWN")),
    ),
    ACCOUNTS: (
        *not_null_rules("customer_id", "account_type", "account_status", "created_at"),
        allowed_values_rule("account_type", ("CUSTOMER", "MERCHANT", "UNKNOWN")),
        allowed_values_rule("account_status", ("ACTIVE", "INACTIVE")),
    ),
    FACTS: (
        *not_null_rules(
            "step",
            "transaction_type",
            "origin_account_id",
            "destination_account_id",
            "created_at",
        ),
        *not_null_rules(*MONEY_COLUMNS, *FLAG_COLUMNS),
        allowed_values_rule("transaction_type", PAYMENT_TYPES),
    ),
}

FOREIGN_KEYS = (
    ForeignKey(ACCOUNTS, ("customer_id",), CUSTOMERS, "customer_id"),
    ForeignKey(
        FACTS, ("origin_account_id", "destination_account_id"), ACCOUNTS, "account_id"
    ),
)


def find_duplicate_keys(
    df: DataFrame, table_name: str, keys: Sequence[str]
) -> DataFrame:
    """Return the duplicate values of each key column, with their row counts."""
    return union_by_name(
        df.groupBy(key)
        .count()
        .filter("count > 1")
        .selectExpr(
            f"{quoted(table_name)} AS table_name",
            f"{quoted(key)} AS key_column",
            f"string({key}) AS key_value",
            "count AS row_count",
        )
        for key in keys
    )


def find_orphan_keys(
    child_df: DataFrame, fk: ForeignKey, parent_df: DataFrame
) -> DataFrame:
    """Return key values missing from the parent, in one pass for all columns. Pre-aggregating avoids join skew."""
    stack_args = ", ".join(f"{quoted(column)}, {column}" for column in fk.columns)
    child_keys = child_df.selectExpr(
        f"stack({len(fk.columns)}, {stack_args}) AS (child_column, missing_key)"
    )
    counts = alias_columns(
        **{
            column: f"count_if(child_column = {quoted(column)})"
            for column in fk.columns
        }
    )
    parent_keys = parent_df.selectExpr(f"{fk.parent_column} AS missing_key")
    orphans = (
        child_keys.groupBy("missing_key")
        .agg(*counts)
        .join(parent_keys, "missing_key", "left_anti")
    )
    unpivoted = orphans.selectExpr(
        "missing_key",
        f"stack({len(fk.columns)}, {stack_args}) AS (child_column, child_rows)",
    )
    return unpivoted.filter("child_rows > 0").select(
        "child_column", "missing_key", "child_rows"
    )


def find_foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the orphan foreign keys across the three star schema tables."""
    return union_by_name(
        find_orphan_keys(tables[fk.child], fk, tables[fk.parent]) for fk in FOREIGN_KEYS
    )


def count_domain_violations(df: DataFrame, rules: Sequence[DomainRule]) -> DataFrame:
    """Count the rows that violate each rule, in one scan. Passing rules report 0."""
    count_exprs = (
        f"count_if({rule.broken_when}) AS rule_{index}"
        for index, rule in enumerate(rules)
    )
    counts = df.selectExpr("count(*) AS rows_checked", *count_exprs)
    stack_args = ", ".join(
        f"{quoted(rule.column)}, {quoted(rule.name)}, rule_{index}"
        for index, rule in enumerate(rules)
    )
    return counts.selectExpr(
        f"stack({len(rules)}, {stack_args}) AS (column_name, rule_name, violations)",
        "rows_checked",
    )


def enforce(
    tables: Mapping[str, DataFrame], references: Sequence[ForeignKey] = FOREIGN_KEYS
) -> None:
    """Validate the named warehouse tables against all their constraints; raise ``IntegrityError`` on any violation.

    A foreign key is checked only when both of its tables are given. Unique keys are first compared by a
    64-bit hash, which is much smaller to shuffle, and only values that share a hash are compared in full.
    """
    hashed_keys = {
        f"{name}.{key} is repeated or null": _with_key_hash(df, key)
        for name, df in tables.items()
        for key in UNIQUE_KEYS.get(name, ())
    }
    duplicate_hashes = (
        _find_duplicate_hashes(message, keys_df)
        for message, keys_df in hashed_keys.items()
    )
    candidates = checkpoint(
        union_by_name(
            [*duplicate_hashes, *_find_constraint_violations(tables, references)]
        )
    )
    if not candidates.rows:
        return
    confirmed = candidates.frame.filter("digest IS NULL").drop("digest")
    duplicates = (
        _confirm_duplicate_keys(message, keys_df, candidates)
        for message, keys_df in hashed_keys.items()
    )
    violations = (
        union_by_name([confirmed, *duplicates]).groupBy("problem").sum("rows").collect()
    )
    if violations:
        raise IntegrityError(
            "; ".join(
                f"{message} ({row_count} rows)"
                for message, row_count in sorted(violations)
            )
        )


def _with_key_hash(df: DataFrame, key: str) -> DataFrame:
    return df.selectExpr(
        f"{key} AS value",
        f"if({key} IS NULL, NULL, {KEY_HASH_FUNCTION}({key})) AS digest",
    )


def _find_duplicate_hashes(message: str, keys_df: DataFrame) -> DataFrame:
    duplicate_or_null = (
        keys_df.groupBy("digest").count().filter("count > 1 OR digest IS NULL")
    )
    return duplicate_or_null.selectExpr(
        f"{quoted(message)} AS problem", "count AS rows", "digest"
    )


def _confirm_duplicate_keys(
    message: str, keys_df: DataFrame, candidates: MaterializedResult
) -> DataFrame:
    hashes = candidates.frame.filter(col("problem") == message).select("digest")
    candidate_keys = SkewedKey(keys_df, ["digest"]).join(
        keys_df, hashes, "left_semi", candidates.rows
    )
    duplicates = candidate_keys.groupBy("value").count().filter("count > 1")
    return duplicates.selectExpr(f"{quoted(message)} AS problem", "count AS rows")


def _find_constraint_violations(
    tables: Mapping[str, DataFrame], references: Sequence[ForeignKey]
) -> Iterator[DataFrame]:
    def format_violations(
        df: DataFrame, message_expr: str, count_column: str
    ) -> DataFrame:
        return df.selectExpr(
            f"{message_expr} AS problem",
            f"{count_column} AS rows",
            "bigint(NULL) AS digest",
        )

    for name in tables.keys() & DOMAIN_RULES.keys():
        failed_rules = count_domain_violations(tables[name], DOMAIN_RULES[name]).filter(
            "violations > 0"
        )
        yield format_violations(
            failed_rules,
            f"concat('{name}.', column_name, ' breaks ', rule_name)",
            "violations",
        )
    for fk in references:
        if fk.child in tables and fk.parent in tables:
            orphans = find_orphan_keys(tables[fk.child], fk, tables[fk.parent])
            yield format_violations(
                orphans,
                f"concat('{fk.child}.', child_column, ' is not in {fk.parent}')",
                "child_rows",
            )
