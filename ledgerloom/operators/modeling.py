"""Build the star schema: one customer and one account per party, and one fact row per staged payment."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, localtimestamp

from ledgerloom.functions.dates import STEP_PERIOD
from ledgerloom.functions.hashing import (
    ACCOUNT_PREFIX,
    CUSTOMER_PREFIX,
    derive_party_id,
)
from ledgerloom.functions.rules import label_by_first_match
from ledgerloom.operators.frames import alias_columns
from ledgerloom.operators.ordering import Ordering, row_number
from ledgerloom.schemas import BALANCE_COLUMNS, FLAG_COLUMNS

# Parties are classified by the first letter of their name. Unmatched parties are UNKNOWN.
CUSTOMER_TYPES = (
    ("RETAIL", "startswith(party, 'C')"),
    ("MERCHANT", "startswith(party, 'M')"),
)
ACCOUNT_TYPES = (
    ("CUSTOMER", "startswith(party, 'C')"),
    ("MERCHANT", "startswith(party, 'M')"),
)

# Shuffle by period before writing if the output files would otherwise average fewer rows than this.
_MIN_FILE_ROWS = 4_000


def extract_parties(staged_df: DataFrame) -> DataFrame:
    """Return each distinct sender or receiver name as ``party``, with its earliest step as ``open_step``."""
    party_steps = staged_df.selectExpr(
        "explode(array(nameorig, namedest)) AS party", "step"
    )
    return party_steps.groupBy("party").agg(F.min("step").alias("open_step"))


def build_customer_dimension(parties: DataFrame) -> DataFrame:
    """Build one customer row per party returned by ``extract_parties``."""
    return parties.select(
        *alias_columns(
            customer_id=derive_party_id(CUSTOMER_PREFIX, "party"),
            external_party_ref="party",
            customer_type=label_by_first_match(CUSTOMER_TYPES, "UNKNOWN"),
        )
    )


def build_account_dimension(parties: DataFrame) -> DataFrame:
    """Build one active account per party returned by ``extract_parties``, owned by the customer of the same name."""
    return parties.select(
        *alias_columns(
            account_id=derive_party_id(ACCOUNT_PREFIX, "party"),
            account_number="party",
            customer_id=derive_party_id(CUSTOMER_PREFIX, "party"),
            account_type=label_by_first_match(ACCOUNT_TYPES, "UNKNOWN"),
            account_status="'ACTIVE'",
            open_step="open_step",
        )
    )


def build_payment_facts(staged_df: DataFrame) -> DataFrame:
    """Replace the party names in staged payments with account IDs. IDs are hashes, so no join is needed."""
    return staged_df.select(
        "source_hash",
        "step",
        *alias_columns(
            transaction_type="type",
            amount="amount",
            origin_account_id=derive_party_id(ACCOUNT_PREFIX, "nameorig"),
            destination_account_id=derive_party_id(ACCOUNT_PREFIX, "namedest"),
        ),
        *BALANCE_COLUMNS,
        *FLAG_COLUMNS,
    )


def with_audit_columns(
    df: DataFrame, source_system: str | None = None, loaded_at: datetime | None = None
) -> DataFrame:
    """Add ``source_system``, if given, and ``created_at``, set to ``loaded_at`` or the current timestamp."""
    if source_system is not None:
        df = df.withColumn("source_system", lit(source_system))
    created_at = (
        localtimestamp()
        if loaded_at is None
        else lit(loaded_at.isoformat()).cast("timestamp_ntz")
    )
    return df.withColumn("created_at", created_at)


def with_surrogate_key(df: DataFrame, name: str, offset: int = 0) -> DataFrame:
    """Prepend a surrogate key column with values above ``offset``, without a shuffle. Keys are not consecutive.

    Keys depend on the partitioning, so call this as the last transformation before writing.
    """
    return df.selectExpr(
        f"monotonically_increasing_id() + {offset + 1}L AS {name}", "*"
    )


def with_sequential_key(
    payments: DataFrame, name: str, offset: int = 0, rows: int | None = None
) -> DataFrame:
    """Number materialized payments from ``offset`` + 1, ordered by step and hash so that keys are deterministic."""
    numbered = Ordering(payments, ["step", "source_hash"], rows).running_sums(
        **{name: row_number()}
    )
    return numbered.withColumn(name, col(name) + offset)


def last_key(table: DataFrame, name: str) -> int:
    """Return the largest key in use, or 0 for an empty table."""
    return table.agg(F.max(name)).first()[0] or 0


def repartition_by_period(payments: DataFrame, is_stored: bool = False) -> DataFrame:
    """Rebalance rows by period to avoid small files. Large periods are split across several tasks.

    If ``is_stored`` is true, scan the steps first and shuffle only if the write would produce small files.
    """
    if is_stored and _meets_min_file_rows(payments):
        return payments
    return (
        payments.withColumn("_period", expr(STEP_PERIOD))
        .hint("rebalance", "_period")
        .drop("_period")
    )


def _meets_min_file_rows(payments: DataFrame) -> bool:
    file_groups = payments.selectExpr(
        "spark_partition_id() AS task", f"{STEP_PERIOD} AS period"
    ).groupBy("task", "period")
    return (
        file_groups.count().selectExpr("coalesce(avg(count), 0)").first()[0]
        >= _MIN_FILE_ROWS
    )


def list_periods(payments: DataFrame) -> list[int]:
    """Return the sorted distinct payment periods. The date range bounds their number, so collecting is safe."""
    return sorted(
        period for (period,) in payments.select(expr(STEP_PERIOD)).distinct().collect()
    )


def convert_steps_to_days(payments: DataFrame, steps_per_day: int) -> DataFrame:
    """Convert ``step`` from a finer granularity to days, the unit that all downstream analysis assumes."""
    if steps_per_day == 1:
        return payments
    return payments.withColumn("step", floor(col("step") / steps_per_day).cast("int"))
