"""Customer-level payment activity: each payment has an OUT leg for its sender and an IN leg for its receiver."""

from pyspark.sql import DataFrame

from ledgerloom.functions.dates import step_to_date
from ledgerloom.operators.frames import alias_columns
from ledgerloom.operators.sampling import Sample
from ledgerloom.operators.skew import SkewedKey

ROLES = ("origin", "destination")
PAYMENT_AGGREGATES = {
    "txn_count": "count(*)",
    "txn_value": "sum(amount)",
    "fraud_count": "count_if(isfraud = 1)",
}


def get_last_step(payments: DataFrame) -> int:
    """Return the latest step, which serves as the as-of date, or 0 if there are no payments."""
    return payments.selectExpr("coalesce(max(step), 0)").first()[0]


def split_by_time(payments: DataFrame, recent_days: int) -> tuple[DataFrame, DataFrame]:
    """Split payments into earlier history and the last ``recent_days`` days."""
    cutoff = get_last_step(payments) - recent_days
    return payments.filter(f"step <= {cutoff}"), payments.filter(f"step > {cutoff}")


def join_both_accounts(
    payments: DataFrame,
    account_attrs: DataFrame,
    *columns: str,
    how: str = "inner",
    sample: Sample | None = None,
) -> DataFrame:
    """Join ``columns`` of the payments to ``account_attrs`` on both accounts, prefixing the attributes by role."""
    joined = payments.selectExpr(*columns, *(f"{role}_account_id" for role in ROLES))
    for role in ROLES:
        prefixed = account_attrs.toDF(
            *(f"{role}_{name}" for name in account_attrs.columns)
        )
        joined = SkewedKey(payments, [f"{role}_account_id"], sample=sample).join(
            joined, prefixed, how
        )
    return joined


def join_account_holders(
    payments: DataFrame,
    accounts: DataFrame,
    *columns: str,
    how: str = "inner",
    sample: Sample | None = None,
) -> DataFrame:
    """Return ``columns`` with each side's customer ID and account type. By default both accounts must match."""
    holders = accounts.selectExpr("account_id", "customer_id", "account_type AS type")
    return join_both_accounts(payments, holders, *columns, how=how, sample=sample)


def explode_payment_legs(
    payments: DataFrame,
    accounts: DataFrame,
    *columns: str,
    sample: Sample | None = None,
) -> DataFrame:
    """Explode each payment with known accounts into two legs with ``columns``, joining the accounts once for both."""
    return join_account_holders(payments, accounts, *columns, sample=sample).selectExpr(
        """stack(2,
            origin_customer_id, 'OUT', destination_type,
            destination_customer_id, 'IN', origin_type
        ) AS (customer_id, direction, counterparty_type)""",
        *columns,
    )


def build_customer_activity(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return payment legs with ``txn_date``. Both have the full amount; direction depends on role, not payment type."""
    legs = explode_payment_legs(
        payments, accounts, "source_hash", "step", "amount", "isfraud"
    ).withColumn("txn_date", step_to_date())
    return legs.select(
        "customer_id",
        "source_hash",
        "txn_date",
        "amount",
        "isfraud",
        "direction",
        "counterparty_type",
    )


def aggregate_daily_activity(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate legs by customer and ``step``, so even high-volume customers have at most one row per day."""
    grouped_legs = explode_payment_legs(payments, accounts, "step", "amount").groupBy(
        "customer_id", "step"
    )
    return grouped_legs.agg(*alias_columns(txns="count(*)", amount="sum(amount)"))
