"""The customer feature mart: recency, frequency, monetary value, risk ratios, velocity and net flow.

Features are built in two steps. ``aggregate_legs`` reduces payment legs to mergeable aggregates, and
``derive_features`` divides and rounds them once. Backfills and incremental updates work on the aggregates.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from decimal import ROUND_CEILING, Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerloom.functions.dates import step_to_date
from ledgerloom.functions.numeric import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    divide_by_count,
    safe_divide,
)
from ledgerloom.operators.activity import get_last_step, explode_payment_legs
from ledgerloom.operators.frames import alias_columns
from ledgerloom.operators.ordering import Ordering, tile_ends
from ledgerloom.operators.sampling import Sample, sample_and_aggregate
from ledgerloom.session import run_concurrently

# Trailing window lookback in days from the as-of date, inclusive at both ends.
SHORT_WINDOW_DAYS = 7
LONG_WINDOW_DAYS = 30

# The high-value threshold is the start of tile 95 of ntile(100) or, alternatively, the 95th percentile.
HIGH_VALUE_TILE = 95
HIGH_VALUE_QUANTILE = Decimal("0.95")

# Fact table columns required to compute the features.
FEATURE_INPUTS = (
    "step",
    "amount",
    "isfraud",
    "origin_account_id",
    "destination_account_id",
)

# Additive per-leg measures that depend on neither the as-of date nor the high-value threshold.
LEG_MEASURES = {
    "frequency": "1L",
    "monetary": "amount",
    "fraud_sum": "bigint(isfraud)",
    "merchant_legs": "if(counterparty_type = 'MERCHANT', 1L, 0L)",
    "net_flow": "if(direction = 'IN', amount, -amount)",
}
# Predicates for the leg counts that depend on the as-of date or the high-value threshold.
BASIS_COUNTS = {
    "high_value_legs": "amount >= high_value",
    "txns_7d": f"as_of_step - step <= {SHORT_WINDOW_DAYS}",
    "txns_30d": f"as_of_step - step <= {LONG_WINDOW_DAYS}",
}

Threshold = Callable[[Ordering], Decimal | None]


def get_high_value_position(payment_count: int) -> int:
    """Return the 1-based position at which the high-value tile starts among ``payment_count`` ascending amounts."""
    return tile_ends(payment_count, 100)[HIGH_VALUE_TILE - 2] + 1


def tile_threshold(amounts: Ordering) -> Decimal | None:
    """Return the smallest amount in the high-value tile, about the 94th percentile. Requires at least 95 payments."""
    return amounts.value_at(get_high_value_position(amounts.rows))


def quantile_threshold(amounts: Ordering) -> Decimal | None:
    """Return the interpolated 95th percentile of the amounts."""
    return amounts.quantile(HIGH_VALUE_QUANTILE)


@dataclass(frozen=True)
class Basis:
    """Reference values for all customers: the as-of step (from the data, not the clock) and high-value threshold."""

    as_of_step: int | None
    high_value: Decimal | None

    @classmethod
    def of(
        cls, payments: DataFrame, threshold_fn: Threshold = tile_threshold
    ) -> "Basis":
        """Compute the basis from all payments, including those with unknown accounts."""
        row_count, last_step = payments.selectExpr("count(*)", "max(step)").first()
        return cls(last_step, threshold_fn(Ordering(payments, ["amount"], row_count)))

    @classmethod
    def from_notes(cls, notes: Mapping) -> "Basis":
        """Deserialise a basis from the output of ``as_notes``."""
        return cls(
            notes["as_of_step"],
            None if notes["high_value"] is None else Decimal(notes["high_value"]),
        )

    def as_notes(self) -> dict:
        """Serialise the basis to a JSON-compatible dict without losing precision."""
        return {
            "as_of_step": self.as_of_step,
            "high_value": None if self.high_value is None else str(self.high_value),
        }

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the basis as the literal columns ``as_of_step`` and ``high_value``."""
        high_value = lit(self.first_high_cent).cast(MONEY_TYPE)
        return df.withColumns(
            {"as_of_step": lit(self.as_of_step).cast("int"), "high_value": high_value}
        )

    @property
    def first_high_cent(self) -> Decimal | None:
        """The threshold rounded up to a whole cent. Amounts are whole cents, so it selects the same payments."""
        return (
            None
            if self.high_value is None
            else self.high_value.quantize(Decimal("0.01"), ROUND_CEILING)
        )


def high_value_thresholds(payments: DataFrame) -> DataFrame:
    """Return the payment count, both high-value thresholds and the as-of date as one row."""
    amounts = Ordering(payments, ["amount"])
    return payments.agg(
        *alias_columns(
            txn_count="count(*)",
            tile_threshold=lit(tile_threshold(amounts)).cast(MONEY_TYPE),
            quantile_threshold=lit(quantile_threshold(amounts)).cast("decimal(20,4)"),
            as_of_date=step_to_date("max(step)"),
        )
    )


def measured_legs(
    payments: DataFrame, accounts: DataFrame, sample: Sample | None = None
) -> DataFrame:
    """Return each leg's customer, step and amount, with its ``LEG_MEASURES``."""
    legs = explode_payment_legs(
        payments, accounts, "step", "amount", "isfraud", sample=sample
    )
    return legs.select("customer_id", "step", "amount", *alias_columns(**LEG_MEASURES))


def aggregate_legs(legs: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate leg measures per customer. ``legs`` must include the basis columns.

    Map-side partial aggregation reduces hot customer keys before the shuffle.
    """
    return legs.groupBy("customer_id", *extra_keys).agg(
        *alias_columns(
            last_step="max(step)",
            **{name: f"sum({name})" for name in LEG_MEASURES},
            **{
                name: f"sum(if({condition}, frequency, 0))"
                for name, condition in BASIS_COUNTS.items()
            },
        )
    )


def derive_features(aggregates: DataFrame) -> DataFrame:
    """Derive the feature mart columns from customer aggregates, which must include ``as_of_step``."""
    return aggregates.select(
        "customer_id",
        *alias_columns(
            recency_days="as_of_step - last_step",
            frequency="frequency",
            monetary=f"CAST(monetary AS {MONEY_TOTAL_TYPE})",
            avg_txn_amount=safe_divide("monetary", "frequency", precision=18, scale=2),
            fraud_rate=divide_by_count("fraud_sum", "frequency"),
            high_value_ratio=divide_by_count("high_value_legs", "frequency"),
            merchant_exposure_ratio=divide_by_count("merchant_legs", "frequency"),
            txns_7d="txns_7d",
            txns_30d="txns_30d",
            velocity_7d_30d_ratio=divide_by_count("txns_7d", "txns_30d"),
            net_flow=f"CAST(net_flow AS {MONEY_TOTAL_TYPE})",
            as_of_date=step_to_date("as_of_step"),
        ),
    )


def build_customer_features(
    payments: DataFrame, accounts: DataFrame, threshold_fn: Threshold = tile_threshold
) -> DataFrame:
    """Build one feature row per customer. Payments count for both parties, so ``monetary`` sums to twice the volume.

    The payments are scanned four times: once for their totals and a sample, twice for the threshold, once to join.
    """
    sample, totals = sample_and_aggregate(
        payments.select(*FEATURE_INPUTS), last_step="max(step)"
    )
    high_value, legs = run_concurrently(
        payments.sparkSession,
        partial(threshold_fn, Ordering(payments, ["amount"], totals["rows"], sample)),
        partial(measured_legs, payments, accounts, sample),
    )
    return _compute_features(Basis(totals["last_step"], high_value), legs)


def build_activity_features(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build all features except ``high_value_ratio``, avoiding the cost of computing its threshold."""
    basis = Basis(get_last_step(payments), high_value=None)
    return _compute_features(basis, measured_legs(payments, accounts)).drop(
        "high_value_ratio"
    )


def _compute_features(basis: Basis, legs: DataFrame) -> DataFrame:
    return derive_features(basis.attach(aggregate_legs(basis.attach(legs))))
