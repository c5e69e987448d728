"""RFM (recency, frequency, monetary) scoring, customer segments, risk bands and dormancy buckets."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ledgerloom.functions.rules import label_by_first_match
from ledgerloom.operators.ordering import Ordering, rank_quantile_ends, tile_ends
from ledgerloom.session import run_concurrently

MAX_SCORE = 5

# A customer is dormant after more than this many days without a payment, regardless of segment.
DORMANCY_DAYS = 90
IS_DORMANT = f"recency_days > {DORMANCY_DAYS} AND txns_30d = 0"

# Business rules for each segment, evaluated in order against the rounded features. The first match applies.
SEGMENT_RULES = (
    ("HIGH_RISK", "fraud_rate >= 0.20"),
    ("DORMANT", IS_DORMANT),
    ("PREMIER", "least(r_score, f_score, m_score) >= 4 AND fraud_rate < 0.02"),
    ("MERCHANT_HEAVY", "merchant_exposure_ratio >= 0.70 AND frequency >= 10"),
    (
        "SURGING_HIGH_VALUE",
        "velocity_7d_30d_ratio >= 0.60 AND high_value_ratio >= 0.20",
    ),
    ("LOYAL_ACTIVE", "rfm_score_total >= 12"),
    ("GROWTH_POTENTIAL", "rfm_score_total >= 9"),
    ("MASS_MARKET", "rfm_score_total >= 6"),
)
DEFAULT_SEGMENT = "LOW_ENGAGEMENT"

# (risk band, minimum fraud rate, minimum high-value ratio). Meeting either threshold is sufficient.
RISK_BAND_THRESHOLDS = (("HIGH", "0.20", "0.50"), ("MEDIUM", "0.05", "0.20"))
DEFAULT_RISK_BAND = "LOW"

# The weight of each feature in the composite risk score.
RISK_WEIGHTS = {
    "fraud_rate": "0.50",
    "high_value_ratio": "0.20",
    "velocity_7d_30d_ratio": "0.20",
    "merchant_exposure_ratio": "0.10",
}

# (dormancy bucket, maximum days of inactivity, inclusive).
DORMANCY_BUCKETS = (
    ("NOT_DORMANT", DORMANCY_DAYS),
    ("DORMANT_91_180", 180),
    ("DORMANT_181_365", 365),
)
DEFAULT_DORMANCY_BUCKET = "DORMANT_365_PLUS"

RFM_MEASURES = ("recency_days", "frequency", "monetary")
# Sort keys used to assign quintiles in the default scoring.
TILE_MEASURES = ("recency_days", "-frequency", "-monetary")
SCORE_COLUMNS = ("r_score", "f_score", "m_score", "rfm_score_total")
SEGMENT_COLUMNS = (
    "customer_id",
    *RFM_MEASURES,
    *SCORE_COLUMNS,
    "fraud_rate",
    "avg_txn_amount",
    "high_value_ratio",
    "merchant_exposure_ratio",
    "txns_7d",
    "txns_30d",
    "velocity_7d_30d_ratio",
    "net_flow",
    "segment_label",
    "risk_band",
    "as_of_date",
)

Scoring = Callable[[DataFrame, int | None], DataFrame]


def tile_scores(features: DataFrame, rows: int | None = None) -> DataFrame:
    """Score materialized features by equal-sized quintiles. This is the default, kept for comparability.

    The frequency and monetary scores are inverted: the most recent customers get 5, but the most frequent
    and the highest-value customers get 1. Use ``quantile_scores`` if 5 should always be best.
    """
    recency, frequency, monetary = _assign_quintiles(
        features, TILE_MEASURES, tile_ends, rows
    )
    return with_rfm_scores(features, MAX_SCORE + 1 - recency, frequency, monetary)


def quantile_scores(features: DataFrame, rows: int | None = None) -> DataFrame:
    """Score materialized features by rank quantiles, so that 5 is best on all three measures."""
    recency, frequency, monetary = _assign_quintiles(
        features, ("recency_days", "frequency", "monetary"), rank_quantile_ends, rows
    )
    return with_rfm_scores(features, MAX_SCORE + 1 - recency, frequency, monetary)


def with_rfm_scores(
    features: DataFrame, r_score: Column, f_score: Column, m_score: Column
) -> DataFrame:
    """Add the three RFM score columns and their total."""
    scored_df = features.withColumns(
        {"r_score": r_score, "f_score": f_score, "m_score": m_score}
    )
    return scored_df.withColumn("rfm_score_total", expr("r_score + f_score + m_score"))


def segment_label() -> Column:
    """Return the segment label expression. Requires the RFM score columns."""
    return label_by_first_match(SEGMENT_RULES, DEFAULT_SEGMENT)


def risk_band() -> Column:
    """Return the risk band expression."""
    rules = (
        (band, f"fraud_rate >= {min_fraud} OR high_value_ratio >= {min_high_value}")
        for band, min_fraud, min_high_value in RISK_BAND_THRESHOLDS
    )
    return label_by_first_match(rules, DEFAULT_RISK_BAND)


def composite_risk_score() -> Column:
    """Return the exact, unrounded weighted sum of the risk features. A null velocity counts as 0."""
    return expr(
        " + ".join(
            f"{weight} * coalesce({feature}, 0.0)"
            for feature, weight in RISK_WEIGHTS.items()
        )
    )


def dormancy_bucket() -> Column:
    """Return an expression that buckets customers by days of inactivity."""
    return label_by_first_match(
        (
            (bucket, f"recency_days <= {max_days}")
            for bucket, max_days in DORMANCY_BUCKETS
        ),
        DEFAULT_DORMANCY_BUCKET,
    )


def build_customer_segments(
    features: DataFrame, scoring: Scoring = tile_scores, rows: int | None = None
) -> DataFrame:
    """Build the segment mart from materialized features. ``rows`` is their row count, if known."""
    labelled_df = scoring(features, rows).withColumns(
        {"segment_label": segment_label(), "risk_band": risk_band()}
    )
    return labelled_df.selectExpr(*SEGMENT_COLUMNS)


def _assign_quintiles(
    features: DataFrame,
    measures: Sequence[str],
    get_boundaries: Callable[[int, int], list[int]],
    rows: int | None,
) -> list[Column]:
    """Return a quintile number column for each measure, breaking ties by customer id.

    Only the four boundary rows are looked up. Every row is compared against them, which avoids a global sort.
    """
    rows = features.count() if rows is None else rows
    orderings = [
        Ordering(features, [measure, "customer_id"], rows) for measure in measures
    ]
    lookups = (
        partial(ordering.group_number, get_boundaries(rows, MAX_SCORE))
        for ordering in orderings
    )
    return run_concurrently(features.sparkSession, *lookups)
