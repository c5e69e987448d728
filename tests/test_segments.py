"""Boundary tests for segments, risk bands, dormancy buckets and high-value thresholds."""

from decimal import Decimal

import pytest

from ledgerloom.operators.features import Basis, quantile_threshold
from ledgerloom.operators.segments import dormancy_bucket, risk_band, segment_label
from tests.support import make_fact, make_facts_df, table

SCORED_SCHEMA = """
    fraud_rate string, recency_days int, txns_30d int, r_score int, f_score int, m_score int,
    merchant_exposure_ratio string, frequency int, velocity_7d_30d_ratio string, high_value_ratio string
"""
BOUNDARY_CASES = [
    (("0.20", 200, 0, 1, 1, 1, "0", 5, None, "0"), "HIGH_RISK", "HIGH"),
    (("0.199999", 91, 0, 4, 4, 4, "0", 5, None, "0"), "DORMANT", "MEDIUM"),
    (("0.019999", 90, 0, 4, 4, 4, "1", 10, None, "0.50"), "PREMIER", "HIGH"),
    (("0.02", 0, 5, 4, 4, 4, "0", 50, "0.2", "0"), "LOYAL_ACTIVE", "LOW"),
    (("0", 0, 5, 5, 3, 3, "0.70", 10, "1", "0.20"), "MERCHANT_HEAVY", "MEDIUM"),
    (("0", 0, 5, 5, 3, 3, "0.70", 9, "0.60", "0.20"), "SURGING_HIGH_VALUE", "MEDIUM"),
    (("0", 60, 0, 3, 4, 4, "0", 5, None, "0.499999"), "GROWTH_POTENTIAL", "MEDIUM"),
    (("0.05", 0, 5, 3, 3, 3, "0.699999", 20, "1", "0"), "GROWTH_POTENTIAL", "MEDIUM"),
    (("0.049999", 0, 5, 2, 3, 3, "0", 20, "1", "0.199999"), "MASS_MARKET", "LOW"),
    (("0", 0, 5, 2, 2, 2, "0", 5, "0.599999", "0.20"), "MASS_MARKET", "MEDIUM"),
    (("0", 60, 0, 1, 2, 2, "0", 1, None, "0"), "LOW_ENGAGEMENT", "LOW"),
]


def test_segment_and_risk_band_boundaries():
    raw_df = table(SCORED_SCHEMA, [features for features, *_ in BOUNDARY_CASES])
    scored_df = raw_df.selectExpr(
        *(
            f"CAST({name} AS decimal(9,6)) AS {name}" if dtype == "string" else name
            for name, dtype in raw_df.dtypes
        ),
        "r_score + f_score + m_score AS rfm_score_total",
    )
    actual = scored_df.select(segment_label(), risk_band()).collect()
    assert list(map(list, actual)) == [labels for _, *labels in BOUNDARY_CASES]


def test_dormancy_bucket_boundaries():
    buckets_df = table(
        "recency_days int", [(days,) for days in (90, 91, 180, 181, 365, 366)]
    ).select(dormancy_bucket())
    expected = [
        "NOT_DORMANT",
        *["DORMANT_91_180"] * 2,
        *["DORMANT_181_365"] * 2,
        "DORMANT_365_PLUS",
    ]
    assert [row[0] for row in buckets_df.collect()] == expected


def make_facts_with_increasing_amounts(count):
    return make_facts_df(
        make_fact("a", "b", step=amount, amount=amount)
        for amount in range(1, count + 1)
    )


@pytest.mark.parametrize(
    ("count", "threshold"), [(94, None), (95, 95), (100, 95), (200, 189)]
)
def test_tile_threshold(count, threshold):
    assert Basis.of(make_facts_with_increasing_amounts(count)) == Basis(
        count, threshold
    )


def test_quantile_threshold():
    assert Basis.of(
        make_facts_with_increasing_amounts(100), quantile_threshold
    ).high_value == Decimal("95.05")
