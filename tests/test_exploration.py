"""Test chart data edge cases and exploration of exports with different schemas."""

import numpy as np
import pytest

from ledgerloom.operators import exploration
from ledgerloom.plans.exporting import Exploration
from ledgerloom.sources.exports import MissingColumnError
from ledgerloom.sources.warehouse import TableNotFoundError
from tests.support import collect_sorted_rows, table


def test_histogram_bins_are_left_closed_and_last_bin_includes_maximum():
    values_df = table("value int", [(0,), (1,), (1,), (3,), (None,)])
    histogram_df = exploration.histogram(values_df, "value", cap=None, bins=3)
    assert collect_sorted_rows(histogram_df) == [
        (1, 0, 1, 1),
        (2, 1, 2, 2),
        (3, 2, 3, 1),
    ]


def test_histogram_of_constant_column_uses_unit_range():
    histogram_df = exploration.histogram(
        table("value int", [(7,)] * 5), "value", bins=2
    )
    assert collect_sorted_rows(histogram_df) == [(1, 6.5, 7, 0), (2, 7, 7.5, 5)]


def test_correlation_with_constant_column_is_null():
    df = table(
        "a int, b double, c int",
        [(1, 0.1, 6), (2, 0.1, 4), (3, 0.1, 2), (4, 0.1, None)],
    )
    matrix_df = exploration.compute_correlation_matrix(df, ("a", "b", "c"))
    assert collect_sorted_rows(matrix_df) == [
        ("a", 1, None, -1),
        ("b", None, None, None),
        ("c", -1, None, 1),
    ]


def test_sample_has_exact_size_and_is_uniform_and_independent_of_partitioning(spark):
    def draw_sample(num_partitions):
        ids_df = spark.range(60_000, numPartitions=num_partitions)
        features_df = ids_df.selectExpr(
            "string(id) AS customer_id", "id AS frequency", "id AS monetary"
        )
        return [
            value
            for (value,) in collect_sorted_rows(
                exploration.sample_customers(features_df, size=30_000), "frequency"
            )
        ]

    sample = draw_sample(3)
    assert sample == draw_sample(11) and len(set(sample)) == 30_000
    assert np.abs(np.array(sample) / 60_000 - np.linspace(0, 1, 30_000)).max() < 0.01


@pytest.fixture
def exports(tmp_path):
    features_csv = "customer_id,recency_days,frequency,monetary,txns_30d\na,91,1,30.0,0\nb,0,2,10.0,2\n"
    (tmp_path / "mart_customer_features.csv").write_text(features_csv)
    segments_csv = (
        "risk_band,customer_id,segment_label\nLOW,a,DORMANT\nHIGH,b,HIGH_RISK\n"
    )
    (tmp_path / "mart_customer_segments.csv").write_text(segments_csv)
    return tmp_path


def test_prefers_staging_export_and_fills_missing_monetary(spark, exports):
    (exports / "staging_transactions.csv").write_text(
        "isFraud,type,amount\n1.0,DEBIT,5\n0.0,DEBIT,15\n"
    )
    (exports / "fact_transaction.csv").write_text(
        "isFraud,transaction_type,amount\n0,DEBIT,5\n"
    )
    metrics_df = Exploration.of_exports(spark, str(exports)).headline_figures()
    assert collect_sorted_rows(metrics_df) == [
        ("staging", 2, 2, 75, 50, 50, 0, 50, "DORMANT", 50, 75)
    ]


@pytest.mark.parametrize(
    ("header", "missing"),
    [("amount,isFraud", "transaction_type"), ("amount,transaction_type", "isfraud")],
)
def test_missing_type_or_fraud_label_column_raises(spark, exports, header, missing):
    (exports / "fact_transaction.csv").write_text(f"{header}\n1,1\n")
    with pytest.raises(MissingColumnError, match=missing):
        Exploration.of_exports(spark, str(exports))


def test_missing_payment_export_raises(spark, exports):
    with pytest.raises(
        TableNotFoundError, match="staging_transactions or fact_transaction"
    ):
        Exploration.of_exports(spark, str(exports))
