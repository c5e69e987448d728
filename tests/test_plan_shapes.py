"""Regression tests for the physical plan properties that let queries scale."""

import re

import pytest

from ledgerloom.operators import cleaning, modeling
from ledgerloom.queries.catalog import get_all_queries
from tests.support import get_executed_plan

QUERIES = get_all_queries()


@pytest.mark.parametrize(
    "name",
    [
        "pareto_ranking",
        "risk_watchlist",
        "dormant_customers",
        "balance_breaks",
        "merchant_concentration",
    ],
)
def test_rankings_are_range_partitioned(spark, data_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, data_dir))
    assert re.search(r"Exchange \w+\(.*_task#\d+\), 8\)", plan)
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|EvalPython", plan)


@pytest.mark.parametrize(
    ("name", "column", "descending"),
    [
        ("pareto_ranking", "value_rank", False),
        ("risk_watchlist", "composite_risk_score", True),
        ("monthly_trends", "month_start", False),
        ("segment_contribution", "value_rank", False),
        ("dormant_analysis", "dormant_customers", True),
    ],
)
def test_reports_are_sorted(spark, data_dir, name, column, descending):
    values = [row[column] for row in QUERIES[name](spark, data_dir).collect()]
    assert values == sorted(values, reverse=descending)


def test_rfm_scoring_does_not_shuffle_mart(spark, data_dir):
    assert "Exchange" not in get_executed_plan(QUERIES["rfm_scores"](spark, data_dir))


def test_rejected_rows_are_filtered_before_single_shuffle(inputs):
    plan = get_executed_plan(
        modeling.build_payment_facts(
            cleaning.select_accepted(cleaning.validate(inputs.raw))
        )
    )
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("- Filter")


def test_monthly_trends_prunes_unused_columns(spark, data_dir):
    plan = get_executed_plan(QUERIES["monthly_trends"](spark, data_dir))
    assert "ReadSchema: struct<step:int,amount:decimal(18,2),isfraud:tinyint>" in plan
