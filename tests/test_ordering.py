"""Compare distributed ranking with an in-memory Python sort."""

from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from ledgerloom.operators.ordering import (
    Ordering,
    RunningSum,
    rank_quantile_ends,
    row_number,
    tile_ends,
)
from tests.support import collect_sorted_rows, table

SCHEMA = "team string, score int, id int"
# The last two teams sort differently by UTF-16 code unit than by byte.
TEAMS = ["", "a", "B", "é", "\N{HALFWIDTH WHITE CIRCLE}", "😀"]

few_examples = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
team_score_lists = st.lists(
    st.tuples(st.sampled_from(TEAMS), st.integers(-3, 3)), min_size=40, max_size=200
)


def add_row_ids(pairs):
    return [(team, score, row_id) for row_id, (team, score) in enumerate(pairs)]


@few_examples
@given(team_score_lists)
@example([])
@example([("a", 1)])
@example([("a", 1)] * 300)
def test_running_sums_and_lag_match_reference(pairs):
    rows = add_row_ids(pairs)
    ordering = Ordering(table(SCHEMA, rows), ["team", "-score", "id"], len(rows))
    expected_sums = []
    expected_lags = []
    total = 0
    team_totals = Counter()
    previous_id = None
    for position, (team, score, row_id) in enumerate(
        sorted(rows, key=lambda row: (row[0], -row[1], row[2])), start=1
    ):
        total += score
        team_totals[team] += score
        expected_sums.append((row_id, position, total, team_totals[team]))
        expected_lags.append((row_id, previous_id))
        previous_id = row_id
    sums_df = ordering.running_sums(
        place=row_number(),
        total=RunningSum("score"),
        in_team=RunningSum("score", within=1),
    )
    assert collect_sorted_rows(sums_df, "id", "place", "total", "in_team") == sorted(
        expected_sums
    )
    assert collect_sorted_rows(
        ordering.with_previous("before", "id"), "id", "before"
    ) == sorted(expected_lags)


@few_examples
@given(team_score_lists)
@example([])
@example([("a", 1)] * 300)
def test_keys_at_handles_duplicate_keys(pairs):
    ordering = Ordering(
        table(SCHEMA, add_row_ids(pairs)), ["score", "team"], len(pairs)
    )
    sorted_keys = sorted((score, team) for team, score in pairs)
    positions = [0, *range(1, len(pairs), 17), len(pairs), len(pairs) + 1]
    assert ordering.keys_at(positions) == {
        pos: sorted_keys[pos - 1] for pos in positions if 1 <= pos <= len(pairs)
    }


@pytest.mark.parametrize(
    ("rows", "cut", "groups"),
    [
        (7, tile_ends, [1, 1, 2, 2, 3, 4, 5]),
        (3, tile_ends, [1, 2, 3]),
        (7, rank_quantile_ends, [1, 1, 2, 3, 4, 5, 5]),
        (2, rank_quantile_ends, [1, 5]),
        (1, rank_quantile_ends, [1]),
    ],
)
def test_quintile_assignment(spark, rows, cut, groups):
    df = spark.range(rows)
    assert [
        row[0]
        for row in df.select(Ordering(df, ["id"]).group_number(cut(rows, 5))).collect()
    ] == groups


def test_quantile_interpolates_exactly(spark):
    assert Ordering(spark.range(1, 101), ["id"]).quantile(Decimal("0.95")) == Decimal(
        "95.05"
    )
    assert Ordering(spark.range(7, 8), ["id"]).quantile(Decimal("0.95")) == 7
    assert Ordering(spark.range(0), ["id"]).quantile(Decimal("0.95")) is None


def test_skewed_sort_key_is_spread_across_range_partitions(spark):
    skewed_df = spark.range(1_000_000).selectExpr(
        "id", "if(id < 900000, 1, id) AS value"
    )
    range_sizes = [
        row["count"]
        for row in Ordering(skewed_df, ["value", "id"])
        .ranged.groupBy("_range")
        .count()
        .collect()
    ]
    assert sum(range_sizes) == 1_000_000
    assert max(range_sizes) < 30_000
