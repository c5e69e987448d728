"""Test that salted joins match unsalted joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgerloom.operators.skew import join_skewed
from ledgerloom.session import settings_applied
from tests.support import get_executed_plan, collect_sorted_rows, table


@pytest.fixture
def sides():
    skewed_rows = [
        ("hot" if n % 3 == 0 else None if n % 7 == 0 else f"k{n % 50}", n)
        for n in range(3000)
    ]
    lookup_rows = [
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        *((f"k{n}", n) for n in range(30, 70)),
    ]
    return table("key string, id int", skewed_rows), table(
        "key string, label int", lookup_rows
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(sides, how):
    skewed_df, lookup_df = sides
    salted_df = join_skewed(skewed_df, lookup_df, ["key"], how)
    assert "_slice" in get_executed_plan(
        salted_df
    ) and "Broadcast" not in get_executed_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("identical", [False, True])
def test_hot_key_is_distributed_across_partitions(spark, sides, identical):
    skewed_df, lookup_df = sides
    if identical:
        skewed_df = spark.range(3000, numPartitions=50).selectExpr(
            "if(id % 3 = 0, 'hot', string(id)) AS key"
        )
    with settings_applied(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_skewed(skewed_df, lookup_df, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        hot_key_counts = [
            row["count"]
            for row in joined_df.filter("key = 'hot'").groupBy("task").count().collect()
        ]
    assert max(hot_key_counts) < 0.4 * sum(hot_key_counts)


def test_lookup_within_broadcast_threshold_is_broadcast(sides):
    assert "BroadcastHashJoin" in get_executed_plan(join_skewed(*sides, ["key"]))


def test_rejects_join_types_incompatible_with_salting(sides):
    with pytest.raises(ValueError, match="full"):
        join_skewed(*sides, ["key"], "full")
