"""Helpers for aliasing columns and combining DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column or SQL expression to its keyword name, in order, for ``select`` and ``agg``."""
    return [
        expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in columns.items()
    ]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge one-row summaries with different columns into one row."""
    unioned_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    return unioned_df.selectExpr(
        *(f"max({name}) AS {name}" for name in unioned_df.columns)
    )
