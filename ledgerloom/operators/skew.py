"""Salted joins for skewed data, where a few hot keys, such as the busiest merchants, hold many of the rows."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from ledgerloom.operators.sampling import Sample
from ledgerloom.session import get_shuffle_partitions, get_slice_rows

# Any key outside the top 1,000 holds less than 0.1% of the rows, so it is joined unsalted.
_MAX_HOT_KEYS = 1_000
_MAX_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 50
_BYTES_PER_VALUE = 24


def can_broadcast(df: DataFrame, row_count: int | None = None) -> bool:
    """Check whether ``df`` fits the broadcast threshold, using ``row_count`` if given or else plan statistics."""
    size_bytes = (
        estimate_size_bytes(df)
        if row_count is None
        else row_count * len(df.columns) * _BYTES_PER_VALUE
    )
    return size_bytes <= get_broadcast_threshold(df.sparkSession)


def _can_hash_join(df: DataFrame) -> bool:
    """Check whether each shuffle partition of ``df`` fits the broadcast threshold, assuming unique keys."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(
        df.sparkSession
    ) * get_shuffle_partitions(df.sparkSession)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without executing it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


class SkewedKey:
    """A potentially skewed join key ``on`` of ``source``. Hot keys are detected lazily and cached.

    ``slice_size`` is the target number of rows per task for a single key. Lower it for joins with
    high fan-out. Pass a ``sample`` of the source to avoid scanning it for hot keys.
    """

    def __init__(
        self,
        source: DataFrame,
        on: Sequence[str],
        slice_size: int | None = None,
        sample: Sample | None = None,
    ):
        self._source = source
        self._sample = sample or Sample(source.select(*on))
        self._on = list(on)
        self._slice_size = slice_size

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        how: str = "inner",
        table_rows: int | None = None,
    ) -> DataFrame:
        """Join ``left``, which has the source's key distribution, to ``right``: inner, left, semi or anti.

        ``right`` is broadcast if it fits the threshold. Otherwise hot keys are salted, and only their rows
        in ``right`` are replicated for each salt value. The salt is a hash of the row's content and partition
        id, so it is deterministic across task retries and still distributes identical rows.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A salted join cannot be of type {how}")
        if can_broadcast(right, table_rows):
            return left.join(broadcast(right), self._on, how)
        if (
            self._slice_size is None
            and _can_hash_join(right)
            and not can_broadcast(left)
        ):
            right = right.hint("shuffle_hash")
        if self._slices is None:
            return left.join(right, self._on, how)
        salted_df = left.withColumn(
            "_slice", pmod(F.hash(spark_partition_id(), *left.columns), self._slices)
        )
        replicated_df = right.withColumn(
            "_slice", explode(sequence(lit(0), self._slices - 1))
        )
        return salted_df.join(replicated_df, [*self._on, "_slice"], how).drop("_slice")

    @cached_property
    def _slices(self) -> Column | None:
        """The number of salt buckets for each row's key, or None if no key needs salting."""
        if self._slice_size is None and can_broadcast(self._source):
            return None
        spark = self._source.sparkSession
        slice_size = self._slice_size or get_slice_rows(spark)
        fraction = min(1.0, _SAMPLES_PER_SLICE / slice_size)
        key_expr = f"xxhash64({', '.join(self._on)})"
        sampled_keys = self._sample.thinned(fraction).selectExpr(f"{key_expr} AS key")
        hot_keys = (
            sampled_keys.groupBy("key")
            .count()
            .filter(f"count > {2 * slice_size * fraction}")
        )
        salt_counts = {
            f"{key_hash}L": min(
                _MAX_SLICES_PER_TASK * get_shuffle_partitions(spark),
                math.ceil(count / fraction / slice_size),
            )
            for key_hash, count in hot_keys.orderBy(desc("count")).take(_MAX_HOT_KEYS)
        }
        if not salt_counts:
            return None
        map_entries = ", ".join(
            f"{key_hash}, {count}" for key_hash, count in salt_counts.items()
        )
        return expr(
            f"if({key_expr} IN ({', '.join(salt_counts)}), map({map_entries})[{key_expr}], 1)"
        )


def join_skewed(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a one-off ``SkewedKey`` join. ``left`` may be sampled first, so it should be cheap to read."""
    return SkewedKey(left, on).join(left, right, how)
