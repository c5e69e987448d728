"""Exact global ranks, running sums, tiles and quantiles without a single-partition window.

Boundaries sampled from the sort key split the rows into ranges of roughly equal size. Each range
is sorted independently, and per-range totals supply the offset from preceding ranges. The sample
affects only load balancing, never results. The boundaries are literals in the query plan, so
every pass and every task retry assigns a row to the same range.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from decimal import Context, Decimal
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ledgerloom.functions.literals import array_literal
from ledgerloom.operators.sampling import Sample
from ledgerloom.session import get_shuffle_partitions, get_slice_rows

# Capping the range count bounds the data collected to the driver, regardless of table size.
MAX_RANGES = 16_384
# Sampled ranges vary in size, so each task needs several of them to balance the load.
_RANGES_PER_SLICE = 16
_SAMPLES_PER_RANGE = 6


@dataclass(frozen=True)
class RunningSum:
    """A cumulative sum of the non-null expression ``value``, partitioned by the first ``within`` sort keys."""

    value: str
    within: int = 0


def row_number(within: int = 0) -> RunningSum:
    """Return a running sum that numbers rows from 1."""
    return RunningSum("1L", within)


class Ordering:
    """A global ascending ordering of ``df`` by ``keys``.

    Keys are non-null SQL expressions; negate a numeric key to sort descending. When numbering rows, end
    the keys with a unique column: it breaks ties and lets a run of equal values span ranges.
    ``df`` is read three times, so pass a materialized table, with its count (``rows``) and a ``sample`` if available.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        rows: int | None = None,
        sample: Sample | None = None,
    ):
        self.rows = df.count() if rows is None else rows
        self._frame = df
        self._sample = sample or Sample(df)
        self._keys = list(keys)
        self._key = f"struct({', '.join(f'{key} AS k{index}' for index, key in enumerate(keys))})"

    @cached_property
    def ranged(self) -> DataFrame:
        """All rows with their range ID in ``_range``. Each range includes its upper boundary.

        This is a binary search unrolled into one projection per step, which Spark compiles. The final
        single-element explode prevents filters on ``_range`` from being pushed down through every step.
        """
        df = self._frame.selectExpr("*", f"{self._key} AS _key", "0 AS _range")
        for power in reversed(range(len(self._fences).bit_length())):
            midpoints = self._key_array(self._fences[2**power - 1 :: 2 ** (power + 1)])
            df = df.withColumn(
                "_range",
                expr(f"2 * _range + if(get({midpoints}, _range) < _key, 1, 0)"),
            )
        return df.selectExpr(
            "* EXCEPT (_key, _range)", "explode(array(_range)) AS _range"
        )

    def only_ranges(self, range_ids: Iterable[int]) -> DataFrame:
        """Return the rows in the given ranges, with ``_range``. A simple scan filter prunes most other rows."""
        selected_ids = sorted(set(range_ids))
        prefiltered = self.ranged.filter(
            " OR ".join(map(self._first_key_bounds, selected_ids))
        )
        return prefiltered.filter(
            f"array_contains({array_literal(selected_ids, 'int')}, _range)"
        )

    def running_sums(self, **sums: RunningSum) -> DataFrame:
        """Add the named running sums to every row, in one shuffle.

        The result is range-partitioned in key order, so sorting within partitions yields a global sort.
        """
        columns = []
        for (name, spec), offset in zip(
            sums.items(), self._carried(list(sums.values()))
        ):
            partition_by = ", ".join(["_task", "_range", *self._keys[: spec.within]])
            order_by = ", ".join(self._keys[spec.within :])
            window = f"PARTITION BY {partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
            columns.append(f"sum({spec.value}) OVER ({window}) + {offset} AS {name}")
        return self._dealt(self.ranged, "_range").selectExpr(
            "* EXCEPT (_task, _range)", *columns
        )

    def with_previous(self, name: str, value: str) -> DataFrame:
        """Add the previous row's ``value`` (a global lag), in one shuffle. Keys must be unique.

        Each boundary is an actual row and the last in its range. It is replicated into the next
        range so that the lag is also available for that range's first row.
        """
        target_ranges = f"if({self._key} = {self._fence_at('_range')}, array(_range, _range + 1), array(_range))"
        lag_expr = f"lag({value}) OVER (PARTITION BY _task, _visited ORDER BY {', '.join(self._keys)})"
        return (
            self._dealt(
                self.ranged.selectExpr("*", f"explode({target_ranges}) AS _visited"),
                "_visited",
            )
            .selectExpr("*", f"{lag_expr} AS {name}")
            .filter("_visited = _range")
            .drop("_task", "_visited", "_range")
        )

    def keys_at(self, positions: Iterable[int]) -> dict[int, tuple]:
        """Return the sort keys at a small number of 1-based positions. Duplicate keys are allowed.

        Only the ranges containing these positions are shuffled, excluding rows equal to the upper boundary.
        A hot key is always a boundary, and any position not found below the boundary must have that key.
        """
        valid_positions = sorted(
            {position for position in positions if 1 <= position <= self.rows}
        )
        if not valid_positions:
            return {}
        range_offsets = array_literal([0, *self._range_ends], "bigint")
        range_ids = {
            position: bisect_left(self._range_ends, position)
            for position in valid_positions
        }
        row_number_expr = (
            f"row_number() OVER (PARTITION BY _range ORDER BY {', '.join(self._keys)})"
        )
        numbered = (
            self.only_ranges(range_ids.values())
            .filter(f"{self._key} IS DISTINCT FROM {self._fence_at('_range')}")
            .selectExpr(
                f"{range_offsets}[_range] + {row_number_expr} AS position", self._key
            )
            .filter(
                f"array_contains({array_literal(valid_positions, 'bigint')}, position)"
            )
        )
        found_keys = {position: tuple(key) for position, key in numbered.collect()}
        return {
            position: found_keys.get(position) or self._fences[range_id]
            for position, range_id in range_ids.items()
        }

    def group_number(self, group_ends: Sequence[int]) -> Column:
        """Return each row's 1-based group number, given the end position of every group but the last.

        The expression compares the row's key with a few literals, so the full table is never shuffled.
        """
        keys = self.keys_at(end for end in group_ends if end < self.rows)
        first_group = 1 + sum(end < 1 for end in group_ends)
        indicators = (
            f"int({self._key} > {self._key_array([keys[end]])}[0])"
            for end in group_ends
            if end in keys
        )
        return expr(" + ".join([str(first_group), *indicators]))

    def group_number_within(
        self, section: str, group_ends: Sequence[Sequence[int]]
    ) -> Column:
        """Number groups from 1 within each section of the ordering. ``section`` is a row's index into ``group_ends``."""
        keys = self.keys_at(end for ends in group_ends for end in ends)
        cutoffs = (
            [
                {f"k{index}": value for index, value in enumerate(keys[end])}
                for end in ends
            ]
            for ends in group_ends
        )
        cutoffs_literal = array_literal(
            cutoffs, f"array<{self._only_keys.dtypes[0][1]}>"
        )
        return expr(
            f"1 + size(filter({cutoffs_literal}[{section}], cut -> {self._key} > cut))"
        )

    def is_leading(self, count: int) -> Column:
        """Return a boolean column marking the first ``count`` rows. Scales to any ``count``."""
        return self.group_number([count]) == 1

    def value_at(self, position: int) -> Decimal | int | None:
        """Return the first sort key at a 1-based position, or None if the position is out of range."""
        return self.keys_at([position]).get(position, (None,))[0]

    def quantile(self, fraction: Decimal) -> Decimal | None:
        """Return an exact, linearly interpolated quantile of the first sort key, or None for an empty table."""
        if self.rows == 0:
            return None
        index, weight = divmod(fraction * (self.rows - 1), 1)
        lower = int(index) + 1
        upper = min(int(index) + 2, self.rows)
        keys = self.keys_at([lower, upper])
        context = Context(prec=76)
        return context.fma(
            context.subtract(keys[upper][0], keys[lower][0]), weight, keys[lower][0]
        )

    @cached_property
    def _fences(self) -> list[tuple]:
        num_slices = math.ceil(self.rows / get_slice_rows(self._frame.sparkSession))
        num_ranges = min(MAX_RANGES, _RANGES_PER_SLICE * num_slices)
        fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(1, self.rows))
        sample = sorted(
            tuple(row[0])
            for row in self._sample.thinned(fraction).selectExpr(self._key).collect()
        )
        return (
            sorted(
                {
                    sample[len(sample) * index // num_ranges]
                    for index in range(1, num_ranges)
                }
            )
            if sample
            else []
        )

    @cached_property
    def _range_ends(self) -> list[int]:
        """The position of the last row in each range that has an upper boundary."""
        return list(
            accumulate(
                row_count for (row_count,) in self._range_totals(["count(*)"])[0]
            )
        )

    @cached_property
    def _only_keys(self) -> DataFrame:
        return self._frame.selectExpr(self._key)

    def _dealt(self, df: DataFrame, range_column: str) -> DataFrame:
        """Distribute consecutive ranges evenly across partitions, adding the partition ID as ``_task``."""
        num_ranges = len(self._fences) + 1
        num_partitions = min(num_ranges, get_shuffle_partitions(df.sparkSession))
        assigned = df.selectExpr(
            "*", f"int({range_column} * {num_partitions}L div {num_ranges}) AS _task"
        )
        return assigned.repartitionById(num_partitions, "_task")

    def _key_array(self, keys: Sequence[tuple]) -> str:
        structs = (
            {f"k{index}": value for index, value in enumerate(key)} for key in keys
        )
        return array_literal(structs, self._only_keys.dtypes[0][1])

    def _fence_at(self, index: str) -> str:
        return f"get({self._key_array(self._fences)}, {index})"

    def _first_key_bounds(self, range_id: int) -> str:
        """Build a SQL predicate testing whether a row's first key lies within a range's boundaries."""
        bounds = (
            f"{self._keys[0]} {comparison} {self._key_array([self._fences[boundary_index]])}[0].k0"
            for comparison, boundary_index in ((">=", range_id - 1), ("<=", range_id))
            if 0 <= boundary_index < len(self._fences)
        )
        return " AND ".join(bounds) or "true"

    def _shares_keys(self, boundary: str, num_keys: int) -> str:
        """Build a SQL predicate testing whether a row matches a boundary on the first ``num_keys`` keys."""
        return (
            " AND ".join(
                f"{key} = {boundary}.k{index}"
                for index, key in enumerate(self._keys[:num_keys])
            )
            or "true"
        )

    def _range_totals(self, aggregates: Sequence[str]) -> tuple[list[list], list[str]]:
        """Return the aggregates for each range that has an upper boundary, in order, and their data types."""
        totals = self.ranged.groupBy("_range").agg(
            *(expr(f"{sql} AS total_{n}") for n, sql in enumerate(aggregates))
        )
        by_range = {index: values for index, *values in totals.collect()}
        return [by_range[index] for index in range(len(self._fences))], [
            data_type for _, data_type in totals.dtypes[1:]
        ]

    def _carried(self, sums: Sequence[RunningSum]) -> list[str]:
        """Build a SQL expression for the offset that preceding ranges contribute to each running sum.

        Only the group containing a range's upper boundary can span into the next, so one offset per range suffices.
        """
        upper_bound = self._fence_at("_range")
        lower_bound = self._fence_at("_range - 1")
        last_group_totals, data_types = self._range_totals(
            [
                f"sum({spec.value}) FILTER (WHERE {self._shares_keys(upper_bound, spec.within)})"
                for spec in sums
            ]
        )
        expressions = []
        for index, (spec, data_type) in enumerate(zip(sums, data_types)):
            offsets, previous_group = [0], None
            for boundary, totals in zip(self._fences, last_group_totals):
                group = boundary[: spec.within]
                offsets.append(
                    totals[index] + (offsets[-1] if group == previous_group else 0)
                )
                previous_group = group
            continues_group = self._shares_keys(lower_bound, spec.within)
            expressions.append(
                f"if({continues_group}, {array_literal(offsets, data_type)}[_range], 0)"
            )
        return expressions


def tile_ends(rows: int, tiles: int) -> list[int]:
    """Return the end position of every tile but the last. As in NTILE, sizes differ by at most one, larger first."""
    size, remainder = divmod(rows, tiles)
    return [tile * size + min(tile, remainder) for tile in range(1, tiles)]


def rank_quantile_ends(rows: int, bins: int) -> list[int]:
    """Return the end position of every bin but the last when ranks 1 to ``rows`` are split into quantile bins."""
    return [edge * (rows - 1) // bins + 1 for edge in range(1, bins)]
