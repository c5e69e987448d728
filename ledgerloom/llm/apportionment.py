"""Sainte-Laguë apportionment: allocate seats to the highest quotients, using the divisors 1, 3, 5 and so on."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerloom.operators.frames import alias_columns
from ledgerloom.operators.ordering import Ordering, RunningSum
from ledgerloom.sources.scratch import materialize


def allocate_sainte_lague(
    parties: DataFrame, party_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a ``seats`` column with each party's allocation. Ties are broken by ``party_col`` order.

    Seats are allocated per ``within`` group. Each row needs its weight (``claim``) and its group's seat count
    (``house``), party count (``rivals``) and total weight (``claims``), itself included. Keys must be non-null.

    Seats are not assigned iteratively. Rounding changes each party's allocation by at most half a seat, so the
    result is bounded by the rounded shares of the seat count minus and plus half the number of parties. Only
    the quotients between those bounds are ranked: about two per party, regardless of the seat count.
    """
    keys = [*within, party_col]
    share = "coalesce(try_divide(claim, claims), 0)"
    with_bounds = parties.withColumns(
        {
            "sure": expr(
                f"greatest(0, floor({share} * (house - rivals / 2 - 1) + 0.5))"
            ),
            "possible": expr(f"floor({share} * (house + rivals / 2 + 1) + 0.5)"),
        }
    )
    # Each party's first row represents all of its guaranteed seats and sorts ahead of every contested seat.
    quotients = materialize(
        with_bounds.selectExpr(
            "*", "explode(sequence(sure, possible)) AS seat"
        ).selectExpr(
            *keys,
            "house",
            "if(seat = sure, sure, 1) AS asked",
            "if(seat = sure, claims + 1D, claim / (2 * seat - 1)) AS quotient",
        )
    )
    ordering = Ordering(
        quotients.frame, [*within, "-quotient", party_col], quotients.rows
    )
    ranked = ordering.running_sums(filled=RunningSum("asked", len(within)))
    return parties.join(
        ranked.groupBy(*keys).agg(
            *alias_columns(seats="sum(if(filled <= house, asked, 0))")
        ),
        keys,
    )
