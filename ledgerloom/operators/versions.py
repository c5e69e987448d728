"""SCD Type 2 history of each customer's segment and risk band, with a new version whenever either changes."""

from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, unix_date

from ledgerloom.functions.literals import array_literal
from ledgerloom.operators.frames import alias_columns
from ledgerloom.operators.ordering import Ordering, tile_ends
from ledgerloom.operators.segments import (
    TILE_MEASURES,
    MAX_SCORE,
    risk_band,
    segment_label,
    with_rfm_scores,
)
from ledgerloom.session import run_concurrently

_CUSTOMER_HISTORY_WINDOW = "PARTITION BY customer_id ORDER BY as_of_date"


def label_snapshots(snapshots: DataFrame) -> DataFrame:
    """Assign segments and risk bands to materialized feature snapshots, scoring each ``as_of_date`` separately.

    Quintile boundaries for all snapshots are computed in shared passes, without sorting any snapshot.
    """
    snapshot_counts = sorted(
        snapshots.groupBy(unix_date("as_of_date")).count().collect()
    )
    offsets = [0, *accumulate(count for _, count in snapshot_counts)]
    boundaries = [
        [offset + end for end in tile_ends(count, MAX_SCORE)]
        for offset, (_, count) in zip(offsets, snapshot_counts)
    ]
    snapshot_index = f"int(array_position({array_literal((day for day, _ in snapshot_counts), 'int')}, unix_date(as_of_date))) - 1"

    def assign_quintile(measure: str) -> Column:
        ordering = Ordering(
            snapshots, ["unix_date(as_of_date)", measure, "customer_id"], offsets[-1]
        )
        return ordering.group_number_within(snapshot_index, boundaries)

    recency, frequency, monetary = run_concurrently(
        snapshots.sparkSession,
        *(partial(assign_quintile, measure) for measure in TILE_MEASURES),
    )
    scored_df = with_rfm_scores(snapshots, MAX_SCORE + 1 - recency, frequency, monetary)
    return scored_df.select(
        "customer_id",
        "as_of_date",
        *alias_columns(segment_label=segment_label(), risk_band=risk_band()),
    )


def build_scd2_versions(labels: DataFrame) -> DataFrame:
    """Collapse labelled snapshots into SCD2 versions, each valid from its first snapshot until the next version."""
    return _collapse_into_versions(labels.withColumn("earlier_versions", lit(0)))


def get_changed_versions(history: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the versions closed or opened by newer snapshots. Snapshots covered by ``history`` have no effect."""
    current_df = history.filter("is_current").select(
        "customer_id",
        "segment_label",
        "risk_band",
        *alias_columns(as_of_date="valid_from", earlier_versions="version_no - 1"),
    )
    current_valid_from = "max(if(earlier_versions IS NULL, NULL, as_of_date)) OVER (PARTITION BY customer_id)"
    timeline_df = current_df.unionByName(labels, allowMissingColumns=True).selectExpr(
        "*", f"{current_valid_from} AS since"
    )
    current_and_newer_df = timeline_df.filter(
        "since IS NULL OR as_of_date > since OR earlier_versions IS NOT NULL"
    )
    versions_df = _collapse_into_versions(current_and_newer_df, "since")
    return versions_df.filter("NOT (is_current AND valid_from <=> since)").drop("since")


def _collapse_into_versions(labels: DataFrame, *passthrough_columns: str) -> DataFrame:
    tracked_struct = "struct(segment_label, risk_band)"
    flagged_df = labels.selectExpr(
        "*",
        f"{tracked_struct} IS DISTINCT FROM lag({tracked_struct}) OVER ({_CUSTOMER_HISTORY_WINDOW}) AS is_start",
    )
    versions_df = flagged_df.filter("is_start").select(
        "customer_id",
        *alias_columns(
            version_no=f"row_number() OVER ({_CUSTOMER_HISTORY_WINDOW}) + coalesce(first(earlier_versions) OVER ({_CUSTOMER_HISTORY_WINDOW}), 0)"
        ),
        "segment_label",
        "risk_band",
        *alias_columns(
            valid_from="as_of_date",
            valid_to=f"lead(as_of_date) OVER ({_CUSTOMER_HISTORY_WINDOW})",
        ),
        *passthrough_columns,
    )
    return versions_df.withColumn("is_current", col("valid_to").isNull())
