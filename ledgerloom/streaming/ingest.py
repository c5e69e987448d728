"""Streaming jobs that load the warehouse's raw table, staging tables and star schema."""

from functools import partial

from pyspark.sql import DataFrame

from ledgerloom.operators import cleaning
from ledgerloom.plans.loading import load_delivery
from ledgerloom.schemas import FACTS, RAW
from ledgerloom.sources.scratch import cached
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.runner import StreamJob

# A batch refresh overwrites its own staging tables, which have surrogate keys, so the stream uses separate tables.
LIVE_STAGING = "live_staging_transactions"
LIVE_REJECTS = "live_staging_rejects"


def append_raw(payments: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Append the rows of each incoming file to the raw table exactly once."""
    return StreamJob.appending(warehouse, RAW, payments)


def stage_payments(feed: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Deduplicate payments, then append valid ones to staging and invalid ones, with a reason, to the rejects table."""

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            warehouse.append(LIVE_REJECTS, cleaning.select_rejected(batch_df), load_id)
            warehouse.append(LIVE_STAGING, cleaning.select_accepted(batch_df), load_id)

    return StreamJob(warehouse, LIVE_STAGING, cleaning.validate(feed), write_batch)


def load_star(feed: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Insert each micro-batch's new customers, accounts and payments. No state is kept outside the tables."""
    return StreamJob(
        warehouse, FACTS, feed, partial(load_delivery, warehouse), may_start_over=True
    )
