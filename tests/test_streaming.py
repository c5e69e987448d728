"""Streaming tests for late and duplicate payments, and for crashes before or after a batch is published."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from ledgerloom.plans import stages
from ledgerloom.schemas import (
    ACCOUNT_SCHEMA,
    ACCOUNTS,
    CUSTOMER_SCHEMA,
    CUSTOMERS,
    FACTS,
    FEED_SCHEMA,
    STAGING,
)
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming import ingest
from ledgerloom.streaming.runner import CheckpointMismatchError, read_feed
from tests.support import (
    make_arrow_table,
    add_delivery_metadata,
    make_payment,
    make_raw_payments_df,
    collect_sorted_rows,
    table,
)


class CrashAfterPublishWarehouse(Warehouse):
    def publish(self, load):
        super().publish(load)
        raise RuntimeError("crash made up for the test")


@pytest.fixture
def deliver(spark, tmp_path):
    """Write any given payments to a new landing file, then run a job from its checkpoint until it has caught up."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_job(make_job, warehouse, *payments):
        if payments:
            file_index = len(list(landing_dir.iterdir()))
            pq.write_table(
                make_arrow_table(FEED_SCHEMA, add_delivery_metadata(payments)),
                landing_dir / f"{file_index}.parquet",
            )
        job = make_job(read_feed(spark, str(landing_dir)), warehouse)
        job.start(state_partitions=2).awaitTermination()
        return warehouse.read(job.table)

    return run_job


def test_restart_between_table_writes_does_not_lose_or_duplicate_rows(
    spark, warehouse, deliver
):
    zero_payment = make_payment(amount=0.0)
    negative_zero_payment = make_payment(amount=-0.0)
    failing_warehouse = Warehouse(
        spark,
        warehouse.root,
        stop_before=lambda load: load.table == ingest.LIVE_STAGING,
    )
    with pytest.raises(StreamingQueryException, match="Stopped"):
        deliver(ingest.stage_payments, failing_warehouse, make_payment(), zero_payment)
    staged_df = deliver(
        ingest.stage_payments,
        warehouse,
        make_payment(sender=" C1 "),
        make_payment(2),
        negative_zero_payment,
    )
    assert collect_sorted_rows(staged_df, "step") == [(1,), (2,)]
    assert collect_sorted_rows(
        warehouse.read(ingest.LIVE_REJECTS), "reject_reason"
    ) == [("NON_POSITIVE_AMOUNT",)]


def test_reset_checkpoint_raises_instead_of_losing_rows(warehouse, deliver):
    deliver(ingest.stage_payments, warehouse, make_payment(1))
    Path(warehouse.root, "_streams").rename(Path(warehouse.root, "_lost"))
    with pytest.raises(CheckpointMismatchError, match=ingest.LIVE_STAGING):
        deliver(ingest.stage_payments, warehouse, make_payment(2), make_payment(3))


def test_streaming_does_not_modify_batch_staging_table(warehouse, deliver):
    stages.stage_payments(warehouse, make_raw_payments_df(make_payment(1)))
    rows_before = collect_sorted_rows(warehouse.read(STAGING))
    assert (
        deliver(
            ingest.stage_payments, warehouse, make_payment(1), make_payment(2)
        ).count()
        == 2
    )
    assert collect_sorted_rows(warehouse.read(STAGING)) == rows_before
