"""Run streaming queries that write each micro-batch to the warehouse exactly once."""

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.schemas import FEED_SCHEMA
from ledgerloom.session import settings_applied
from ledgerloom.sources.csv_files import read_payment_files
from ledgerloom.sources.files import Files
from ledgerloom.sources.warehouse import Warehouse

# Payments and their duplicates can arrive arbitrarily late, so state can never expire. RocksDB keeps it
# on disk rather than on the heap, and changelog checkpointing saves only what each micro-batch changed.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Approximate micro-batch size when processing a backlog. Also limits how much data a hot key sends to one task.
BATCH_BYTES = 8 << 30

_STREAM_LOAD_ID_PATTERN = re.compile(r"(.+)-batch-\d+")


class CheckpointMismatchError(RuntimeError):
    """The target table was loaded from a different checkpoint, so running the job would double-count payments."""


def read_feed(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet delivery files from a landing directory and its subdirectories."""
    reader = spark.readStream.schema(FEED_SCHEMA).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(path, recursiveFileLookup=True)


def read_csv_landing(
    spark: SparkSession,
    path: str,
    partition_columns: Sequence[str] = (),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream payment CSV files from a landing directory, parsing them by column position."""
    return read_payment_files(
        spark.readStream.option("maxBytesPerTrigger", batch_bytes),
        path,
        partition_columns,
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame (``rows``) and the function that writes each micro-batch under a given load ID.

    ``table`` is the last table that ``write`` publishes, and determines the job's checkpoint path in the warehouse.
    ``may_start_over`` allows restarting from a new checkpoint; set it only if reprocessing payments is idempotent.
    """

    warehouse: Warehouse
    table: str
    rows: DataFrame
    write: Callable[[DataFrame, str], object]
    output_mode: str = "append"
    may_start_over: bool = False

    @classmethod
    def appending(
        cls, warehouse: Warehouse, table: str, stream_df: DataFrame
    ) -> "StreamJob":
        """Create a job that appends each micro-batch to a table."""
        return cls(
            warehouse,
            table,
            stream_df,
            lambda batch_df, load_id: warehouse.append(table, batch_df, load_id),
        )

    @classmethod
    def upserting(
        cls,
        warehouse: Warehouse,
        table: str,
        aggregated_df: DataFrame,
        key: Sequence[str],
    ) -> "StreamJob":
        """Create a job that upserts the groups of a streaming aggregation updated by each micro-batch."""

        def write_batch(batch_df: DataFrame, load_id: str) -> None:
            warehouse.upsert(table, batch_df, key, load_id)

        return cls(warehouse, table, aggregated_df, write_batch, output_mode="update")

    def start(
        self, interval: str | None = None, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start or resume the job with a trigger ``interval`` such as "1 minute", or with ``availableNow`` if omitted.

        ``state_partitions`` only applies on the first start, and defaults to the session's shuffle partitions.
        """
        if not self.may_start_over and self._streams_in_table() - {self._stream_id()}:
            raise CheckpointMismatchError(
                f"{self.table} was not filled from {self._checkpoint}: keep both or neither"
            )
        spark = self.rows.sparkSession
        settings = {
            name: spark.conf.get(name, default)
            for name, default in STATE_SETTINGS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self.apply_batch
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with settings_applied(spark, settings):
            return writer.start(checkpointLocation=self._checkpoint)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. If it was already published before a crash, replay it only to rebuild its state."""
        load_id = f"{self._stream_id()}-batch-{batch_id}"
        if self.warehouse.find_load(self.table, load_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            self.write(batch_df, load_id)

    @property
    def _checkpoint(self) -> str:
        return f"{self.warehouse.root}/_streams/{self.table}"

    def _stream_id(self) -> str | None:
        """Return the query ID from the checkpoint metadata. Batch IDs are only unique within a query ID."""
        files = Files(self.warehouse.spark, self._checkpoint)
        metadata_path = f"{self._checkpoint}/metadata"
        return (
            json.loads(files.read_text(metadata_path))["id"]
            if files.exists(metadata_path)
            else None
        )

    def _streams_in_table(self) -> set[str]:
        load_ids = (
            load_id
            for load in self.warehouse.loads(self.table)
            for load_id in load.load_ids
        )
        return {
            match[1]
            for match in map(_STREAM_LOAD_ID_PATTERN.fullmatch, load_ids)
            if match
        }
