"""A file-based warehouse that follows the write-audit-publish pattern.

Each load is a regular Spark write to a new directory, ``<root>/<table>/load=<n>``, and is committed
by writing a small manifest next to its data files. As a result, an interrupted job or a failed audit
never exposes a partial table, a job can read the table it is overwriting, and a retry with the same
load ID is detected. Nothing is deleted: ``retired_paths`` lists what a retention policy may remove.
Each table supports only one writer at a time.
"""

import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, rank
from pyspark.sql.types import StructType

from ledgerloom.functions.dates import STEP_PERIOD
from ledgerloom.schemas import PERIOD_PARTITIONED_TABLES
from ledgerloom.session import run_concurrently, get_parquet_codec
from ledgerloom.sources.files import Files
from ledgerloom.sources.scratch import observe_metrics

log = logging.getLogger(__name__)

LOAD_COLUMN = "load"
PERIOD_COLUMN = "period"
CHANGES_BEFORE_COMPACTION = 50
_MANIFEST = "_manifest.json"


class TableNotFoundError(LookupError):
    """The table has never been published."""


class SchemaMismatchError(ValueError):
    """The schema of the appended rows does not match the table's schema."""


class Stopped(RuntimeError):
    """The job was asked to stop. Rerunning it with the same ID resumes where it left off."""


@dataclass(frozen=True)
class Load:
    """Metadata for a single write to a table, as recorded in its manifest."""

    table: str
    number: int
    rows: int
    schema: dict
    replaces_table: bool
    load_ids: Sequence[str]
    key: Sequence[str]
    partition_by: str | None
    notes: Mapping[str, object]
    by_period: bool = False


class Warehouse:
    """Reads and writes the tables under ``root``.

    ``stop_before`` is called before each load is published and stops the job by returning true, for
    example when a maintenance window closes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        stop_before: Callable[[Load], bool] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._stop_before = stop_before
        self._files = Files(spark, root)
        self._manifests: dict[str, Load] = {}

    def draft(
        self,
        table: str,
        df: DataFrame,
        load_id: str | None = None,
        *,
        replaces_table: bool = True,
        key: Sequence[str] = (),
        partition_by: str | None = None,
        notes: Mapping[str, object] | None = None,
    ) -> Load:
        """Write an unpublished load that readers cannot see yet. Audit it with ``read_load``, then ``publish``."""
        load_number = max(self._numbers(table), default=0) + 1
        observed, observation = observe_metrics(df)
        by_period = table in PERIOD_PARTITIONED_TABLES
        if not replaces_table and (prior_loads := self.loads(table)):
            by_period = prior_loads[-1].by_period
            schema = StructType.fromJson(prior_loads[-1].schema).simpleString()
            if schema != df.schema.simpleString():
                raise SchemaMismatchError(
                    f"{table} has the columns {schema}, not {df.schema.simpleString()}"
                )
        if by_period:
            observed = observed.withColumn(PERIOD_COLUMN, expr(STEP_PERIOD))
        writer = observed.write.option("compression", get_parquet_codec(self.spark))
        writer.parquet(
            self._folder(table, load_number),
            partitionBy=PERIOD_COLUMN if by_period else partition_by,
        )
        return Load(
            table=table,
            number=load_number,
            rows=observation.get["rows"],
            schema=df.schema.jsonValue(),
            replaces_table=replaces_table,
            load_ids=[load_id] if load_id else [],
            key=list(key),
            partition_by=partition_by,
            notes=dict(notes or {}),
            by_period=by_period,
        )

    def publish(self, load: Load) -> Load:
        """Commit a draft by writing its manifest, and log its row count."""
        if self._stop_before and self._stop_before(load):
            raise Stopped(f"Stopped before publishing {load.table}")
        self._files.write_text(
            f"{self.path_of(load)}/{_MANIFEST}", json.dumps(asdict(load))
        )
        self._manifests[self.path_of(load)] = load
        log.info(
            "%s: %s %d rows",
            load.table,
            "replaced with" if load.replaces_table else "loaded",
            load.rows,
        )
        return load

    def replace(
        self, table: str, df: DataFrame, load_id: str | None = None, **options
    ) -> Load:
        """Overwrite a table with ``df``."""
        return self.publish(self.draft(table, df, load_id, **options))

    def replace_all(
        self,
        tables: Mapping[str, DataFrame],
        load_id: str | None = None,
        audit: Callable[[dict[str, DataFrame]], None] | None = None,
        notes: Mapping[str, object] | None = None,
    ) -> list[Load]:
        """Write several tables concurrently and publish them in order, unless ``audit`` raises on the written data."""
        writes = (
            partial(self.draft, name, df, load_id, notes=notes)
            for name, df in tables.items()
        )
        drafts = run_concurrently(self.spark, *writes)
        if audit:
            audit({draft.table: self.read_load(draft) for draft in drafts})
        return [self.publish(draft) for draft in drafts]

    def append(
        self, table: str, df: DataFrame, load_id: str | None = None, **options
    ) -> Load:
        """Append rows to a table, skipping the write if it already contains a load with this ID."""
        existing_load = self.find_load(table, load_id)
        return existing_load or self.publish(
            self.draft(table, df, load_id, replaces_table=False, **options)
        )

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        load_id: str | None = None,
        **options,
    ) -> Load:
        """Write only the changed rows, which supersede all earlier rows with the same ``key`` (merge-on-read).

        The table is compacted once there are enough incremental loads and they total at least as many rows
        as the base load. This keeps reads cheap while limiting write amplification to 3x.
        """
        new_load = self.append(table, df, load_id, key=key, **options)
        base, *increments = self.loads(table)
        if (
            len(increments) >= CHANGES_BEFORE_COMPACTION
            and sum(load.rows for load in increments) >= base.rows
        ):
            self.compact(table)
        return new_load

    def replace_partitions(self, table: str, df: DataFrame, partition_by: str) -> Load:
        """Overwrite only the partitions present in ``df``, leaving the others unchanged."""
        return self.append(table, df, partition_by=partition_by)

    def compact(self, table: str) -> Load:
        """Rewrite a table's current loads as a single load, preserving their load IDs."""
        loads = self.required_loads(table)
        options = {
            "key": loads[-1].key,
            "partition_by": loads[-1].partition_by,
            "notes": self.notes(table),
        }
        compacted = self.draft(table, self.read(table), **options)
        return self.publish(
            replace(
                compacted,
                load_ids=[load_id for load in loads for load_id in load.load_ids],
            )
        )

    def loads(self, table: str) -> list[Load]:
        """List the published loads that currently make up a table, oldest first."""
        current_loads = []
        for load_number in sorted(self._numbers(table), reverse=True):
            load = self._manifest(self._folder(table, load_number))
            if load:
                current_loads.append(load)
                if load.replaces_table:
                    break
        return current_loads[::-1]

    def required_loads(self, table: str) -> list[Load]:
        """List a table's current loads, raising ``TableNotFoundError`` if there are none."""
        loads = self.loads(table)
        if not loads:
            raise TableNotFoundError(f"{self.root} has no published table {table}")
        return loads

    def find_load(self, table: str, load_id: str | None) -> Load | None:
        """Return the table's current load with the given ``load_id``, or ``None`` if there is none."""
        if load_id is None:
            return None
        return next(
            (load for load in self.loads(table) if load_id in load.load_ids), None
        )

    def latest_load(self, table: str) -> Load:
        """Return the most recently published load."""
        return self.required_loads(table)[-1]

    def notes(self, table: str) -> dict:
        """Merge the job metadata (``notes``) of a table's current loads, with later values taking precedence."""
        return {
            name: value
            for load in self.loads(table)
            for name, value in load.notes.items()
        }

    def read(
        self,
        table: str,
        with_load: bool = False,
        periods: Collection[int] | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered to rows whose ``step`` falls in one of ``periods``.

        ``with_load`` adds each row's load number. Filtering on it enables partition pruning, as does
        passing ``periods`` for a table that is partitioned by period.
        """
        loads = self.required_loads(table)
        df = self._scan(loads, periods)
        if loads[-1].key and len(loads) > 1:
            newest_first = Window.partitionBy(*loads[-1].key).orderBy(desc(LOAD_COLUMN))
            df = (
                df.withColumn("_age", rank().over(newest_first))
                .filter("_age = 1")
                .drop("_age")
            )
        return df if with_load else df.drop(LOAD_COLUMN)

    def create_views(self) -> None:
        """Register the current snapshot of each published table as a temporary view with the same name."""
        for table in self._files.names_in(self.root):
            if self.loads(table):
                self.read(table).createOrReplaceTempView(table)

    def row_count(self, table: str) -> int:
        """Return a table's row count from its manifests, or by scanning if later loads may supersede earlier rows."""
        loads = self.required_loads(table)
        if len(loads) > 1 and (loads[-1].key or loads[-1].partition_by):
            return self.read(table).count()
        return sum(load.rows for load in loads)

    def read_load(
        self, *loads: Load, periods: Collection[int] | None = None
    ) -> DataFrame:
        """Read the rows of one or more loads of a table, published or not."""
        return self._scan(loads, periods).drop(LOAD_COLUMN)

    def path_of(self, load: Load) -> str:
        """Return the directory containing a load's files, for tools that read them directly."""
        return self._folder(load.table, load.number)

    def retired_paths(self, table: str) -> list[str]:
        """List the directories of superseded loads and abandoned drafts, which no new reader will open."""
        current = {load.number for load in self.loads(table)}
        retired = (
            n
            for n in self._numbers(table)
            if n not in current and n < max(current, default=0)
        )
        return [self._folder(table, load_number) for load_number in sorted(retired)]

    def _scan(
        self, loads: Sequence[Load], periods: Collection[int] | None = None
    ) -> DataFrame:
        latest = loads[-1]
        paths = [self.path_of(load) for load in loads]
        if latest.partition_by:
            latest_by_partition = {
                name: path
                for path in paths
                for name in self._files.names_in(path)
                if "=" in name
            }
            paths = [
                f"{path}/{name}" for name, path in latest_by_partition.items()
            ] or paths
        schema = StructType.fromJson(latest.schema).add(LOAD_COLUMN, "integer")
        columns = list(schema.names)
        if latest.by_period:
            schema.add(PERIOD_COLUMN, "integer")
        df = self.spark.read.load(
            paths, "parquet", schema, basePath=f"{self.root}/{latest.table}"
        )
        if periods is not None:
            df = df.filter(
                (col(PERIOD_COLUMN) if latest.by_period else expr(STEP_PERIOD)).isin(
                    list(periods)
                )
            )
        return df.select(*columns) if latest.partition_by or latest.by_period else df

    def _folder(self, table: str, load_number: int) -> str:
        return f"{self.root}/{table}/{LOAD_COLUMN}={load_number}"

    def _numbers(self, table: str) -> list[int]:
        prefix = f"{LOAD_COLUMN}="
        names = self._files.names_in(f"{self.root}/{table}")
        return [
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        ]

    def _manifest(self, load_dir: str) -> Load | None:
        path = f"{load_dir}/{_MANIFEST}"
        if load_dir not in self._manifests and self._files.exists(path):
            self._manifests[load_dir] = Load(**json.loads(self._files.read_text(path)))
        return self._manifests.get(load_dir)
