"""CSV exports for external tools, written to a fixed path per table and read by header name."""

from collections.abc import Mapping
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from ledgerloom.session import run_concurrently
from ledgerloom.sources.csv_files import HEADER_ALIASES
from ledgerloom.sources.files import Files
from ledgerloom.sources.scratch import observe_metrics
from ledgerloom.sources.warehouse import TableNotFoundError

# An empty field is null and "" is an empty string; setting an unused null marker keeps them distinct on read.
# Quoted line breaks make a file unsplittable, so file size is capped at what a single task can handle.
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 1_000_000,
}
_READ_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "nullValue": "\0"}


class MissingColumnError(LookupError):
    """An export is missing a required column."""


@dataclass(frozen=True)
class Export:
    """The path, row count and schema of an exported table."""

    spark: SparkSession
    path: str
    rows: int
    schema: StructType

    def read(self) -> DataFrame:
        """Read the exported CSV files back with the original schema."""
        return self.spark.read.csv(self.path, self.schema, **_READ_OPTIONS).select(
            *self.schema.names
        )


def write_export(
    frame: DataFrame, folder: str, table: str, partition_by: str | None = None
) -> Export:
    """Write a table to ``<folder>/<table>/``, optionally partitioned, overwriting any previous export.

    Raises ``FileExistsError`` if the path contains anything other than an export. Rows are first rebalanced
    on ``partition_by``, so the number of files scales with data size rather than task count.
    """
    spark = frame.sparkSession
    path = f"{folder.rstrip('/')}/{table}"
    export_patterns = ("_SUCCESS", "_temporary", "part-*.csv", f"{partition_by}=*")
    for name in Files(spark, path).names_in(path):
        if not any(fnmatchcase(name, pattern) for pattern in export_patterns):
            raise FileExistsError(f"{path} holds {name}, which is no part of an export")
    observed, observation = observe_metrics(
        frame.hint("rebalance", partition_by) if partition_by else frame
    )
    observed.write.save(
        path,
        "csv",
        "overwrite",
        partition_by,
        partitionOverwriteMode="static",
        **_WRITE_OPTIONS,
    )
    return Export(spark, path, observation.get["rows"], frame.schema)


def write_exports(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, Export]:
    """Export several tables concurrently."""
    writes = (
        partial(write_export, frame, folder, table) for table, frame in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))


def read_export(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a table's completed export, falling back to ``<table>.csv``, as string columns with lowercase names."""
    files = Files(spark, folder)
    path = f"{folder.rstrip('/')}/{table}"
    if not files.exists(f"{path}/_SUCCESS"):
        path = f"{path}.csv"
        if not files.exists(path):
            raise TableNotFoundError(f"{folder} has no export of {table}")
    raw_df = spark.read.csv(path, **_READ_OPTIONS)
    return raw_df.toDF(*(name.strip().lower() for name in raw_df.columns))


def read_first_export(
    spark: SparkSession, folder: str, *tables: str
) -> tuple[str, DataFrame]:
    """Return the name and contents of the first of ``tables`` that has an export."""
    for table in tables:
        try:
            return table, read_export(spark, folder, table)
        except TableNotFoundError:
            continue
    raise TableNotFoundError(f"{folder} has no export of {' or '.join(tables)}")


def select_and_cast(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select and cast the given columns, resolving header aliases; invalid values become null.

    Integers are cast via decimal, because other tools write 1 as ``1.0``.
    """
    columns = []
    for name, data_type in column_types.items():
        aliases = HEADER_ALIASES.get(name, (name,))
        source_column = next((alias for alias in aliases if alias in df.columns), None)
        if source_column is None:
            raise MissingColumnError(f"The export has no column {' or '.join(aliases)}")
        value = (
            f"try_cast({source_column} AS decimal(18,0))"
            if data_type.endswith("int")
            else source_column
        )
        columns.append(expr(f"try_cast({value} AS {data_type}) AS {name}"))
    return df.select(*columns)
