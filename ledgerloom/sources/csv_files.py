"""Readers for delivered CSV data, either as files or archived as a table of ``(file_id, line_no, line_text)``.

Fields are split by Spark's CSV parser and read as strings before casting, so a malformed number nulls
one value rather than the whole row. Records never span lines, which keeps large files splittable.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    from_csv,
    get,
    lit,
    lower,
    transform,
    trim,
)
from pyspark.sql.streaming import DataStreamReader

from ledgerloom.functions.rules import label_by_first_match
from ledgerloom.functions.text import (
    INFERRED_TYPES,
    infer_type_index,
    parse_double,
    parse_integer,
    strip_white_space,
)
from ledgerloom.operators.frames import alias_columns
from ledgerloom.operators.skew import join_skewed
from ledgerloom.schemas import (
    MONEY_COLUMNS,
    PAYMENT_COLUMNS,
    PAYMENT_FIELDS,
    TEXT_COLUMNS,
)
from ledgerloom.sources.scratch import MaterializedResult, materialize

# Quotes inside a quoted field are escaped by doubling them.
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}

# Accepted header names, in order of preference, for columns that have aliases.
HEADER_ALIASES = {"type": ("type", "transaction_type")}
# Files missing any of these columns are rejected.
REQUIRED_COLUMNS = ("type", "isfraud")


@dataclass(frozen=True)
class HeaderParseResult:
    """Payments parsed by header name, and the rejected files as ``(file_id, missing_column)``."""

    payments: DataFrame
    refused: DataFrame


def cast_numeric_columns(df: DataFrame) -> DataFrame:
    """Cast the eight numeric payment columns from strings; unparseable values become null."""
    return df.withColumns(
        {
            name: (
                parse_double(name)
                if name in MONEY_COLUMNS
                else parse_integer(name, data_type)
            )
            for name, data_type in PAYMENT_FIELDS.items()
            if name not in TEXT_COLUMNS
        }
    )


def read_payment_files(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    partition_columns: Sequence[str] = (),
) -> DataFrame:
    """Read CSV files by column position with ``spark.read`` or ``spark.readStream``, skipping each header.

    ``partition_columns`` declares columns encoded in directory names, such as ``file_id bigint``.
    """
    schema = ", ".join(
        [
            *(f"{name} string" for name in (*PAYMENT_COLUMNS, "_ragged_line")),
            *partition_columns,
        ]
    )
    raw_df = reader.csv(
        path,
        schema,
        header=True,
        columnNameOfCorruptRecord="_ragged_line",
        **_CSV_OPTIONS,
    )
    is_blank = strip_white_space("_ragged_line").eqNullSafe("") & col("type").isNull()
    return cast_numeric_columns(raw_df.filter(~is_blank).drop("_ragged_line"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a materialized table of lines, using each file's path as its ``file_id``.

    ``line_no`` is not consecutive. A file's first line has the lowest value, even if the file is split across tasks.
    """
    block_offset = f"if(_metadata.file_block_start = 0, 0, {1 << 62}L)"
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_id",
        f"{block_offset} + monotonically_increasing_id() AS line_no",
        "value AS line_text",
    )
    return materialize(lines).frame


def extract_file_headers(lines: DataFrame) -> MaterializedResult:
    """Materialize each file's header and line count; the ``width`` metric is an upper bound on fields per header."""
    headers = lines.groupBy("file_id").agg(
        *alias_columns(
            header_no="min(line_no)",
            header="min_by(line_text, line_no)",
            lines="count(*)",
        )
    )
    return materialize(headers, width="coalesce(max(size(split(header, ','))), 1)")


def parse_by_position(lines: DataFrame) -> DataFrame:
    """Parse archived lines into raw payments by column position, ignoring header names."""
    headers = materialize(
        lines.groupBy("file_id").agg(F.min("line_no").alias("header_no"))
    ).frame
    records = _get_data_lines(lines, headers).select(
        _parse_csv_line("line_text", PAYMENT_COLUMNS).alias("fields")
    )
    return cast_numeric_columns(records.select("fields.*"))


def parse_by_header(lines: DataFrame) -> HeaderParseResult:
    """Parse archived lines into raw payments using each file's header, ignoring case and column order."""
    headers = extract_file_headers(lines)
    width = headers.totals["width"]
    normalized_names = transform("fields", lambda name: lower(trim(name)))
    header_fields = _with_fields(headers.frame, "header", width).withColumn(
        "fields", normalized_names
    )
    positions = {
        f"{name}_at": _header_position_sql(HEADER_ALIASES.get(name, (name,)))
        for name in PAYMENT_COLUMNS
    }
    layouts = header_fields.select(
        "file_id", "header_no", *alias_columns(**positions)
    ).withColumn(
        "missing_column",
        label_by_first_match((name, f"{name}_at IS NULL") for name in REQUIRED_COLUMNS),
    )
    records = _with_fields(
        _get_data_lines(lines, layouts.filter("missing_column IS NULL")),
        "line_text",
        width,
    )
    raw_df = records.selectExpr(
        *(f"get(fields, {name}_at - 1) AS {name}" for name in PAYMENT_COLUMNS)
    )
    rejected_files = layouts.filter("missing_column IS NOT NULL").select(
        "file_id", "missing_column"
    )
    return HeaderParseResult(cast_numeric_columns(raw_df), rejected_files)


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each archived file, and count its nulls."""
    headers = extract_file_headers(lines)
    width = headers.totals["width"]
    records = _with_fields(
        _get_data_lines(lines, headers.frame.select("file_id", "header_no")),
        "line_text",
        width,
    )
    values = records.selectExpr("file_id", "posexplode(fields) AS (position, value)")
    column_stats = values.groupBy("file_id", "position").agg(
        *alias_columns(
            widest=F.max(infer_type_index("value")),
            null_count="count_if(value IS NULL)",
        )
    )
    # The parser pads short lines with nulls, so append a sentinel field to mark where each header ends.
    with_sentinel = _with_fields(headers.frame, "concat(header, ',end')", width + 1)
    field_count = (
        "array_max(transform(fields, (name, index) -> if(name IS NULL, 1, index)))"
    )
    columns = with_sentinel.selectExpr(
        "file_id", f"posexplode(slice(fields, 1, {field_count})) AS (position, name)"
    )
    return columns.join(column_stats, ["file_id", "position"], "left").select(
        "file_id",
        *alias_columns(
            column_no="position + 1",
            column_name="coalesce(name, '')",
            inferred_type=coalesce(
                get(lit(list(INFERRED_TYPES)), "widest"), lit("double")
            ),
            null_count="coalesce(null_count, 0)",
        ),
    )


def _get_data_lines(lines: DataFrame, file_metadata: DataFrame) -> DataFrame:
    """Return the non-blank lines after each file's header, joined to ``file_metadata`` on ``file_id``."""
    data_lines = join_skewed(lines, file_metadata, ["file_id"]).filter(
        "line_no > header_no"
    )
    return data_lines.filter(strip_white_space("line_text") != "")


def _parse_csv_line(line_expr: str, field_names: Sequence[str]) -> Column:
    return from_csv(
        expr(line_expr),
        ", ".join(f"{name} string" for name in field_names),
        _CSV_OPTIONS,
    )


def _with_fields(df: DataFrame, line_expr: str, width: int) -> DataFrame:
    """Add a ``fields`` array column containing the first ``width`` fields of a CSV line.

    The single-element explode stops predicate pushdown from duplicating the parser for every field a filter uses.
    """
    names = [f"field_{index}" for index in range(width)]
    as_array = expr(f"array({', '.join(f'fields.{name}' for name in names)})")
    return df.withColumn(
        "fields", explode(array(_parse_csv_line(line_expr, names)))
    ).withColumn("fields", as_array)


def _header_position_sql(header_names: Sequence[str]) -> str:
    matches = ", ".join(
        f"nullif(array_position(fields, '{name}'), 0)" for name in header_names
    )
    return f"int(coalesce({matches}))"
