"""Helpers for building small tables and comparing results. All names and payments in the tests are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom import schemas
from ledgerloom.session import SLICE_ROWS_SETTING
from ledgerloom.sources.inputs import INPUT_SCHEMAS

# Disable broadcast joins and use tiny slices so that small tables are salted and partitioned like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SLICE_ROWS_SETTING: "40",
}
LOADED_AT = datetime(2022, 1, 1)


def make_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(schema: str, rows: Iterable[Sequence | dict]) -> DataFrame:
    return SparkSession.builder.getOrCreate().createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_inputs(data_dir: Path, **tables: Iterable) -> str:
    """Write each input table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_payment(
    step=1, type="TRANSFER", amount=10.0, sender="C1", receiver="C2", **overrides
) -> dict:
    """Build a raw payment with consistent balances, then apply ``overrides``."""
    balance_delta = amount if type == "CASH_IN" else -amount
    values = (
        step,
        type,
        amount,
        sender,
        1e6,
        1e6 + balance_delta,
        receiver,
        0.0,
        amount,
        0,
        0,
    )
    return dict(zip(schemas.PAYMENT_COLUMNS, values)) | overrides


def make_raw_payments_df(*rows: dict) -> DataFrame:
    return table(schemas.RAW_SCHEMA, rows)


def add_delivery_metadata(rows: Iterable[dict], hours_apart: int = 1) -> list[dict]:
    return [
        {
            "delivery_id": delivery_id,
            "received_at": LOADED_AT + timedelta(hours=delivery_id * hours_apart),
            **row,
        }
        for delivery_id, row in enumerate(rows)
    ]


def make_fact(
    origin: str, destination: str, step=1, amount="10", type="TRANSFER", **overrides
) -> dict:
    balances = dict.fromkeys(schemas.BALANCE_COLUMNS, Decimal(0))
    return {
        "step": step,
        "transaction_type": type,
        "amount": Decimal(amount),
        "origin_account_id": origin,
        "destination_account_id": destination,
        **balances,
        "isfraud": 0,
        "isflaggedfraud": 0,
        "created_at": LOADED_AT,
        **overrides,
    }


def add_fact_keys(rows: Iterable[dict]) -> list[dict]:
    return [
        {"transaction_sk": key, "source_hash": f"hash-{key}", **row}
        for key, row in enumerate(rows, start=1)
    ]


def make_facts_df(rows: Iterable[dict]) -> DataFrame:
    return table(schemas.FACT_SCHEMA, add_fact_keys(rows))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, extra_columns: Sequence[str] = ()
) -> None:
    """Assert that ``df`` has the same columns and rows as the SQL result. Only doubles are compared with a tolerance."""
    expected = run_sql(data_dir, sql)
    assert sorted(df.columns) == sorted([*expected.column_names, *extra_columns])
    expected_rows = sort_rows(row.values() for row in expected.to_pylist())
    actual_rows = collect_sorted_rows(df, *expected.column_names)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(value, rel=1e-11) if isinstance(value, float) else value
                for value in expected_row
            )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
