"""End-to-end CLI tests, from CSV input to warehouse tables, exports and charts."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerloom.cli import main
from ledgerloom.plans.upkeep import SEGMENT_HISTORY, STATEMENTS
from ledgerloom.schemas import (
    ACCOUNT_SCHEMA,
    ACCOUNTS,
    CUSTOMER_SCHEMA,
    CUSTOMERS,
    FACT_SCHEMA,
    FACTS,
    PAYMENT_COLUMNS,
    RAW,
)
from tests.support import make_payment, table


def write_csv(directory, *payments):
    directory.mkdir()
    lines = [PAYMENT_COLUMNS, *(map(str, row.values()) for row in payments)]
    (directory / "payments.csv").write_text("\n".join(map(",".join, lines)))
    return str(directory)


@pytest.fixture
def delivered(tmp_path):
    payments = (
        make_payment(1),
        make_payment(200, receiver="M1", isfraud=1),
        make_payment(3, newbalanceorig=1e17),
    )
    return write_csv(tmp_path / "delivered", *payments)


def test_refresh_then_load_summary_and_export(tmp_path, delivered, warehouse, capsys):
    assert main(["refresh", delivered, warehouse.root]) == 0
    incremental_path = str(tmp_path / "later.parquet")
    pq.write_table(
        pa.Table.from_pylist([make_payment(1), make_payment(201, sender="C3")]),
        incremental_path,
    )
    assert (
        main(
            [
                "load",
                incremental_path,
                warehouse.root,
                "--load-id",
                "later",
                "--format",
                "parquet",
            ]
        )
        == 0
    )
    assert main(["summary", warehouse.root, "--currency", "EUR"]) == 0
    assert (
        main(["export", warehouse.root, str(tmp_path / "exports"), "--tables", FACTS])
        == 0
    )
    assert (
        warehouse.row_count(FACTS),
        warehouse.row_count("report_pareto_ranking"),
    ) == (3, 4)
    assert "3 payments moved EUR 30.00" in capsys.readouterr().out
    assert list((tmp_path / "exports" / FACTS).glob("*.csv"))


def test_strict_load_then_backfill_history_and_statements(delivered, warehouse, capsys):
    schemas = {CUSTOMERS: CUSTOMER_SCHEMA, ACCOUNTS: ACCOUNT_SCHEMA, FACTS: FACT_SCHEMA}
    warehouse.replace_all({name: table(schema, []) for name, schema in schemas.items()})
    assert (
        main(["load", delivered, warehouse.root, "--load-id", "first", "--strict"]) == 0
    )
    assert [
        main([command, warehouse.root])
        for command in ("backfill", "history", "statements")
    ] == [0, 0, 0]
    assert "|fact_transaction|PUBLISHED| 2|" in " ".join(
        capsys.readouterr().out.split()
    )
    assert (
        warehouse.read(SEGMENT_HISTORY).filter("is_current").count() == 3
        and warehouse.row_count(STATEMENTS) == 5
    )


def test_lenient_refresh_then_explore(tmp_path, delivered, capsys):
    export_dir = str(tmp_path / "exports")
    assert main(["lenient-refresh", delivered, export_dir]) == 0
    assert main(["explore", export_dir]) == 0
    stdout = " ".join(capsys.readouterr().out.split())
    assert all(
        f"60 {export_dir}/charts/{name}" in stdout
        for name in ("frequency", "monetary", "recency_days")
    )
    assert "tx_source | staging transactions | 3" in stdout


def test_streaming_same_directory_twice_is_idempotent(delivered, warehouse, capsys):
    for _ in range(2):
        assert main(["stream", delivered, warehouse.root, "--job", "append-raw"]) == 0
    assert (
        main(["sql", warehouse.root, f"SELECT concat(count(*), ' lines') FROM {RAW}"])
        == 0
    )
    assert "|3 lines" in capsys.readouterr().out


def test_query_writes_parquet_output(spark, data_dir, tmp_path):
    assert (
        main(["query", "type_counts", data_dir, "--output", str(tmp_path / "result")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5


def test_missing_table_exits_with_error_message(warehouse, capsys):
    assert main(["summary", warehouse.root]) == 1
    assert "no published table fact_transaction" in capsys.readouterr().err
