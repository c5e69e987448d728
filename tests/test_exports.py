"""Test that CSV exports use fixed paths, overwrite previous output and work with standard CSV readers."""

import csv
from pathlib import Path

import pytest

from ledgerloom.plans import exporting
from ledgerloom.schemas import LINES_SCHEMA, PAYMENT_COLUMNS
from ledgerloom.sources.exports import write_export
from tests.support import (
    make_fact,
    make_facts_df,
    sort_rows,
    collect_sorted_rows,
    table,
)


def read_csv_rows(directory: Path) -> list[dict]:
    return [
        row
        for path in directory.rglob("*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def payments_to_lines_df(*payments):
    lines = [PAYMENT_COLUMNS, *(map(str, row.values()) for row in payments)]
    return table(
        LINES_SCHEMA,
        [(1, line_no, ",".join(line)) for line_no, line in enumerate(lines)],
    )


def test_round_trip_preserves_text(tmp_path):
    texts = [
        None,
        "",
        " padded\t",
        'say "a, b"',
        "slash\\",
        "two\nlines",
        "a\r\nb",
        "#hash",
        "支店",
        "null",
        '""',
    ]
    rows = [(text, index) for index, text in enumerate(texts)]
    export = write_export(
        table("key string, value int", rows).coalesce(1), str(tmp_path), "t"
    )
    assert collect_sorted_rows(export.read()) == sort_rows(rows)


def test_overwrite_removes_stale_month_partitions(tmp_path):
    payments_df = make_facts_df(
        [make_fact("a", "b", step) for step in range(90)]
    ).repartition(16)
    exporting.export_payments_by_month(payments_df, str(tmp_path))
    exporting.export_payments_by_month(payments_df.filter("step < 60"), str(tmp_path))
    assert sorted(int(row["step"]) for row in read_csv_rows(tmp_path)) == list(
        range(60)
    )
    partition_dirs = sorted(path.parent.name for path in tmp_path.rglob("*.csv"))
    assert partition_dirs == ["month_start=2020-01-01", "month_start=2020-02-01"]


def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_export(spark.range(1), str(tmp_path), "t")
    assert (tmp_path / "t" / "notes.txt").exists()
