"""Test that CSV files parse identically from disk and from a table of archived lines."""

import pytest

from ledgerloom.schemas import LINES_SCHEMA, PAYMENT_COLUMNS
from ledgerloom.session import settings_applied
from ledgerloom.sources import csv_files
from tests.support import sort_rows, collect_sorted_rows, table

HEADER = ",".join(PAYMENT_COLUMNS)
# Synthetic lines that are deliberately malformed.
BLANK_LINES = ["", " \t", "\N{IDEOGRAPHIC SPACE}"]
CSV_LINES = [
    HEADER,
    '1.0, debit ,1e1,"C1 ""a, b""",n/a,"",\\,0,0,0,0,surplus',
    *BLANK_LINES,
    "2,DEBIT",
    ",",
    HEADER,
]
EXPECTED_ROWS = sort_rows(
    [
        (1, " debit ", 10.0, 'C1 "a, b"', None, None, "\\", 0.0, 0.0, 0, 0),
        (2, "DEBIT", *[None] * 9),
        (None,) * 11,
        (None, "type", None, "nameorig", None, None, "namedest", *[None] * 4),
    ]
)


def make_lines_df(*files):
    rows = [
        (file_id, line_no, line)
        for file_id, lines in enumerate(files)
        for line_no, line in enumerate(lines)
    ]
    return table(LINES_SCHEMA, rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_files_by_position(spark, tmp_path, line_end):
    (tmp_path / "delivery.csv").write_bytes(line_end.join(CSV_LINES).encode())
    assert (
        collect_sorted_rows(csv_files.read_payment_files(spark.read, str(tmp_path)))
        == EXPECTED_ROWS
    )


def test_parses_archived_lines_by_position_and_by_header():
    assert (
        collect_sorted_rows(csv_files.parse_by_position(make_lines_df(CSV_LINES)))
        == EXPECTED_ROWS
    )
    assert (
        collect_sorted_rows(
            csv_files.parse_by_header(make_lines_df(CSV_LINES)).payments
        )
        == EXPECTED_ROWS
    )


def test_uses_per_file_headers_and_rejects_files_missing_required_columns():
    parsed = csv_files.parse_by_header(
        make_lines_df(
            [" isFraud ,transaction_type,STEP,step", "1,DEBIT,5,6"],
            ["transaction_type,type,isfraud", "ignored,CASH_IN,0"],
            ["step,isfraud", "1,0"],
            ["step,type", "1,DEBIT"],
        )
    )
    assert collect_sorted_rows(parsed.payments, "step", "type", "isfraud") == [
        (None, "CASH_IN", 0),
        (5, "DEBIT", 1),
    ]
    assert collect_sorted_rows(parsed.refused) == [(2, "type"), (3, "isfraud")]


def test_finds_header_when_file_spans_multiple_partitions(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join(["isfraud,type,step", *(f"0,DEBIT,{step}" for step in range(500))])
    )
    (tmp_path / "b.csv").write_text(
        "\n".join(
            ["step,type,isfraud", *(f"{step},DEBIT,0" for step in range(500, 600))]
        )
    )
    with settings_applied(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines_df = csv_files.read_lines(spark, str(tmp_path))
    assert collect_sorted_rows(
        csv_files.parse_by_header(lines_df).payments, "step"
    ) == [(step,) for step in range(600)]
