"""A small synthetic dataset of edge cases: ties, hot keys, missing values and deliberately malformed text."""

import csv
import hashlib
import io
import random
from decimal import Decimal
from pathlib import Path

from ledgerloom.schemas import (
    BALANCE_COLUMNS,
    MONEY_COLUMNS,
    PAYMENT_COLUMNS,
    PAYMENT_TYPES,
)
from tests.support import (
    LOADED_AT,
    add_delivery_metadata,
    make_fact,
    add_fact_keys,
    make_payment,
    write_inputs,
)

HOT_KEY = "M1"
EDGE_CASE_NAMES = ["Ç支店", "C\t", 'C "a, b"', "C'; --\\", "C|1", "C${x}", "C" * 300]
NAMES = [*(f"C{n}" for n in range(60)), "M2", "M3", "c1", "X1", *EDGE_CASE_NAMES]
PADDINGS = (" {} ", "\N{NO-BREAK SPACE}{}", " ", "\N{IDEOGRAPHIC SPACE}")
AMOUNTS = (0.004, 0.005, 1.005, 9.0, 10.0, 10.0, 90.0, 100.0, 100.0, 2500.5, 999999.99)
STEPS = (-40, 0, 28, 29, 30, 52, 59, 60, 309, 310, 369, 370, 392, 393, 395, 400)


def write(output_dir: Path) -> str:
    rng = random.Random(7)
    return write_inputs(
        output_dir,
        payments_raw=_make_dirty_payments(rng, 400),
        payment_lines=_make_csv_lines(rng),
        payment_feed=add_delivery_metadata(
            [make_payment(), *_make_dirty_payments(rng, 200, later=30), make_payment()],
            hours_apart=5,
        ),
        booked_payments=_make_fact_rows(rng),
        booked_accounts=_make_accounts(),
        booked_customers=_make_customers(),
    )


def _make_id(prefix: str, name: str) -> str:
    return f"{prefix}_{hashlib.sha256(name.encode()).hexdigest()[:16].upper()}"


def _random_party(rng: random.Random) -> str:
    return HOT_KEY if rng.random() < 0.35 else rng.choice(NAMES)


def _make_dirty_payments(rng: random.Random, count: int, later: int = 0) -> list[dict]:
    rows = []
    for _ in range(count):
        step = rng.choice(STEPS) + later
        payment_type = rng.choice(PAYMENT_TYPES)
        amount = rng.choice(AMOUNTS)
        row = make_payment(
            step, payment_type, amount, _random_party(rng), _random_party(rng)
        )
        corruptions = [
            {rng.choice(PAYMENT_COLUMNS): None},
            {
                rng.choice(MONEY_COLUMNS): rng.choice(
                    [float("nan"), float("inf"), -0.0, 0.0, -1.0, 0.0000005]
                )
            },
            {"newbalanceorig": 1e17},
            {
                "type": rng.choice(
                    [f" {row['type'].lower()} ", f"{row['type']}\t", "", " ", "débit"]
                )
            },
            {"nameorig": rng.choice(PADDINGS).format(row["nameorig"])},
            {},
        ]
        rows += [row] + [row | rng.choice(corruptions)] * rng.choice([0, 0, 1, 2])
    return rows + [dict.fromkeys(PAYMENT_COLUMNS)] * (count // 2)


def _make_csv_lines(rng: random.Random) -> list[tuple]:
    def to_csv_line(values, quoting) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
        return buffer.getvalue()

    layouts = [
        PAYMENT_COLUMNS,
        PAYMENT_COLUMNS[::-1],
        ("note", *PAYMENT_COLUMNS, "amount", ""),
        PAYMENT_COLUMNS[:9],
    ]
    files = [[""] + ["1,DEBIT"] * 2, [",".join(PAYMENT_COLUMNS)]]
    for columns, quoting in zip(layouts, [csv.QUOTE_MINIMAL, csv.QUOTE_ALL] * 2):
        header = to_csv_line(columns, quoting).replace('"type"', '" Transaction_Type "')
        body = [
            to_csv_line([row.get(name) for name in columns], quoting)
            for row in _make_dirty_payments(rng, 60)
        ]
        malformed = ["12.0,DEBIT", "#1e2,x,1d,y,0x10,1_0, z ,.5,5.,1E0,+0,7,8"]
        files.append(
            [header, *body, "", " \t", "\N{IDEOGRAPHIC SPACE}", header, *malformed]
        )
    return [
        (file_id, 5 + 3 * n, text)
        for file_id, lines in enumerate(files)
        for n, text in enumerate(lines)
    ]


def _make_fact_rows(rng: random.Random) -> list[dict]:
    rows = [
        make_fact(
            _make_id("AC", _random_party(rng)),
            _make_id("AC", _random_party(rng)),
            rng.choice(STEPS),
            rng.choice(
                [
                    "0",
                    "-5",
                    "0.01",
                    "9",
                    "10",
                    "10",
                    "90",
                    "100",
                    "100",
                    f"{rng.uniform(1, 5000):.2f}",
                ]
            ),
            rng.choice(
                [*PAYMENT_TYPES, "TRANSFER", "CASH_OUT", "transfer", ' "odd", type ']
            ),
            isfraud=rng.choice([0] * 12 + [1, 1, 2, -1]),
            isflaggedfraud=rng.choice([0, 0, 0, 1, 2]),
            **{name: Decimal(rng.choice([0, 0, 50])) for name in BALANCE_COLUMNS},
        )
        for _ in range(330)
    ]
    duplicate_hash = hashlib.sha256(
        b"1|TRANSFER|10|C1|1000000|999990|C2|0|10|0|0"
    ).hexdigest()
    return add_fact_keys(
        rows
        + [
            make_fact(
                _make_id("AC", "C1"), _make_id("AC", "C2"), source_hash=duplicate_hash
            )
        ]
        * 2
    )


def _make_accounts() -> list[dict]:
    """Build accounts, omitting the first few names, giving one customer many, and duplicating one account number."""
    owner_ids = {name: _make_id("CU", "C10") for name in NAMES[10:20]} | {
        name: f"CU_{name}" for name in EDGE_CASE_NAMES
    }
    return [
        {
            "account_id": _make_id("AC", name),
            "account_number": "C8" if name == "C7" else name,
            "customer_id": owner_ids.get(name, _make_id("CU", name)),
            "account_type": "MERCHANT" if name.startswith("M") else "CUSTOMER",
            "account_status": "INACTIVE",
            "created_at": LOADED_AT,
        }
        for name in [HOT_KEY, *NAMES[4:]]
    ]


def _make_customers() -> list[tuple]:
    """Build customers, including one whose name differs from the name its ID was derived from."""
    return [
        (
            _make_id("CU", name),
            "renamed" if name == "C7" else name,
            "RETAIL",
            "OLD",
            LOADED_AT,
        )
        for name in NAMES[5:]
    ]
