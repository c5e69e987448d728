"""Test column expressions against exact arithmetic in Python."""

import hashlib
import random
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import expr

from ledgerloom.functions.hashing import (
    format_money,
    derive_party_id,
    positional_hash,
    source_hash,
)
from ledgerloom.functions.literals import array_literal
from ledgerloom.functions.numeric import divide_by_count, safe_divide
from ledgerloom.functions.text import parse_double, parse_integer
from tests.support import make_payment, make_raw_payments_df, table

HIGH_PRECISION_CONTEXT = Context(prec=400, rounding=ROUND_HALF_UP)


def evaluate(column, schema, rows):
    return [row[0] for row in table(schema, rows).select(column).collect()]


def divide_half_up(numerator, denominator, places):
    if not denominator:
        return None
    quotient = Fraction(numerator) / Fraction(denominator) * 10**places
    return Decimal(
        int(abs(quotient) + Fraction(1, 2)) * (1 if quotient > 0 else -1)
    ).scaleb(-places)


@pytest.mark.parametrize("places", [2, 4, 6])
def test_safe_divide_avoids_double_rounding_near_ties(places):
    rng = random.Random(places)
    denominator = Decimal(10) ** 24
    tie_numerator = denominator * 5 / 10 ** (places + 1)
    pairs = [
        (tie_numerator + Decimal(offset) / 100, denominator) for offset in (-1, 0, 1)
    ] + [(-tie_numerator, denominator), (Decimal(1), Decimal(0))]
    pairs += [
        (Decimal(rng.randint(-(10**9), 10**9)) / 100, Decimal(rng.randint(-400, 400)))
        for _ in range(300)
    ]
    actual = evaluate(
        safe_divide("a", "b", 28, places), "a decimal(28,2), b decimal(28,2)", pairs
    )
    assert actual == [divide_half_up(a, b, places) for a, b in pairs]


def test_divide_by_count_is_exact():
    pairs = [
        (a, b)
        for a in range(-9, 40)
        for b in (0, 1, 3, 128, 640, 2_000_000, 4 * 10**12)
    ]
    assert evaluate(divide_by_count("a", "b"), "a bigint, b bigint", pairs) == [
        divide_half_up(a, b, 6) for a, b in pairs
    ]


def test_format_money_uses_shortest_representation_at_all_magnitudes():
    rng = random.Random(1)
    values = [0.0, -0.0, 4e-7, -4e-7, 5e-7, 0.01, 1.005, 9999999.99, 1e7, 10000000.01]
    values += [1e16, 1e17, 2e23, -1e300, 1.7976931348623157e308]
    values += [
        round(
            rng.uniform(-1, 1) * 10 ** rng.randint(0, 15), rng.choice([0, 1, 2, 2, 9])
        )
        for _ in range(3000)
    ]
    values += [
        float(f"{rng.randint(1, 10**14)}e{rng.randint(3, 290)}") for _ in range(500)
    ]

    def format_expected(value):
        return f"{HIGH_PRECISION_CONTEXT.normalize(HIGH_PRECISION_CONTEXT.plus(HIGH_PRECISION_CONTEXT.quantize(Decimal(repr(value)), Decimal('1e-6')))):f}"

    assert evaluate(
        format_money("x"), "x double", [(value,) for value in values]
    ) == list(map(format_expected, values))


def test_hashes_differ_in_case_and_null_handling():
    row = make_payment(
        1,
        "PAYMENT",
        10.5,
        "C1",
        "",
        oldbalanceorg=100.0,
        newbalanceorig=None,
        newbalancedest=0.25,
    )
    source_digest, positional_digest = (
        make_raw_payments_df(row).select(source_hash(), positional_hash()).first()
    )
    assert (
        source_digest
        == hashlib.sha256(b"1|PAYMENT|10.5|C1|100||0|0.25|0|0").hexdigest()
    )
    assert (
        positional_digest
        == hashlib.sha256(b"1|PAYMENT|10.5|C1|100|||0|0.25|0|0").hexdigest().upper()
    )


def test_derive_party_id():
    assert evaluate(derive_party_id("CU", "name"), "name string", [("C1",)]) == [
        "CU_AB861DC170DC2E43"
    ]


def test_parse_double_accepts_only_plain_finite_numbers():
    valid_cases = {" 1.5E+03 ": 1500.0, "-.5": -0.5, "+5.": 5.0, "1e-999": 0.0}
    invalid_inputs = [
        "",
        " ",
        "n/a",
        "1,250.00",
        "12.5.0",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x10",
        "\t1",
        "1\n",
        "١",
        None,
    ]
    actual = evaluate(
        parse_double("text"),
        "text string",
        [(text,) for text in [*valid_cases, *invalid_inputs]],
    )
    assert actual == [*valid_cases.values()] + [None] * len(invalid_inputs)


def test_parse_integer_preserves_precision_and_rejects_fractions():
    cases = {
        " +12 ": 12,
        "12.0": 12,
        "1.2E1": 12,
        "-0.0": 0,
        "9223372036854775807": 2**63 - 1,
        "9007199254740993.0": 2**53 + 1,
        "9223372036854775808": None,
        "1.5": None,
        "1e-999999999": None,
        "1e999999999": None,
    }
    assert evaluate(
        parse_integer("text", "bigint"), "text string", [(text,) for text in cases]
    ) == list(cases.values())
    assert evaluate(
        parse_integer("text", "int"), "text string", [("2147483648",), ("3e9",)]
    ) == [None, None]


def test_array_literal_preserves_special_characters(spark):
    # Synthetic strings that would break out of an improperly escaped SQL literal.
    texts = ["'); --", "back\\", '"', "${env:HOME}", "line\nbreak", "支店😀", "\0", ""]
    assert (
        spark.range(1).select(expr(array_literal(texts, "string"))).first()[0] == texts
    )
