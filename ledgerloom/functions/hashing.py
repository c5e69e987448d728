"""Payment row hashes and party ids. Both are derived deterministically from content, so no lookup is needed."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_join, expr, sha2, upper

from ledgerloom.schemas import MONEY_COLUMNS, PAYMENT_COLUMNS

# Id format: the prefix, an underscore, and the first ID_DIGITS uppercase hex digits of the name's SHA-256.
CUSTOMER_PREFIX = "CU"
ACCOUNT_PREFIX = "AC"
ID_DIGITS = 16


def derive_party_id(prefix: str, name: str, digits: int = ID_DIGITS) -> Column:
    """Derive a deterministic id from a party's name, such as ``CU_AB861DC170DC2E43`` from ``C1``."""
    return expr(f"concat('{prefix}_', upper(left(sha2({name}, 256), {digits})))")


def format_money(value: str) -> Column:
    """Format a double with at most six decimal places, no exponent and no trailing zeros.

    The first two branches are fast paths that give the same output for whole amounts and whole cents.
    """
    return expr(f"""
        CASE WHEN {value} = rint({value}) AND abs({value}) < 1e16 THEN string(bigint({value}))
             WHEN {value} = rint({value} * 100) / 100 AND abs({value}) < 1e7 THEN string({value})
             WHEN abs({value}) < 1e16
                  THEN trim(TRAILING '.' FROM trim(TRAILING '0' FROM string(CAST({value} AS decimal(22,6)))))
             WHEN {value} IS NOT NULL THEN {_format_large_double(value)}
        END""")


def _format_large_double(value: str) -> str:
    """Build SQL that formats a double of magnitude >= 1e16 as its shortest round-trip digits, padded with zeros."""
    candidates = ", ".join(
        f"format_string('%.{precision}e', abs({value}))" for precision in (14, 15, 16)
    )
    padded_digits = "rpad(replace(split_part(form, 'e', 1), '.'), int(split_part(form, 'e', 2)) + 1, '0')"
    round_trip_candidates = (
        f"filter(array({candidates}), form -> double(form) = abs({value}))"
    )
    return f"concat(if({value} < 0, '-', ''), get(transform({round_trip_candidates}, form -> {padded_digits}), 0))"


def _payment_fields_as_strings() -> Column:
    string_cols = (
        format_money(name) if name in MONEY_COLUMNS else expr(f"string({name})")
        for name in PAYMENT_COLUMNS
    )
    return array(*string_cols)


def source_hash() -> Column:
    """Return the lowercase SHA-256 of a normalised payment's non-null values, joined by ``|``."""
    return sha2(array_join(_payment_fields_as_strings(), "|"), 256)


def positional_hash() -> Column:
    """Return the uppercase SHA-256 of a normalised payment, encoding each null as an empty field."""
    return upper(sha2(array_join(_payment_fields_as_strings(), "|", ""), 256))
