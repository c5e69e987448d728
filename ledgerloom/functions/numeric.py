"""Exact money arithmetic: every quotient is rounded once, half away from zero."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

# Spark divides two decimals of this type exactly and rounds the quotient once, to six decimal places.
_WIDE_DECIMAL_TYPE = "decimal(38,6)"
_WIDE_DECIMAL_SCALE = 6


def safe_divide(
    numerator: str, denominator: str, precision: int = 9, scale: int = 6
) -> Column:
    """Divide exact numeric values, returning ``decimal(precision, scale)``, or null if the denominator is zero.

    For a scale below six, the decimal point is shifted before dividing to avoid double rounding,
    which would round 0.0049996 up to 0.01.
    """
    if scale > _WIDE_DECIMAL_SCALE:
        raise ValueError(
            f"A ratio has at most {_WIDE_DECIMAL_SCALE} decimal places, not {scale}"
        )
    scale_factor = 10 ** (_WIDE_DECIMAL_SCALE - scale)
    quotient = f"try_divide(CAST({numerator} AS {_WIDE_DECIMAL_TYPE}), CAST({denominator} AS {_WIDE_DECIMAL_TYPE}) * {scale_factor})"
    return expr(f"CAST({quotient} * {scale_factor} AS decimal({precision},{scale}))")


def divide_by_count(numerator: str, count: str) -> Column:
    """Divide an integer by a count like ``safe_divide``, but using much faster 64-bit integer arithmetic.

    Intended for per-customer rows. The numerator must stay below four trillion to avoid overflow.
    """
    rounding_offset = f"if({numerator} < 0, -({count}), {count})"
    scaled_quotient = (
        f"(2000000L * ({numerator}) + {rounding_offset}) div nullif(2L * ({count}), 0)"
    )
    return expr(
        f"CAST(CAST({scaled_quotient} AS decimal(10,0)) * 0.000001 AS decimal(9,6))"
    )


def percent(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to four decimal places."""
    return safe_divide(f"100 * ({part})", total, scale=4)


def sum_money(amount: str) -> Column:
    """Sum monetary amounts exactly, returning 0 for empty or all-null input."""
    return expr(f"CAST(coalesce(sum({amount}), 0) AS {MONEY_TOTAL_TYPE})")


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null, and normalise negative zero to zero."""
    return expr(f"if(abs({value}) < double('inf'), {value} + 0D, NULL)")


def cast_or_fail(column: str, data_type: str) -> Column:
    """Cast a required column, failing the job on overflow whether or not ANSI mode is on."""
    error_message = f"concat('{column} does not fit {data_type}: ', {column})"
    return expr(
        f"coalesce(try_cast({column} AS {data_type}), raise_error({error_message}))"
    )
