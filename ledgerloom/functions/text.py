"""Numeric parsing, type inference and whitespace trimming for raw string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, lit

from ledgerloom.functions.numeric import finite_or_null

# All Unicode whitespace characters; the ideographic space U+3000 has the highest code point.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

# Stricter than a cast, which would also accept "1d", "0x1p3" and "NaN".
_INTEGER_PATTERN = r"r'^ *[+-]?[0-9]+ *\z'"
_NUMBER_PATTERN = r"r'^ *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z'"
_ZERO_PATTERN = r"r'^ *[+-]?(?:0++\.?0*|\.0+)(?:[eE][+-]?[0-9]+)? *\z'"
_NON_FINITE_PATTERN = r"r'(?i)^ *[+-]?(?:nan|inf|infinity) *\z'"

# Candidate types for schema inference, narrowest first.
INFERRED_TYPES = ("bigint", "double", "string")


def strip_white_space(text: str) -> Column:
    """Trim leading and trailing whitespace, including tabs and Unicode spaces."""
    return btrim(expr(text), lit(WHITESPACE))


def parse_double(text: str) -> Column:
    """Parse a finite number in decimal or scientific notation, returning null for anything else."""
    return finite_or_null(
        f"try_cast(if({text} RLIKE {_NUMBER_PATTERN}, {text}, NULL) AS double)"
    )


def parse_integer(text: str, data_type: str) -> Column:
    """Parse an integer as ``data_type``, accepting ``12.0`` and ``1E3``. Return null if invalid or out of range."""
    integral_value = f"get(filter(array(try_cast({text} AS decimal(38,19))), exact -> exact = floor(exact)), 0)"
    return expr(f"""
        CASE WHEN {text} RLIKE {_INTEGER_PATTERN} THEN try_cast({text} AS {data_type})
             WHEN {text} RLIKE {_ZERO_PATTERN} THEN CAST(0 AS {data_type})
             WHEN {text} RLIKE {_NUMBER_PATTERN} AND abs(try_cast({text} AS double)) BETWEEN 1 AND 1e19
                  THEN try_cast({integral_value} AS {data_type})
        END""")


def infer_type_index(text: str) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that can represent the value."""
    return expr(f"""
        CASE WHEN {text} RLIKE {_INTEGER_PATTERN} AND try_cast({text} AS bigint) IS NOT NULL THEN 0
             WHEN {text} RLIKE {_NUMBER_PATTERN} OR {text} RLIKE {_NON_FINITE_PATTERN} THEN 1
             WHEN {text} IS NOT NULL THEN 2
        END""")
