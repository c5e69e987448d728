"""Reference SQL (DuckDB dialect) for the queries with exact results, written for clarity rather than scale.

The tests validate the Spark code against these statements, which are not installed with the package.
In the templates in the ``sql`` directory, ``{{ name }}`` includes another file as a subquery, and
``{{ ratio(a; b; precision; scale) }}`` expands to the exact quotient rounded half away from zero.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+) }}")
_RATIO_PATTERN = re.compile(r"\{\{ ratio\(([^;]+); ([^;]+); (\d+); (\d)\) }}")


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Load and render the named SQL definition, ready to run against views of the input tables."""
    return render_sql_template((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def render_sql_template(template: str) -> str:
    """Expand the subquery and ratio placeholders in a SQL template."""
    with_ratios = _RATIO_PATTERN.sub(
        lambda match: _rounded_division_sql(*match.groups()), template
    )
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", with_ratios
    )


def _rounded_division_sql(
    numerator: str, denominator: str, precision: str, scale: str
) -> str:
    dividend, divisor = (
        f"(({value})::DECIMAL(30, 6) * 1000000)::HUGEINT"
        for value in (numerator, denominator)
    )
    magnitude = f"(2 * {10 ** int(scale)} * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    unscaled_value = f"sign({dividend}) * sign({divisor}) * ({magnitude})"
    return f"(({unscaled_value})::DECIMAL(30, 0) * {10 ** -int(scale):.{scale}f})::DECIMAL({precision}, {scale})"
