"""Rule-based labelling: each row gets the label of the first matching condition."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ledgerloom.functions.literals import quoted

Rule = tuple[str, str]


def sql_in(column: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate that tests ``column`` against ``values``."""
    return f"{column} IN ({', '.join(map(quoted, values))})"


def label_by_first_match(rules: Iterable[Rule], default: str | None = None) -> Column:
    """Build a ``CASE`` expression from ordered ``(label, SQL condition)`` pairs. A null condition does not match."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {quoted(label)}" for label, condition in rules
    )
    return expr(
        f"CASE {when_clauses} ELSE {'NULL' if default is None else quoted(default)} END"
    )
