"""Helpers for safely embedding Python values as SQL literals."""

import json
from collections.abc import Iterable


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array_literal(values: Iterable, element_type: str) -> str:
    """Build a constant SQL array from a short list. Dicts become structs, and decimals stay exact.

    Values may come from input data, so they are serialized as ASCII JSON in a raw string literal, with
    single quotes and dollar signs escaped. An unescaped dollar sign could trigger Spark variable substitution.
    """
    json_str = json.dumps(list(values), default=str, separators=(",", ":"))
    escaped = json_str.replace("'", "\\u0027").replace("$", "\\u0024")
    return f"from_json(r'{escaped}', 'array<{element_type}>')"
