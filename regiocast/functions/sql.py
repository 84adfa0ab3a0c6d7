"""Helpers for safely quoting identifiers and literals in Spark SQL.

Operators that touch every column of a wide panel build their expressions as SQL strings. Each
``Column`` operation is a call into the JVM, which adds up to seconds for hundreds of columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote a column name, which may contain dots, commas or parentheses."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    """Quote several column names."""
    return [quote(name) for name in names]


def text_literal(value: str) -> str:
    """Format ``value`` as an escaped SQL string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double_literal(value: float | None) -> str:
    """Format ``value`` as a SQL double literal that round-trips exactly."""
    if value is None:
        return "double(NULL)"
    if not math.isfinite(value):
        return f"double('{value}')"
    return f"({float(value)!r}D)"
