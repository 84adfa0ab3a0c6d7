"""Numeric parsing and arithmetic that return null for missing or invalid results, never raising."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    regexp_extract,
    replace,
    rint,
    when,
)

from regiocast.functions.sql import double_literal, quote

DIGITS = "[0-9]+"
PLAIN_DECIMAL = r"[+-]?[0-9]+(?:\.[0-9]+)?"
DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
COMMA_DECIMAL = "[0-9]+(?:,[0-9]+)?"


def parse_as(text: Column | str, pattern: str, data_type: str) -> Column:
    """Cast strings that fully match ``pattern``; return null on a mismatch or a failed cast."""
    return _extract_full_match(text, pattern).try_cast(data_type)


def parse_comma_decimal(text: Column | str) -> Column:
    """Parse a number with a decimal comma, such as ``12,5``."""
    return replace(
        _extract_full_match(text, COMMA_DECIMAL), lit(","), lit(".")
    ).try_cast("double")


def whole_number(value: Column, factor: float = 1) -> Column:
    """Multiply by ``factor`` and round half to even, e.g. to convert thousands to units."""
    return rint(value * factor).cast("bigint")


def weighted_sum(weights: Mapping[str, float], constant: float = 0.0) -> Column:
    """Return the weighted sum of the columns plus ``constant``; null if any is null or NaN."""
    terms = [
        f"{double_literal(weight)} * {quote(name)}" for name, weight in weights.items()
    ]
    return expr(f"nanvl({_balanced_sum([double_literal(constant), *terms])}, NULL)")


def total(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def zero_if_below(value: Column, threshold: float) -> Column:
    """Set values below ``threshold`` to 0 to suppress numerical noise."""
    return when(value < threshold, 0.0).otherwise(value)


def _extract_full_match(text: Column | str, pattern: str) -> Column:
    return regexp_extract(text, rf"\A(?:{pattern})\z", 0)


def _balanced_sum(terms: Sequence[str]) -> str:
    """Sum as a balanced tree; a chain of hundreds of additions would nest too deeply for Spark."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
