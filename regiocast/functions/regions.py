"""Helpers for region codes and names. Published tables mix rows for all levels with totals."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from regiocast.vocabulary import NATION

MUNICIPALITY = "gemeente"
DISTRICT = "wijk"
NEIGHBOURHOOD = "buurt"

# Region code prefix for each level.
LEVEL_PREFIXES = {MUNICIPALITY: "GM", DISTRICT: "WK", NEIGHBOURHOOD: "BU"}


def is_level(code: Column, level: str) -> Column:
    """Check if a code belongs to ``level``. Supports Parquet predicate pushdown on raw columns."""
    if level not in LEVEL_PREFIXES:
        raise ValueError(
            f"Unknown region level {level!r}; choose from {list(LEVEL_PREFIXES)}"
        )
    return code.startswith(LEVEL_PREFIXES[level])


def region_level(code: Column) -> Column:
    """Return the level of a region code, or null for national and unknown codes."""
    return coalesce(*[when(is_level(code, level), level) for level in LEVEL_PREFIXES])


def is_single_region(name: Column, total_marks: Iterable[str]) -> Column:
    """Check that a name is not the nation and contains none of the literal ``total_marks``."""
    condition = name != NATION
    for marker in total_marks:
        condition &= ~name.contains(marker)
    return condition
