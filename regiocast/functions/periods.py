"""Period labels such as ``2019``, ``1e halfjaar 2019`` and ``2020 tot 2025``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import concat, contains, lit, substring, when

from regiocast.functions.numbers import parse_as
from regiocast.functions.text import last_word, matches

WHOLE_YEAR = "jaar"
HALF_YEAR = "halfjaar"


def year_of(label: Column | str) -> Column:
    """Parse a label of exactly four digits as a year; null for others, such as ``2019*``."""
    return parse_as(label, "[0-9]{4}", "int")


def closing_year(label: Column | str) -> Column:
    """Return the end year of a label, e.g. 2025 for ``2020 tot 2025``."""
    return year_of(last_word(label))


def half_year_number(label: Column | str) -> Column:
    """A sortable half-year: 201901 for ``1e halfjaar 2019``, null for other labels."""
    period_key = concat(substring(label, -4, 4), lit("0"), substring(label, 1, 1))
    return when(
        matches(label, f"[0-9]e {HALF_YEAR} [0-9]{{4}}"), period_key.try_cast("int")
    )


def period_grain(label: Column | str) -> Column:
    """Return ``halfjaar`` if the label contains that word, otherwise ``jaar`` (also for null)."""
    return when(contains(label, lit(HALF_YEAR)), HALF_YEAR).otherwise(WHOLE_YEAR)


def ceil_to_multiple(year: int, step: int) -> int:
    """Round ``year`` up to the nearest multiple of ``step``."""
    return year + -year % step


def format_minute_timestamp(timestamp: datetime) -> str:
    """Format a timestamp as a sortable ``yyyyMMddHHmm`` string for naming saved results."""
    return f"{timestamp:%Y%m%d%H%M}"
