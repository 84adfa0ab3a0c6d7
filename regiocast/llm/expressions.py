"""Helpers for complex column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``; inlined in a lambda it would run per element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]
