"""Row filters for published tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when, xxhash64

from regiocast.functions.periods import HALF_YEAR, WHOLE_YEAR, period_grain
from regiocast.functions.regions import is_level
from regiocast.functions.sql import quote, quote_all
from regiocast.operators.columns import nan_to_null_exprs
from regiocast.vocabulary import PUBLISHED_CODE


def filter_subset(
    df: DataFrame,
    *,
    level: str | None = None,
    grain: str | None = None,
    equal_to: Mapping[str, object] | None = None,
    code_col: str = PUBLISHED_CODE,
    period_col: str = "perioden",
) -> DataFrame:
    """Filter by region level, period grain and column values, skipping any filter left as None."""
    if level is not None:
        df = df.where(is_level(col(code_col), level))
    if grain is not None:
        if grain not in (WHOLE_YEAR, HALF_YEAR):
            raise ValueError(f"Unknown period grain {grain!r}")
        df = df.where(period_grain(period_col) == grain)
    for name, value in (equal_to or {}).items():
        df = df.where(col(name) == value)
    return df


def exclude_values(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Drop rows where ``column`` is in ``values`` (e.g. totals or certain years), keeping nulls."""
    return df.where(isnull(column) | ~col(column).isin(*values))


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``."""
    # Use one predicate per column. With dropna's single combined predicate, the number of
    # constraints that Spark's optimizer infers doubles with each computed column.
    predicates = [
        f"{expr} IS NOT NULL" for expr in nan_to_null_exprs(df, columns).values()
    ]
    return df.where(" AND ".join(predicates)) if predicates else df


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    among: str | None = None,
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``order_by``.

    This uses an aggregation, so each task removes old revisions and duplicates before the shuffle.
    If ``among`` names a boolean column, that column is replaced by a struct of the latest row for
    which it is true, excluding the keys, or by null if there is no such row.
    """
    value_cols = (name for name in df.columns if name not in (*keys, *order_by, among))
    row = struct(*quote_all([*order_by, *value_cols]))
    flagged_aggs = [F.max(when(col(quote(among)), row)).alias(among)] if among else []
    # Spark uses a sort aggregate here. Codes share a prefix, so a leading hash compares faster.
    latest_df = df.groupBy(xxhash64(*keys), *keys).agg(
        F.max(row).alias("_newest"), *flagged_aggs
    )
    return latest_df.select("*", "_newest.*").select(*quote_all(df.columns))
