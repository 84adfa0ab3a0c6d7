"""Pivoting, unpivoting and aggregation helpers."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from regiocast.functions.sql import quote, quote_all, text_literal
from regiocast.operators.columns import nan_to_null_exprs


class PivotColumn(NamedTuple):
    """A pivot output column: ``name`` holds the sum of ``measure`` over the rows with ``label``."""

    name: str
    label: str
    measure: str


def pivot_sum(
    table: DataFrame,
    keys: Sequence[str],
    label_col: str,
    pivot_columns: Sequence[PivotColumn],
    *,
    keep_empty: bool = False,
) -> DataFrame:
    """Pivot long rows into ``pivot_columns``, with one row per key that has any of their labels.

    A sum is 0 if all its values are missing, and null if no rows match. Null keys are dropped;
    keys that only have other labels are retained with ``keep_empty``. All measures share a single
    aggregation, which combines rows map-side before its only shuffle and prunes unused columns.
    """
    labels = list(dict.fromkeys(column.label for column in pivot_columns))
    value_exprs = nan_to_null_exprs(table, [column.measure for column in pivot_columns])
    sums = []
    for name, label, measure in pivot_columns:
        addend = f"IF(_slot = {labels.index(label) + 1}, coalesce({value_exprs[measure]}, 0), NULL)"
        sums.append(F.expr(f"sum({addend}) AS {quote(name)}"))
    # Filter after aggregating: filtering first would evaluate each label expression twice.
    conditions = [f"{key} IS NOT NULL" for key in quote_all(keys)]
    if not keep_empty:
        conditions.append("_slot > 0")
    wide_df = (
        table.withColumn("_slot", array_position(lit(labels), col(label_col)))
        .groupBy(*keys)
        .agg(F.expr(f"any({' AND '.join(conditions)}) AS _wanted"), *sums)
    )
    return wide_df.where("_wanted").drop("_wanted")


def sum_by(
    table: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Sum each measure per key, dropping null keys. A group with only missing values sums to 0."""
    aggregates = [f"count(*) AS {quote(count_as)}"] if count_as else []
    aggregates += [
        f"coalesce(sum({expr}), 0) AS {quote(name)}"
        for name, expr in nan_to_null_exprs(table, measures).items()
    ]
    return table.dropna(subset=list(keys)).groupBy(*keys).agg(*map(F.expr, aggregates))


def numbered_cells(
    table: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``slot`` (column index) and ``value``, with NaN as null."""
    values_sql = ", ".join(nan_to_null_exprs(table, columns).values())
    return table.selectExpr(
        *quote_all(keep), f"posexplode(array({values_sql})) AS (slot, value)"
    )


def melt(
    table: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    name_as: str = "column_name",
    value_as: str = "value",
) -> DataFrame:
    """Unpivot like :func:`numbered_cells`, with each column's name instead of its index."""
    return numbered_cells(table, columns, keep).selectExpr(
        *quote_all(keep),
        f"{_slot_to_name_sql(columns)} AS {quote(name_as)}",
        f"value AS {quote(value_as)}",
    )


def aggregate_per_column(
    table: DataFrame,
    columns: Sequence[str],
    aggregates: Sequence[Column],
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute the same aggregates for many columns in one pass, with one row per ``column_name``.

    The aggregates can reference ``value``, in which NaN is null, and the ``keep`` columns. Empty
    input gives empty output. Unpivoting first keeps the generated code small for any table width,
    and runs several times faster than one aggregate per column.
    """
    summary_df = (
        numbered_cells(table, columns, [*by, *keep])
        .groupBy(*by, "slot")
        .agg(*aggregates)
    )
    named_df = summary_df.withColumn("slot", F.expr(_slot_to_name_sql(columns)))
    return named_df.withColumnRenamed("slot", "column_name")


def _slot_to_name_sql(columns: Sequence[str]) -> str:
    return f"string(array({', '.join(map(text_literal, columns))})[slot])"
