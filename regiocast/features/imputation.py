"""Stages that impute missing values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least
from pyspark.sql.types import NumericType

from regiocast.features.stage import Stage
from regiocast.functions.sql import double_literal, text_literal
from regiocast.operators.columns import (
    columns_of_type,
    nan_to_null_exprs,
    with_sql_columns,
)
from regiocast.operators.fill import FillRule, fill_gaps
from regiocast.operators.quantiles import medians
from regiocast.operators.reshape import aggregate_per_column
from regiocast.panel import Panel


def bounded_mean(col_name: str) -> Column:
    """Return the mean clamped to [min, max], so rounding cannot make a constant appear to vary."""
    value = col(col_name).cast("double")
    return least(greatest(avg(value), F.min(value)), F.max(value))


def column_means(table: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the mean of each column's non-missing values, or None if it has none."""
    means_df = aggregate_per_column(table, columns, [bounded_mean("value")])
    return dict.fromkeys(columns) | dict(means_df.collect())


_STRATEGIES = {
    "mean": column_means,
    "median": medians,
    "approximate_median": partial(medians, rank_error=0.009),
}


@dataclass(eq=False)
class FillValues(Stage, Transformer):
    """Fills missing values with a constant number or string per column; None leaves them null."""

    values: dict[str, float | str | None]

    def _transform(self, table: DataFrame) -> DataFrame:
        fill_exprs = {}
        for name, col_expr in nan_to_null_exprs(table, list(self.values)).items():
            value = self.values[name]
            fill_literal = (
                text_literal(value) if isinstance(value, str) else double_literal(value)
            )
            fill_exprs[name] = f"coalesce({col_expr}, {fill_literal})"
        return with_sql_columns(table, fill_exprs)


@dataclass(eq=False)
class CentreImputer(Stage, Estimator):
    """Learns each column's ``mean``, ``median`` or ``approximate_median`` as its fill value.

    Defaults to all numeric columns. Unlike MLlib's imputer, it never truncates the fill value for
    an integer column and accepts all-null columns.
    """

    columns: Sequence[str] | None = None
    strategy: str = "mean"

    def _fit(self, table: DataFrame) -> FillValues:
        if self.strategy not in _STRATEGIES:
            raise ValueError(
                f"Unknown strategy {self.strategy!r}; choose from {list(_STRATEGIES)}"
            )
        columns = (
            columns_of_type(table, NumericType)
            if self.columns is None
            else self.columns
        )
        return FillValues(_STRATEGIES[self.strategy](table, columns) if columns else {})


@dataclass(eq=False)
class SeriesFiller(Stage, Transformer):
    """Fills gaps in each entity's time series; see :class:`~regiocast.operators.fill.FillRule`.

    ``columns`` defaults to all numeric columns except the panel keys.
    """

    entity: Sequence[str]
    period: str
    columns: Sequence[str] | None = None
    method: str = "linear"
    direction: str = "forward"
    limit: int | None = None
    area: str | None = None

    def _transform(self, table: DataFrame) -> DataFrame:
        panel = Panel(self.entity, self.period)
        numeric_cols = [
            name
            for name in columns_of_type(table, NumericType)
            if name not in panel.keys
        ]
        columns = numeric_cols if self.columns is None else self.columns
        fill_rule = FillRule(self.method, self.direction, self.limit, self.area)
        return fill_gaps(table, panel, dict.fromkeys(columns, fill_rule))
