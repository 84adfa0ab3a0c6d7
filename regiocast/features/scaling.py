"""Stages that scale features so that regions of different sizes are comparable."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sqrt, var_pop, when

from regiocast.features.imputation import bounded_mean
from regiocast.features.stage import Stage
from regiocast.functions.sql import double_literal
from regiocast.operators.columns import nan_to_null_exprs, with_sql_columns
from regiocast.operators.reshape import aggregate_per_column

SHARE_PREFIX = "relative_"

logger = logging.getLogger(__name__)


@dataclass(eq=False)
class Shares(Stage, Transformer):
    """Divides count columns by their base column, giving null if either is missing or the base is 0.

    Shares are added as new columns named with ``prefix``, or overwrite the counts if it is empty,
    and are always computed from the original values. A count column that is not in the input is
    skipped with a warning; a base column that is not in the input raises an error.
    """

    counts_by_base: Mapping[str, Sequence[str]]
    prefix: str = SHARE_PREFIX

    def _transform(self, df: DataFrame) -> DataFrame:
        share_exprs = {}
        for base_col, denominator in nan_to_null_exprs(
            df, list(self.counts_by_base)
        ).items():
            count_cols = self.counts_by_base[base_col]
            missing_cols = [name for name in count_cols if name not in df.columns]
            if missing_cols:
                logger.warning(
                    "No share of %s for absent columns: %s",
                    base_col,
                    ", ".join(missing_cols),
                )
            count_exprs = nan_to_null_exprs(
                df, [name for name in count_cols if name not in missing_cols]
            )
            share_exprs |= {
                self.prefix + name: f"try_divide({numerator}, {denominator})"
                for name, numerator in count_exprs.items()
            }
        return with_sql_columns(df, share_exprs)


@dataclass(eq=False)
class Rescale(Stage, Transformer):
    """Scales each column to (x - offset) / divisor and fills null results with ``missing``."""

    offsets: dict[str, float | None]
    divisors: dict[str, float]
    missing: float | None = None

    def _transform(self, df: DataFrame) -> DataFrame:
        scaled_exprs = {}
        for name, col_expr in nan_to_null_exprs(df, list(self.offsets)).items():
            offset, divisor = map(
                double_literal, (self.offsets[name], self.divisors[name])
            )
            fill_literal = double_literal(self.missing)
            scaled_exprs[name] = (
                f"coalesce(({col_expr} - {offset}) / {divisor}, {fill_literal})"
            )
        return with_sql_columns(df, scaled_exprs)


@dataclass(eq=False)
class RangeScaler(Stage, Estimator):
    """Fits min-max scaling to [0, 1]; constant columns become 0 and nulls are preserved."""

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> Rescale:
        min_value = F.min("value").cast("double")
        max_value = F.max("value").cast("double")
        return _fit_rescale(
            df, self.columns, min_value, max_value - min_value, missing=None
        )


@dataclass(eq=False)
class Standardizer(Stage, Estimator):
    """Fits mean imputation and standardisation for each column in a single pass.

    The divisor is the population standard deviation of the imputed column, or 1 if that is 0.
    """

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> Rescale:
        variance = var_pop("value") * count("value") / count("*")
        stddev = when(F.min("value") < F.max("value"), sqrt(variance))
        return _fit_rescale(
            df, self.columns, bounded_mean("value"), stddev, missing=0.0
        )


def _fit_rescale(
    df: DataFrame,
    columns: Sequence[str],
    offset_agg: Column,
    scale_agg: Column,
    missing: float | None,
) -> Rescale:
    offsets = dict.fromkeys(columns)
    divisors = dict.fromkeys(columns, 1.0)
    if columns:
        for name, offset, scale in aggregate_per_column(
            df, columns, [offset_agg, scale_agg]
        ).collect():
            offsets[name], divisors[name] = offset, scale or 1.0
    return Rescale(offsets, divisors, missing)
