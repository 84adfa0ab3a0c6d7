"""Column selection stages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from regiocast.features.stage import Stage
from regiocast.operators.columns import columns_of_type, select_columns, require_columns
from regiocast.operators.profile import MAX_MISSING_SHARE, count_missing


@dataclass(eq=False)
class KeepColumns(Stage, Transformer):
    """Selects a fixed list of columns and raises an error listing any that are missing."""

    columns: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return select_columns(df, self.columns)


@dataclass(eq=False)
class FreezeColumns(Stage, Estimator):
    """Records the columns seen during fitting so later inputs are projected to the same ones."""

    def _fit(self, df: DataFrame) -> KeepColumns:
        return KeepColumns(df.columns)


@dataclass(eq=False)
class UsableColumns(KeepColumns):
    """A fitted :class:`SparseColumnFilter`, including the null fraction of every input column."""

    null_shares: dict[str, float | None]


@dataclass(eq=False)
class SparseColumnFilter(Stage, Estimator):
    """Selects ``always_keep`` plus numeric columns with a null fraction up to ``max_missing``."""

    always_keep: Sequence[str] = ()
    max_missing: float = MAX_MISSING_SHARE

    def _fit(self, df: DataFrame) -> UsableColumns:
        require_columns(df, self.always_keep)
        profile = count_missing(df, df.columns, max_missing=self.max_missing).collect()
        sparse_cols = {row.column_name for row in profile if row.is_sparse}
        selected_cols = set(columns_of_type(df, NumericType)) - sparse_cols | set(
            self.always_keep
        )
        null_shares = dict.fromkeys(df.columns)
        null_shares |= {row.column_name: row.perc_missing for row in profile}
        return UsableColumns(
            [name for name in df.columns if name in selected_cols], null_shares
        )
