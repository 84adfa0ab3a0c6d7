"""Selecting, validating, renaming and transforming columns."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType

from regiocast.functions.sql import quote, quote_all
from regiocast.functions.text import normalize_name


class MissingColumnsError(ValueError):
    """Raised when a DataFrame lacks required columns."""


def require_columns(
    df: DataFrame, names: Iterable[str], description: str = "The table"
) -> None:
    """Raise :class:`MissingColumnsError` listing all ``names`` that are not columns of ``df``."""
    present = set(df.columns)
    missing = [name for name in dict.fromkeys(names) if name not in present]
    if missing:
        raise MissingColumnsError(f"{description} lacks columns: {', '.join(missing)}")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns by their literal names."""
    require_columns(df, names)
    return df.selectExpr(*quote_all(names))


def columns_of_type(df: DataFrame, *data_types: type[DataType]) -> list[str]:
    """Return the names of the columns whose type is one of ``data_types``, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or add columns in one projection. Each SQL expression sees the original values."""
    if not expressions:
        return df
    projection = {name: quote(name) for name in df.columns}
    projection |= {name: f"{sql} AS {quote(name)}" for name, sql in expressions.items()}
    return df.selectExpr(*projection.values())


def nan_to_null_exprs(df: DataFrame, names: Sequence[str]) -> dict[str, str]:
    """Return a SQL expression per column that converts NaN to null, since both mean missing."""
    require_columns(df, names)
    float_columns = set(columns_of_type(df, DoubleType, FloatType))
    return {
        name: f"nanvl({quote(name)}, NULL)" if name in float_columns else quote(name)
        for name in names
    }


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace every NaN with null. A single NaN would otherwise propagate into a sum or mean."""
    return with_sql_columns(
        df, nan_to_null_exprs(df, columns_of_type(df, DoubleType, FloatType))
    )


def rename_and_subset(
    df: DataFrame,
    renames: Mapping[str, str],
    *,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Rename the columns that exist, then keep or drop columns by their new names."""
    renamed_df = _rename_columns(df, [renames.get(name, name) for name in df.columns])
    require_columns(renamed_df, drop)
    selected_columns = renamed_df.columns if keep is None else keep
    return select_columns(
        renamed_df, [name for name in selected_columns if name not in drop]
    )


def normalize_names(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Normalise source column names to their canonical form; raise if any names collide."""
    return _rename_columns(df, [normalize_name(name, renames) for name in df.columns])


def union_tables(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by name, allowing for schema drift; output columns are sorted by name.

    Missing columns are filled with null. Numeric types are widened to a common type, and a
    column with any other type conflict is cast to string so that no value is lost.
    """
    types_by_column = defaultdict(set)
    for df in dfs:
        for field in df.schema:
            is_numeric = isinstance(field.dataType, NumericType)
            types_by_column[field.name].add(
                "number" if is_numeric else field.dataType.simpleString()
            )
    conflicting_columns = {
        name for name, types in types_by_column.items() if len(types - {"void"}) > 1
    }
    aligned_dfs = [
        with_sql_columns(
            df,
            {
                name: f"string({quote(name)})"
                for name in conflicting_columns & set(df.columns)
            },
        )
        for df in dfs
    ]
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        aligned_dfs,
    )
    return select_columns(union_df, sorted(types_by_column))


def find_duplicate_names(names: Iterable[str]) -> list[str]:
    """Return the names that occur more than once, sorted."""
    return sorted(name for name, count in Counter(names).items() if count > 1)


def _rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    if duplicates := find_duplicate_names(names):
        raise ValueError(f"Several columns would be named: {', '.join(duplicates)}")
    return df.toDF(*names)
