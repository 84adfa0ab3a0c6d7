"""Pearson correlation over pairwise complete rows, so a null only affects its column's pairs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    isnull,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from regiocast.operators.columns import nan_to_null_exprs, with_sql_columns
from regiocast.operators.geometry import as_matrix
from regiocast.operators.ordering import top_n_rows
from regiocast.operators.pair_sums import (
    N_SUMS,
    correlations_from_sums,
    compute_pair_sums,
    pooled,
)
from regiocast.operators.reshape import aggregate_per_column
from regiocast.runtime import create_small_dataframe

# A column is strongly correlated with the label if the absolute correlation exceeds this.
STRONG_CORRELATION = 0.4

_PAIRS_SCHEMA = "column_a string, column_b string, r double, n_pairs bigint"


def describe_with_correlation(
    df: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Report each column's missing count, range, and ``r`` with ``label`` over ``n_pairs`` rows."""
    labelled_df = with_sql_columns(
        df, {"_label": nan_to_null_exprs(df, [label])[label]}
    )
    aggregates = [
        count("*").alias("n_rows"),
        count_if(isnull("value")).alias("num_missing"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *_pearson_aggregates(col("value"), col("_label")),
    ]
    return aggregate_per_column(labelled_df, columns, aggregates, keep=["_label"])


def strong_correlations(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    threshold: float = STRONG_CORRELATION,
) -> DataFrame:
    """Return the columns strongly correlated with ``label``, ranked by ascending ``r``."""
    correlations_df = describe_with_correlation(df, columns, label).select(
        "column_name", "r", "n_pairs"
    )
    return top_n_rows(
        correlations_df.where(F.abs("r") > threshold),
        ["r", "column_name"],
        len(columns),
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``r`` and ``n_pairs`` for each ordered pair of ``columns``; empty if ``df`` is empty.

    Each task computes per-pair sums with matrix products, which avoids exploding rows by the number
    of pairs. Only the upper triangle is shuffled, keyed by the first column, and then mirrored.
    """
    if not columns:
        return create_small_dataframe(df.sparkSession, [], _PAIRS_SCHEMA)
    value_exprs = [
        f"coalesce({expr}, double('NaN'))"
        for expr in nan_to_null_exprs(df, columns).values()
    ]
    arrays_df = df.selectExpr(f"array({', '.join(value_exprs)}) AS cells")
    partial_sums_df = arrays_df.mapInArrow(
        _compute_upper_triangle_sums, "first long, sums array<double>"
    )
    return partial_sums_df.repartition("first").mapInArrow(
        partial(_emit_symmetric_correlations, list(columns)), _PAIRS_SCHEMA
    )


def _compute_upper_triangle_sums(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a row per column with the partition's pair sums against itself and later columns."""
    batch_sums = (
        compute_pair_sums(as_matrix(batch["cells"])) for batch in filter(len, batches)
    )
    if (sums := next(batch_sums, None)) is not None:
        sums = reduce(pooled, batch_sums, sums)
        rows = [sums[:, i, i:].ravel() for i in range(sums.shape[1])]
        yield pa.record_batch({"first": range(len(rows)), "sums": rows})


def _emit_symmetric_correlations(
    names: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums_by_column: dict[int, np.ndarray] = {}
    for batch in batches:
        for i, flat_sums in zip(batch["first"].to_pylist(), batch["sums"]):
            sums = flat_sums.values.to_numpy().reshape(N_SUMS, -1)
            sums_by_column[i] = (
                pooled(sums_by_column[i], sums) if i in sums_by_column else sums
            )
    for i, sums in sums_by_column.items():
        r, counts = correlations_from_sums(sums)
        left_names = pa.repeat(names[i], len(r))
        right_names = pa.array(names[i:])
        results = {"r": pa.array(r, mask=np.isnan(r)), "n_pairs": counts}
        yield pa.record_batch(
            {"column_a": left_names, "column_b": right_names, **results}
        )
        yield pa.record_batch(
            {"column_a": right_names, "column_b": left_names, **results}
        ).slice(1)


def _pearson_aggregates(x: Column, y: Column) -> list[Column]:
    """Return the aggregates ``r`` and ``n_pairs``; ``r`` is null if either input is constant.

    On a constant input, the built-in ``corr`` fails in ANSI mode or returns floating-point noise.
    """
    both_present = x.isNotNull() & y.isNotNull()
    x = when(both_present, x)
    y = when(both_present, y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    clipped_r = when(F.abs(r) > 1, signum(r)).otherwise(r)
    return [when(both_vary, clipped_r).alias("r"), count(x).alias("n_pairs")]
