"""Projecting a panel into future periods and backtesting the projections."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import NumericType

from regiocast.functions.numbers import zero_if_below
from regiocast.functions.sql import quote, quote_all
from regiocast.operators.columns import (
    columns_of_type,
    nan_to_null_exprs,
    with_sql_columns,
)
from regiocast.operators.fill import FillRule, fill_gaps
from regiocast.operators.joins import (
    join_lookup,
    get_entities_in_period,
    semi_join,
    get_latest_period,
)
from regiocast.operators.reshape import melt
from regiocast.panel import Panel

NEGLIGIBLE_VARIANCE = 1e-20


def add_future_rows(df: DataFrame, panel: Panel, horizon: int) -> DataFrame:
    """Append ``horizon`` empty rows, flagged ``is_future``, per entity in the latest period."""
    latest_period = get_latest_period(df, panel)
    history_df = df.withColumn("is_future", lit(False))
    if latest_period is None or horizon < 1:
        return history_df
    future_df = get_entities_in_period(df, panel, latest_period).withColumns(
        {
            panel.period: explode(
                sequence(lit(latest_period + 1), lit(latest_period + horizon))
            ),
            "is_future": lit(True),
        }
    )
    return history_df.unionByName(future_df, allowMissingColumns=True)


def project_shares(
    df: DataFrame,
    panel: Panel,
    measures: Sequence[str],
    base: str,
    base_period: int,
    *,
    must_reach: int | None = None,
) -> DataFrame:
    """Replace each measure with the row's ``base`` times the entity's share in ``base_period``.

    Observed values are overwritten too. An entity gets nulls if it has no row in the base period,
    if its base is 0 in that period, or if its series ends before ``must_reach``.
    """
    value_exprs = nan_to_null_exprs(df, [base, *measures])
    period = quote(panel.period)
    over_entity = f"OVER (PARTITION BY {', '.join(quote_all(panel.entity))})"
    base_expr = value_exprs[base]
    if must_reach is not None:
        base_expr = (
            f"IF(max({period}) {over_entity} >= {must_reach}, {base_expr}, NULL)"
        )

    def build_projection_sql(measure: str) -> str:
        share = f"try_divide({value_exprs[measure]}, {value_exprs[base]})"
        return f"{base_expr} * max(IF({period} = {base_period}, {share}, NULL)) {over_entity}"

    return with_sql_columns(
        df, {measure: build_projection_sql(measure) for measure in measures}
    )


def apply_shares(
    df: DataFrame, panel: Panel, shares_df: DataFrame, base: str
) -> DataFrame:
    """Like :func:`project_shares`, using given shares (one row per entity, a column per measure)."""
    share_cols = {
        name: f"_share_{name}" for name in shares_df.columns if name not in panel.entity
    }
    joined_df = join_lookup(df, shares_df.withColumnsRenamed(share_cols), panel.entity)
    base_expr = nan_to_null_exprs(df, [base])[base]
    projected_df = with_sql_columns(
        joined_df,
        {name: f"{base_expr} * {quote(share)}" for name, share in share_cols.items()},
    )
    return projected_df.drop(*share_cols.values())


def extend_with_forecasts(
    history_df: DataFrame,
    forecasts_df: DataFrame,
    panel: Panel,
    proportional_cols: Sequence[str],
    base: str,
    *,
    base_period: int | None = None,
    whole_horizon_only: bool = False,
    keep_overlap: bool = False,
) -> DataFrame:
    """Return only the forecast rows, with every column of the history filled in.

    Entities absent from the latest historical period are excluded. Forecasts for that period or
    an earlier one are dropped, unless ``keep_overlap`` is set, in which case each is ordered after
    the historical row as a separate step. Each column is filled in one of three ways:

    * ``proportional_cols`` keep their share of ``base`` from ``base_period`` (default: the
      latest); with ``whole_horizon_only`` they are null for entities whose forecasts end before
      the last forecast period;
    * other numeric columns are linearly interpolated to their next forecast value, or held
      constant if there is none;
    * non-numeric columns that are not forecast are forward-filled.
    """
    latest_period = get_latest_period(history_df, panel)
    if latest_period is None:
        raise ValueError("There is no history to extend")
    period = col(panel.period)
    in_range_df = forecasts_df.where(
        period.isNotNull() if keep_overlap else period > latest_period
    )
    future_df = semi_join(
        in_range_df, get_entities_in_period(history_df, panel, latest_period)
    )
    combined_df = history_df.unionByName(
        future_df.withColumn("_forecast", lit(True)), True
    )

    numeric_cols = [
        name
        for name in columns_of_type(combined_df, NumericType)
        if name not in panel.keys
    ]
    text_cols = [
        name
        for name in history_df.columns
        if name not in (*numeric_cols, *forecasts_df.columns)
    ]
    fill_rules = dict.fromkeys(numeric_cols, FillRule("linear")) | dict.fromkeys(
        text_cols, FillRule("carry")
    )
    projected_df = project_shares(
        fill_gaps(
            combined_df, replace(panel, within=[*panel.within, "_forecast"]), fill_rules
        ),
        panel,
        [
            name
            for name in proportional_cols
            if name in numeric_cols and name not in forecasts_df.columns
        ],
        base,
        latest_period if base_period is None else base_period,
        must_reach=get_latest_period(future_df, panel) if whole_horizon_only else None,
    )
    return projected_df.where("_forecast").drop("_forecast")


def share_stability(
    df: DataFrame, panel: Panel, measures: Sequence[str], base: str
) -> DataFrame:
    """Return count, mean and population variance of shares of ``base`` per entity and measure."""
    value_exprs = nan_to_null_exprs(df, [base, *measures])
    aggregates = []
    for measure in measures:
        share = expr(f"try_divide({value_exprs[measure]}, {value_exprs[base]})")
        stats = struct(
            count(share).cast("int").alias("n_years"),
            avg(share).alias("mean_ratio"),
            zero_if_below(var_pop(share), NEGLIGIBLE_VARIANCE).alias("variance_ratio"),
        )
        aggregates.append(stats.alias(measure))
    wide_df = df.groupBy(*panel.entity).agg(*aggregates)
    long_df = melt(wide_df, measures, panel.entity, name_as="measure_name")
    return long_df.select(*panel.entity, "measure_name", "value.*").where(
        col("n_years") > 0
    )


def projection_errors(
    df: DataFrame, panel: Panel, measures: Sequence[str], base: str
) -> DataFrame:
    """Return the RMSE of share projection and a carry-forward baseline per measure and horizon.

    Each row is predicted from every earlier row of its series, whose length is bounded by the
    number of periods. The predictions are aggregated map-side and are never shuffled.
    """
    value_exprs = nan_to_null_exprs(df, [base, *measures])
    observation = struct(
        col(panel.period).alias("period"),
        expr(value_exprs[base]).alias("base"),
        array(*[expr(value_exprs[measure]) for measure in measures]).alias("measures"),
    )
    preceding_window = Window.partitionBy(*panel.entity).orderBy(panel.period)
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    pairs_df = (
        df.select(*panel.keys, observation.alias("now"))
        .select("now", collect_list("now").over(preceding_window).alias("earlier"))
        .select("now", explode("earlier").alias("start"))
    )

    aggregates = []
    for index, measure in enumerate(measures):
        actual = col("now.measures")[index]
        start_value = col("start.measures")[index]
        projection_error = (
            try_divide(col("now.base") * start_value, "start.base") - actual
        )
        baseline_error = when(projection_error.isNotNull(), start_value - actual)
        stats = struct(
            count(projection_error).alias("n_cases"),
            sqrt(avg(projection_error**2)).alias("rmse_projected"),
            sqrt(avg(baseline_error**2)).alias("rmse_carried"),
        )
        aggregates.append(stats.alias(measure))
    horizon = (col("now.period") - col("start.period")).alias("years_ahead")
    long_df = melt(
        pairs_df.groupBy(horizon).agg(*aggregates),
        measures,
        ["years_ahead"],
        "measure_name",
    )
    return long_df.select("measure_name", "years_ahead", "value.*").where(
        col("n_cases") > 0
    )
