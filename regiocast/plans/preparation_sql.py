"""DuckDB SQL equivalents of the municipal features for the default recipe."""

from regiocast.plans.future_sql import EXTENDED_PANEL
from regiocast.plans.history_sql import HISTORY_PANEL
from regiocast.plans.preparation import DEFAULT_RECIPE
from regiocast.plans.sql_parts import interpolate_columns, select_with_series_windows


def _impute_with_mean(column: str) -> str:
    return f"coalesce({column}, (SELECT avg({column}) FROM past))"


_PASSTHROUGH_COLUMNS = "codering_regio, jaar, clienten, clientenper1000inwoners"
_INTERPOLATED_HISTORY = select_with_series_windows(
    f"({HISTORY_PANEL})",
    "codering_regio",
    f"{_PASSTHROUGH_COLUMNS}, {interpolate_columns(DEFAULT_RECIPE.required)}",
)
_SHARE_EXPRS = {
    f"relative_{numerator}": f"{_impute_with_mean(numerator)} / nullif({_impute_with_mean(denominator)}, 0)"
    for denominator, numerators in DEFAULT_RECIPE.shares.items()
    for numerator in numerators
}
_FEATURE_EXPRS = ", ".join(
    f"{_SHARE_EXPRS[name]} AS {name}" for name in DEFAULT_RECIPE.selected
)

PREPARED_FEATURES = f"WITH past AS MATERIALIZED ({_INTERPOLATED_HISTORY}) SELECT {_PASSTHROUGH_COLUMNS}, {_FEATURE_EXPRS} FROM past"

FUTURE_FEATURES = f"""
WITH past AS MATERIALIZED ({_INTERPOLATED_HISTORY})
SELECT codering_regio, jaar, gemeentenaam, {_FEATURE_EXPRS}
FROM ({EXTENDED_PANEL}) WHERE jaar BETWEEN 2020 AND 2023"""
