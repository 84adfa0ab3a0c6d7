"""DuckDB SQL equivalents of the future panel jobs."""

from regiocast.plans.future import PROPORTIONAL_MEASURES
from regiocast.plans.history_sql import HISTORY_MEASURES, HISTORY_PANEL
from regiocast.plans.sql_parts import (
    each,
    interpolate_columns,
    nan_to_null,
    select_with_series_windows,
    strip_whitespace,
    year,
)
from regiocast.vocabulary import (
    CARE_TYPE,
    POPULATION_TEXT_COLUMNS,
    POSTCODE_TEXT_COLUMNS,
)


def _thousands_to_units_sql(table: str, value_column: str) -> str:
    return f"""(
        SELECT *, regioindeling AS gemeentenaam, {year("string_split(perioden, ' ')[-1]")} AS jaar,
               round_even({nan_to_null(value_column)} * 1000, 0)::BIGINT AS units
        FROM {table}
        WHERE regioindeling <> 'Nederland' AND NOT contains(regioindeling, '(CR)')
          AND NOT contains(regioindeling, '(PV)') AND jaar <= 2025)"""


FORECAST_INPUTS = f"""
WITH household_units AS (
    SELECT gemeentenaam, jaar,
           sum(coalesce(units, 0)) FILTER (samenstellingvanhethuishouden = 'Eenpersoonshuishouden')
               ::BIGINT AS eenpersoonshuishoudens,
           sum(coalesce(units, 0)) FILTER (samenstellingvanhethuishouden = 'Particulier huishouden')
               ::BIGINT AS poptotaalaantalparticulierehuishoudens
    FROM {_thousands_to_units_sql("household_forecast", "particulierehuishoudens")}
    WHERE prognoseinterval = 'Prognose' GROUP BY gemeentenaam, jaar),
inhabitants AS (
    SELECT gemeentenaam, jaar, max(units) AS aantalinwoners
    FROM {_thousands_to_units_sql("population_forecast", "bevolkingaanheteindvandeperiode")}
    GROUP BY gemeentenaam, jaar)
SELECT codering_regio, jaar, gemeentenaam, eenpersoonshuishoudens,
       poptotaalaantalparticulierehuishoudens, aantalinwoners
FROM (SELECT {strip_whitespace("code1gemeente")} AS codering_regio,
             {strip_whitespace("naam2gemeente")} AS gemeentenaam FROM municipalities)
LEFT JOIN household_units USING (gemeentenaam) LEFT JOIN inhabitants USING (gemeentenaam, jaar)"""

_FORWARD_FILLED = "last_value({c} IGNORE NULLS) OVER earlier AS {c}"
_FILLED = f"""* EXCLUDE (pos) REPLACE (
    {each((CARE_TYPE, *POSTCODE_TEXT_COLUMNS, *POPULATION_TEXT_COLUMNS), _FORWARD_FILLED)},
    {interpolate_columns(HISTORY_MEASURES)})"""
_PROJECTED = (
    "future.aantalinwoners * (base.{c} / nullif(base.aantalinwoners, 0)) AS {c}"
)

EXTENDED_PANEL = f"""
WITH history AS MATERIALIZED (
    SELECT * EXCLUDE (perioden, clienten, clientenper1000inwoners) FROM ({HISTORY_PANEL})),
latest AS (SELECT max(jaar) FROM history),
inputs AS (
    SELECT * FROM ({FORECAST_INPUTS}) WHERE jaar > (FROM latest)
      AND codering_regio IN (SELECT codering_regio FROM history WHERE jaar = (FROM latest))),
series AS (FROM history UNION ALL BY NAME FROM inputs),
filled AS MATERIALIZED ({select_with_series_windows("series", "codering_regio", _FILLED)}),
base AS (FROM filled WHERE jaar = (FROM latest))
SELECT future.* REPLACE ({each(PROPORTIONAL_MEASURES, _PROJECTED)})
FROM filled future LEFT JOIN base USING (codering_regio) WHERE future.jaar > (FROM latest)"""
