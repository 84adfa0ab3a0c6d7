"""DuckDB SQL equivalents of the district and neighbourhood jobs."""

from regiocast.plans.history_sql import STRIPPED_KEY_FIGURES
from regiocast.plans.sql_parts import (
    CARE_ROWS,
    KEY_FIGURE_ROWS,
    each,
    qualify_latest,
    strip_whitespace,
)
from regiocast.vocabulary import COUNTS, COUNTS_BY_BASE, KEY_FIGURES, MEASURES, RATES

DISTRICT_HALF_YEARS = f"""
SELECT codering_regio, jaar, periodennum, figures.gemeentenaam, clienten, clientenper1000inwoners,
       {", ".join(KEY_FIGURES)}
FROM (
    SELECT *, TRY_CAST(perioden[-4:] || '0' || perioden[1] AS INT) AS periodennum FROM {CARE_ROWS}
    WHERE starts_with(codering, 'WK') AND typemaatwerkarrangement = 'Hulp bij het huishouden'
      AND regexp_full_match(perioden, '[0-9]e halfjaar [0-9]{{4}}')
    {qualify_latest("codering_regio, jaar, periodennum")})
JOIN ({STRIPPED_KEY_FIGURES}) figures USING (codering_regio, jaar)"""

_CLIENT_SHARE = "clienten / nullif(aantalinwoners, 0) AS percentageclienten"
_SHARES = ", ".join(
    each(counts, f"{{c}} / nullif({base}, 0) AS {{c}}")
    for base, counts in COUNTS_BY_BASE.items()
)
_SCALED = each(
    ("clienten", *COUNTS_BY_BASE, *RATES),
    "({c} - min({c}) OVER ()) / coalesce(nullif(max({c}) OVER () - min({c}) OVER (), 0), 1) AS {c}",
)

DISTRICT_SHARES = f"""
SELECT * REPLACE ({_SHARES}, {_SCALED}) FROM (
    SELECT codering_regio, jaar, periodennum, {_CLIENT_SHARE}, clienten, clientenper1000inwoners,
           {", ".join((*COUNTS, *RATES))}
    FROM ({DISTRICT_HALF_YEARS}))"""

DISTRICT_MAP = f"""
SELECT codering_regio, districts.jaar, periodennum, {_CLIENT_SHARE}, hex(geometrie) AS geometrie_hex
FROM boundaries JOIN ({DISTRICT_HALF_YEARS}) districts
  ON wk_code = codering_regio AND boundaries.jaar = districts.jaar"""

MAPPED_DISTRICT_FIGURES = f"""
SELECT codering, jaar, gemeentenaam, {", ".join(MEASURES)} FROM {KEY_FIGURE_ROWS} figures
WHERE jaar IN (2018, 2019) AND EXISTS (
    FROM boundaries WHERE wk_code = {strip_whitespace("codering")} AND boundaries.jaar = figures.jaar)"""

NEIGHBOURHOOD_ROLLUP = f"""
SELECT {strip_whitespace("gemeentenaam")} AS gemeentenaam, jaar, count(*) AS n_neighbourhoods,
       {each(COUNTS, "coalesce(sum({c}), 0) AS {c}")}
FROM {KEY_FIGURE_ROWS} WHERE starts_with({strip_whitespace("codering")}, 'BU') GROUP BY 1, 2"""
