"""DuckDB SQL equivalents of the history panel and its sources."""

from regiocast.plans.care_sql import DISTRICT_CARE_USE, MUNICIPAL_CARE_USE
from regiocast.plans.history import LEVY_PIVOT_COLUMNS
from regiocast.plans.households import HOUSEHOLD_MEASURES
from regiocast.plans.households_sql import MUNICIPAL_HOUSEHOLDS
from regiocast.plans.sql_parts import (
    KEY_FIGURE_ROWS,
    nan_to_null,
    union_per_column,
    strip_whitespace,
    select_nan_as_null,
    year,
)
from regiocast.vocabulary import CARE_TARGETS, KEY_FIGURES, POPULATION_MEASURES

HISTORY_MEASURES = (
    *KEY_FIGURES,
    *HOUSEHOLD_MEASURES,
    *POPULATION_MEASURES,
    *(pivot_col.name for pivot_col in LEVY_PIVOT_COLUMNS),
)

MUNICIPAL_POPULATION = f"""
SELECT DISTINCT popregios AS gemeentenaam, {year("popperioden")} AS jaar,
       * EXCLUDE (popid, popregios, popperioden)
FROM {select_nan_as_null("population", POPULATION_MEASURES)}
WHERE popregios <> 'Nederland' AND NOT contains(popregios, '(') AND jaar IS NOT NULL"""

_LEVY_SUMS = ", ".join(
    f"sum(coalesce({nan_to_null(measure)}, 0)) FILTER (levy = '{label}') AS {name}"
    for name, label, measure in LEVY_PIVOT_COLUMNS
)

MUNICIPAL_LEVIES = f"""
SELECT regios AS gemeentenaam, jaar, {_LEVY_SUMS}
FROM (SELECT *, {year("perioden")} AS jaar,
             replace(lower(gemeentelijkeheffingenvanaf), ' ', '_') AS levy FROM levies)
WHERE regios IS NOT NULL AND jaar IS NOT NULL AND levy IN {tuple(pivot_col.label for pivot_col in LEVY_PIVOT_COLUMNS)}
GROUP BY regios, jaar"""

STRIPPED_KEY_FIGURES = f"""
SELECT {strip_whitespace("codering")} AS codering_regio, jaar, {strip_whitespace("gemeentenaam")} AS gemeentenaam,
       meestvoorkomendepostcode, dekkingspercentage, {", ".join(KEY_FIGURES)}
FROM {KEY_FIGURE_ROWS}"""

_SOURCE_JOINS = f"""
LEFT JOIN ({STRIPPED_KEY_FIGURES}) in_key_figures USING (codering_regio, jaar)
LEFT JOIN ({MUNICIPAL_HOUSEHOLDS}) in_households USING (gemeentenaam, jaar)
LEFT JOIN ({MUNICIPAL_POPULATION}) in_population USING (gemeentenaam, jaar)
LEFT JOIN ({MUNICIPAL_LEVIES}) in_levies USING (gemeentenaam, jaar)"""

HISTORY_PANEL = f"SELECT * FROM ({MUNICIPAL_CARE_USE}) {_SOURCE_JOINS}"
DISTRICT_HISTORY_PANEL = f"SELECT * FROM ({DISTRICT_CARE_USE}) {_SOURCE_JOINS}"

SOURCE_MATCH_REPORT = union_per_column(
    ("key_figures", "households", "population", "levies"),
    f"""
    SELECT care.jaar, '{{c}}' AS source_name, count(*) AS n_rows, count(in_{{c}}.jaar) AS n_matched,
           n_matched / n_rows AS match_share,
           min(care.codering_regio) FILTER (in_{{c}}.jaar IS NULL) AS first_unmatched
    FROM ({MUNICIPAL_CARE_USE}) care {_SOURCE_JOINS} GROUP BY care.jaar""",
)

_COLUMN_PROFILE = f"""
    SELECT '{{c}}' AS column_name, count(*) AS n_rows, count(DISTINCT codering_regio) AS n_regions,
           count(*) - count({{c}}) AS num_missing, num_missing / n_rows AS perc_missing,
           perc_missing > 0.25 AS is_sparse, min({{c}}) AS min_value, max({{c}}) AS max_value,
           {nan_to_null("corr({c}, clientenper1000inwoners)")} AS r,
           coalesce(abs(r) > 0.4, false) AS is_strong
    FROM history"""

HISTORY_PROFILE = f"""
WITH history AS MATERIALIZED ({HISTORY_PANEL})
{union_per_column((*CARE_TARGETS, *HISTORY_MEASURES), _COLUMN_PROFILE)}"""
