"""Equivalent DuckDB batch queries for the final output tables of the streaming jobs."""

from regiocast.plans.households_sql import NEIGHBOURHOOD_POSTCODES, POSTCODE_FIGURES
from regiocast.plans.sql_parts import KEY_FIGURE_ROWS, union_per_column
from regiocast.vocabulary import MEASURES

HOUSEHOLD_TOTALS = f"""
SELECT gemeentenaam, jaar, label, count(*) AS n_rows, sum(persons) AS bevolking
FROM ({POSTCODE_FIGURES})
JOIN (SELECT DISTINCT * FROM ({NEIGHBOURHOOD_POSTCODES})) USING (postcode, jaar)
GROUP BY gemeentenaam, jaar, label"""

YEARLY_MISSING_PROFILE = union_per_column(
    MEASURES,
    f"""
    SELECT jaar, '{{c}}' AS column_name, count(*) AS n_rows, n_rows - count({{c}}) AS num_missing,
           num_missing / n_rows AS perc_missing, perc_missing > 0.25 AS is_sparse
    FROM {KEY_FIGURE_ROWS} GROUP BY jaar""",
)
