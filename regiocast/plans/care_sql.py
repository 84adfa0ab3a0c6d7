"""DuckDB SQL equivalents of the care figure jobs."""

from regiocast.plans.sql_parts import CARE_ROWS, qualify_latest

_CARE_KEY = "codering_regio, jaar, perioden, typemaatwerkarrangement"

CURRENT_CARE_FIGURES = f"""
SELECT {_CARE_KEY}, id, gepubliceerd_op, clienten, clientenper1000inwoners
FROM {CARE_ROWS} {qualify_latest(_CARE_KEY)}"""


def _yearly_household_help_sql(prefix: str) -> str:
    return f"""
        SELECT {_CARE_KEY}, clienten, clientenper1000inwoners FROM {CARE_ROWS}
        WHERE starts_with(codering, '{prefix}') AND NOT contains(perioden, 'halfjaar')
          AND typemaatwerkarrangement = 'Hulp bij het huishouden'
        {qualify_latest("codering_regio, jaar")}"""


MUNICIPAL_CARE_USE = _yearly_household_help_sql("GM")
DISTRICT_CARE_USE = _yearly_household_help_sql("WK")

CARE_USE_SUBTABLES = f"""
SELECT CASE codering[:2] WHEN 'GM' THEN 'gemeente' WHEN 'WK' THEN 'wijk' ELSE 'buurt' END
           AS region_level,
       CASE WHEN contains(perioden, 'halfjaar') THEN 'halfjaar' ELSE 'jaar' END AS grain,
       typemaatwerkarrangement, jaar, count(*) AS n_cells,
       count(DISTINCT codering_regio) AS n_regions, count(*) - count(clienten) AS n_missing,
       coalesce(sum(clienten), 0) AS clienten
FROM (SELECT * FROM {CARE_ROWS} WHERE codering[:2] IN ('GM', 'WK', 'BU') {qualify_latest(_CARE_KEY)})
GROUP BY 1, 2, 3, 4"""

MERGED_CARE_FIGURES = f"""
WITH stored AS (
    SELECT * FROM {CARE_ROWS} WHERE gepubliceerd_op < TIMESTAMP '2019-01-01' {qualify_latest(_CARE_KEY)})
SELECT merged.* EXCLUDE (gepubliceerd_op),
       CASE WHEN stored.id IS NULL THEN 'inserted'
            WHEN stored.clienten IS DISTINCT FROM merged.clienten
              OR stored.clientenper1000inwoners IS DISTINCT FROM merged.clientenper1000inwoners
            THEN 'updated' ELSE 'unchanged' END AS outcome
FROM ({CURRENT_CARE_FIGURES}) merged LEFT JOIN stored USING ({_CARE_KEY})"""
