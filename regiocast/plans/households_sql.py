"""DuckDB SQL equivalents of the household jobs."""

from regiocast.plans.households import HOUSEHOLD_MEASURES
from regiocast.plans.sql_parts import each, nan_to_null, strip_whitespace, year

POSTCODE_FIGURES = f"""
SELECT postcode, {year("perioden")} AS jaar, coalesce({nan_to_null("bevolking")}, 0) AS persons,
       replace(lower(positieinhethuishouden || '_' || geslacht), ' ', '_') AS label
FROM households
WHERE postcode NOT IN ('Nederland', 'Niet in te delen')
  AND jaar IS NOT NULL AND label IS NOT NULL"""

NEIGHBOURHOOD_POSTCODES = f"""
SELECT {strip_whitespace("meestvoorkomendepostcode")} AS postcode, jaar,
       {strip_whitespace("gemeentenaam")} AS gemeentenaam
FROM key_figures WHERE starts_with({strip_whitespace("codering")}, 'BU')"""

_OWN_LABEL = "regexp_replace('{c}', '_totaal$', '_totaal_mannen_en_vrouwen')"

POSTCODE_HOUSEHOLD_PIVOT = f"""
SELECT postcode, jaar,
       {each(HOUSEHOLD_MEASURES, f"sum(persons) FILTER (plain = {_OWN_LABEL}) AS {{c}}")}
FROM (SELECT *, regexp_replace(label, '[,()]', '', 'g') AS plain FROM ({POSTCODE_FIGURES}))
WHERE plain IN ({each(HOUSEHOLD_MEASURES, _OWN_LABEL)})
GROUP BY postcode, jaar"""

MUNICIPAL_HOUSEHOLDS = f"""
SELECT gemeentenaam, jaar, {each(HOUSEHOLD_MEASURES, "coalesce(sum({c}), 0) AS {c}")}
FROM (SELECT DISTINCT * FROM ({NEIGHBOURHOOD_POSTCODES}))
JOIN ({POSTCODE_HOUSEHOLD_PIVOT}) USING (postcode, jaar)
GROUP BY gemeentenaam, jaar"""

CROSSWALK_FANOUT = f"""
WITH matched AS (
    SELECT gemeentenaam, jaar, coalesce(totaal_personen_totaal_mannen_en_vrouwen, 0) AS persons,
           row_number() OVER (PARTITION BY postcode, jaar, gemeentenaam) = 1 AS is_first,
           count(DISTINCT gemeentenaam) OVER (PARTITION BY postcode, jaar) > 1 AS is_shared
    FROM ({NEIGHBOURHOOD_POSTCODES}) JOIN ({POSTCODE_HOUSEHOLD_PIVOT}) USING (postcode, jaar))
SELECT gemeentenaam, jaar, count(*) AS n_neighbourhoods, count(*) FILTER (is_first) AS n_postcodes,
       count(*) FILTER (is_first AND is_shared) AS n_shared_postcodes,
       sum(persons) FILTER (is_first) AS persons_once, sum(persons) AS persons_repeated
FROM matched GROUP BY gemeentenaam, jaar"""
