"""DuckDB reference queries for the regional training table."""

from regiocast.plans.regional_features import MATRIX_CATEGORICAL_COLUMNS
from regiocast.plans.sql_parts import KEY_FIGURE_ROWS, each, strip_whitespace
from regiocast.vocabulary import RATES


def _seeded_hash(seed: int) -> str:
    return f"('0x' || md5('{seed}|' || {strip_whitespace('codering')} || '|' || jaar)[:8])::BIGINT"


_LABELLED_ROWS = f"""(
    SELECT *, {_seeded_hash(42)} % 10 < 3 AS is_test,
           CASE WHEN NOT is_test THEN ({_seeded_hash(43)} % 10)::INT END AS fold
    FROM {KEY_FIGURE_ROWS} WHERE clientenrelatief IS NOT NULL)"""

SPLIT = f"SELECT codering, jaar, is_test, fold FROM {_LABELLED_ROWS}"

_LOW, _HIGH, _MEAN = (
    f"{agg}({{c}}) FILTER (NOT is_test) OVER ()" for agg in ("min", "max", "avg")
)
_CENTRE_TEMPLATE = (
    f"coalesce({{c}} - if({_LOW} = {_HIGH}, {_LOW}, {_MEAN}), 0) AS {{c}}"
)
_SCALE_TEMPLATE = (
    "{c} / coalesce(nullif(stddev_pop({c}) FILTER (NOT is_test) OVER (), 0), 1) AS {c}"
)

STANDARDIZED = f"""
SELECT codering, jaar, is_test, fold, clientenrelatief, {each(RATES, _SCALE_TEMPLATE)}
FROM (SELECT * REPLACE ({each(RATES, _CENTRE_TEMPLATE)}) FROM {_LABELLED_ROWS})"""

_CATEGORICAL_VALUES = " UNION ALL ".join(f"""
    SELECT codering, jaar, is_test, {index} AS block, '{column}=' AS stem,
           coalesce({strip_whitespace(column)}, 'Missing') AS own
    FROM {_LABELLED_ROWS}""" for index, column in enumerate(MATRIX_CATEGORICAL_COLUMNS))

FEATURE_MATRIX = f"""
WITH texts AS ({_CATEGORICAL_VALUES}),
categories AS (
    SELECT block, own AS category FROM texts WHERE NOT is_test
    UNION SELECT block, 'Missing' FROM texts),
cells AS (
    SELECT codering, jaar, block, stem || category AS feature,
           (own = category)::DOUBLE AS feature_value
    FROM texts JOIN categories USING (block)
    UNION ALL
    SELECT codering, jaar, {len(MATRIX_CATEGORICAL_COLUMNS)}, name, value
    FROM (UNPIVOT ({STANDARDIZED}) ON {", ".join(RATES)}))
SELECT codering, jaar,
       row_number() OVER (PARTITION BY codering, jaar ORDER BY block, feature)::INT - 1
           AS feature_no,
       feature, feature_value
FROM cells"""
