"""DuckDB SQL equivalents of the archiving jobs."""

from regiocast.plans.archive import STAGE_SEARCH_TEXTS
from regiocast.plans.sql_parts import KEY_FIGURE_ROWS, union_per_column
from regiocast.sources.tables import SCHEMAS
from regiocast.vocabulary import MEASURES

YEARLY_RUN_LOG = f"""
SELECT 'df_care_use_' || (jaar + 1) || '03010905_yearly' AS snapshot_name,
       make_timestamp(jaar + 1, 3, 1, 9, 5, 30) AS timestamp_run, count(*) AS n_rows,
       {len(SCHEMAS["care_use"])} AS n_columns, '{",".join(SCHEMAS["care_use"])}' AS column_names,
       'yearly' AS personal_note
FROM care_use GROUP BY jaar"""

LATEST_SNAPSHOT = f"""
SELECT codering, jaar, 'df_key_figures_' || (jaar + 1) || '03010905_yearly' AS snapshot_name,
       {", ".join(MEASURES)}
FROM {KEY_FIGURE_ROWS} WHERE jaar = (SELECT max(jaar) FROM key_figures)"""

EXPORTED_PANEL = f"SELECT * FROM {KEY_FIGURE_ROWS}"

SAVED_RUNS = union_per_column(
    STAGE_SEARCH_TEXTS,
    """
    SELECT '{c}' AS search_text, log_id, file_name,
           row_number() OVER (ORDER BY file_name, log_id) AS place,
           place = count(*) OVER () AS is_latest
    FROM run_logs WHERE contains(file_name, '{c}')""",
)
