"""Build the history panel by joining five sources into one wide row per municipality and year."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when
from pyspark.sql.types import DoubleType

from regiocast.functions.periods import WHOLE_YEAR, year_of
from regiocast.functions.regions import DISTRICT, MUNICIPALITY, is_single_region
from regiocast.functions.sql import quote_all
from regiocast.functions.text import slug
from regiocast.operators.columns import columns_of_type, select_columns
from regiocast.operators.correlation import (
    STRONG_CORRELATION,
    describe_with_correlation,
)
from regiocast.operators.joins import join_lookup, outer_join_all
from regiocast.operators.profile import MAX_MISSING_SHARE, count_entities
from regiocast.operators.reshape import PivotColumn, melt, pivot_sum
from regiocast.plans import stages
from regiocast.plans.care import (
    municipal_care_use,
    get_panel_for_grain,
    published_care_use,
)
from regiocast.plans.households import HOUSEHOLD_MEASURES, municipal_households
from regiocast.runtime import run_concurrently
from regiocast.sources.store import RunStore, Snapshot, get_or_create_store
from regiocast.sources.tables import (
    DataFolder,
    Sources,
    read_level,
    read_table,
    find_undeclared_measures,
)
from regiocast.vocabulary import (
    ASSEMBLED_PANEL,
    CARE_LABEL,
    CARE_TARGETS,
    HOUSEHOLD_HELP,
    MUNICIPALITY_NAME,
    NAME_YEAR_KEYS,
    POPULATION_MEASURES,
    POPULATION_TEXT_COLUMNS,
    REGION_CODE,
    YEAR,
)

# _LEVIES maps each local levy's column prefix to the slug of its published label. Each levy is
# published in two units; _LEVY_UNITS maps each unit's column suffix to its source column.
_LEVIES = {
    "begraafplaatsrechten": "begraafplaatsrechten",
    "precariobelasting": "precariobelasting",
    "reinigingsrechten": "reinigingsrechten_en_afvalstoffenheffing",
    "rioolheffing": "rioolheffing",
    "secretarieleges_burgerzaken": "secretarieleges_burgerzaken",
    "toeristenbelasting": "toeristenbelasting",
    "totaal_onroerendezaakbelasting": "totaal_onroerendezaakbelasting",
}
_LEVY_UNITS = {
    "euroinwoner": "gemeentelijkeheffingeneuroinwoner",
    "1000euro": "gemeentelijkeheffingenin1000euro",
}
LEVY_PIVOT_COLUMNS = tuple(
    PivotColumn(f"{prefix}_{unit}", label, measure)
    for unit, measure in _LEVY_UNITS.items()
    for prefix, label in _LEVIES.items()
)


def municipal_population(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Return population data per municipality name and year, excluding national and regional totals."""
    population_df = read_table(spark, data_dir, "population", unlisted=True)
    municipal_df = population_df.where(
        is_single_region(col("popregios"), total_marks=["("])
    )
    selected_df = municipal_df.select(
        col("popregios").alias(MUNICIPALITY_NAME),
        year_of("popperioden").alias(YEAR),
        *POPULATION_MEASURES,
        *POPULATION_TEXT_COLUMNS,
        *quote_all(find_undeclared_measures(population_df, "population")),
    )
    return selected_df.where(isnotnull(YEAR)).dropDuplicates(list(NAME_YEAR_KEYS))


def municipal_levies(spark: SparkSession, data_dir: Sources) -> DataFrame:
    """Pivot local levies to one row per region name and year, with a column per levy and unit."""
    levies_df = read_table(spark, data_dir, "levies").withColumns(
        {
            MUNICIPALITY_NAME: col("regios"),
            YEAR: year_of("perioden"),
            "levy": slug("gemeentelijkeheffingenvanaf"),
        }
    )
    return pivot_sum(levies_df, NAME_YEAR_KEYS, "levy", LEVY_PIVOT_COLUMNS)


# These sources have no region codes, so they are joined on municipality name. Each maps to its
# reader and the columns it adds, or None if those depend on the stored table's schema.
_SOURCES_BY_NAME = {
    "households": (municipal_households, HOUSEHOLD_MEASURES),
    "population": (municipal_population, None),
    "levies": (
        municipal_levies,
        tuple(pivot_col.name for pivot_col in LEVY_PIVOT_COLUMNS),
    ),
}


def assemble_history(
    spark: SparkSession,
    data_dir: Sources,
    columns: Collection[str] | None = None,
    care_type: str = HOUSEHOLD_HELP,
    level: str = MUNICIPALITY,
    grain: str = WHOLE_YEAR,
) -> DataFrame:
    """Left-join the other sources onto care use, with one row per period and region at ``level``.

    Key figures are joined on region code and supply the municipality name, which is the join key
    for the remaining sources. Unmatched rows get nulls. All numeric key figure and population
    columns are kept, including undeclared ones. If ``columns`` is given, only those columns, the
    keys and the targets are returned, and the household and levy sources are read only if they
    provide a requested column.
    """
    data_dir = DataFolder.of(data_dir)
    readers = [
        partial(published_care_use, spark, data_dir, level, care_type, grain),
        partial(read_level, spark, data_dir, level),
    ]
    readers += [
        partial(reader, spark, data_dir)
        for reader, source_cols in _SOURCES_BY_NAME.values()
        if columns is None or source_cols is None or set(source_cols) & set(columns)
    ]
    # Opening a source triggers a file listing, which is a separate Spark job for large tables.
    target_df, code_keyed_df, *name_keyed_dfs = run_concurrently(spark, readers)
    history_df = _join_sources(target_df, code_keyed_df, name_keyed_dfs)
    requested_cols = (
        history_df.columns if columns is None else [*CARE_TARGETS, *columns]
    )
    keys = get_panel_for_grain(grain).keys
    value_cols = [
        name
        for name in history_df.columns
        if name in requested_cols and name not in keys
    ]
    return select_columns(history_df, [*keys, *value_cols])


def save_history(store: RunStore, data_dir: Sources, **scope: str) -> Snapshot:
    """Assemble and save the full history panel for a ``care_type``, ``level`` and ``grain``."""
    scope = {
        "care_type": HOUSEHOLD_HELP,
        "level": MUNICIPALITY,
        "grain": WHOLE_YEAR,
    } | scope
    history_df = assemble_history(store.spark, data_dir, **scope)
    return store.save(
        stages.HISTORY, history_df, DataFolder.of(data_dir).settings | scope
    )


def build_history(
    spark: SparkSession, data_dir: str, store: RunStore | None = None
) -> DataFrame:
    """Join care use, key figures, households, population and levies, and save the wide panel."""
    return save_history(get_or_create_store(spark, store), data_dir).table


def build_district_history(
    spark: SparkSession, data_dir: str, store: RunStore | None = None
) -> DataFrame:
    """Save the district history panel, combining district key figures with municipal data."""
    history_df = assemble_history(spark, data_dir, level=DISTRICT)
    settings = {"data_dir": data_dir}
    return (
        get_or_create_store(spark, store)
        .save(stages.DISTRICT_HISTORY, history_df, settings)
        .table
    )


def source_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the join match rate per year and source, since joins on name can miss silently."""
    key_figures_df = read_level(spark, data_dir, MUNICIPALITY).select(
        *ASSEMBLED_PANEL.keys, MUNICIPALITY_NAME, lit(True).alias("key_figures")
    )
    name_keyed_dfs = [
        reader(spark, data_dir).select(*NAME_YEAR_KEYS, lit(True).alias(source))
        for source, (reader, _) in _SOURCES_BY_NAME.items()
    ]
    target_df = select_columns(
        municipal_care_use(spark, data_dir), ASSEMBLED_PANEL.keys
    )
    panel_df = _join_sources(target_df, key_figures_df, name_keyed_dfs)
    sources = ["key_figures", *_SOURCES_BY_NAME]
    matches_df = melt(
        panel_df, sources, ASSEMBLED_PANEL.keys, name_as="source_name", value_as="found"
    )
    return matches_df.groupBy(YEAR, "source_name").agg(
        count("*").alias("n_rows"),
        count("found").alias("n_matched"),
        (count("found") / count("*")).alias("match_share"),
        F.min(when(isnull("found"), col(REGION_CODE))).alias("first_unmatched"),
    )


def panel_profile_report(
    spark: SparkSession, data_dir: str, store: RunStore | None = None
) -> DataFrame:
    """Save the history panel and report each measure's nulls, range and correlation with care use."""
    history_df = build_history(spark, data_dir, store)
    missing_share = col("num_missing") / col("n_rows")
    return describe_with_correlation(
        history_df, columns_of_type(history_df, DoubleType), CARE_LABEL
    ).select(
        "column_name",
        "n_rows",
        count_entities(history_df, ASSEMBLED_PANEL).scalar().alias("n_regions"),
        "num_missing",
        missing_share.alias("perc_missing"),
        (missing_share > MAX_MISSING_SHARE).alias("is_sparse"),
        "min_value",
        "max_value",
        "r",
        coalesce(F.abs("r") > STRONG_CORRELATION, lit(False)).alias("is_strong"),
    )


def _join_sources(
    target_df: DataFrame, code_keyed_df: DataFrame, name_keyed_dfs: Sequence[DataFrame]
) -> DataFrame:
    panel_df = target_df.join(code_keyed_df, ASSEMBLED_PANEL.keys, "left")
    # The name key can be skewed (many rows share a name or are null), so join the panel on it once.
    return (
        join_lookup(
            panel_df, outer_join_all(name_keyed_dfs, NAME_YEAR_KEYS), NAME_YEAR_KEYS
        )
        if name_keyed_dfs
        else panel_df
    )
