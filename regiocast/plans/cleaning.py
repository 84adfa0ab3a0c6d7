"""Cleaning and preprocessing jobs that prepare the regional panel for modelling.

Each job that fits an estimator saves the fitted stage, so it can be applied to new data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from regiocast.features.encoding import CategoryEncoder
from regiocast.features.imputation import CentreImputer
from regiocast.features.scaling import SHARE_PREFIX, RangeScaler, Shares
from regiocast.features.selection import SparseColumnFilter
from regiocast.operators.casting import (
    audit_downcasts,
    audit_numeric_text,
    cast_columns,
    cast_text_to_double,
)
from regiocast.operators.columns import columns_of_type, select_columns
from regiocast.operators.profile import count_missing
from regiocast.runtime import run_concurrently, materialize, create_small_dataframe
from regiocast.sources.store import RunStore, get_or_create_store
from regiocast.sources.tables import read_panel, read_table
from regiocast.vocabulary import (
    COUNTS,
    COUNTS_BY_BASE,
    KEY_FIGURES,
    MUNICIPALITY_NAME,
    PUBLISHED_PANEL,
    YEAR,
)

LAST_TRAINING_YEAR = 2019
CATEGORICAL_COLUMNS = (MUNICIPALITY_NAME, "soortregio", "dekkingspercentage")


def coerce_numeric_text(
    spark: SparkSession,
    data_dir: str,
    store: RunStore | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Report which string columns hold only numbers, and save the panel with those cast to double.

    If ``columns`` is given, exactly those are cast, and the job fails on non-numeric text in them.
    """
    panel_df = read_table(spark, data_dir, "key_figures")
    audit_df = materialize(audit_numeric_text(panel_df))
    if columns is None:
        columns = [row.column_name for row in audit_df.where("convertible").collect()]
    converted_df = cast_text_to_double(panel_df, columns)
    get_or_create_store(spark, store).save(
        "df_numeric_", converted_df, {"converted": list(columns)}
    )
    return audit_df


def downcast_columns(
    spark: SparkSession, data_dir: str, store: RunStore | None = None
) -> DataFrame:
    """Save the panel downcast to its narrowest numeric types, and report the precision loss."""
    panel_df = read_table(spark, data_dir, "key_figures", keep_nan=True)
    audit_df = materialize(audit_downcasts(panel_df))
    target_types = dict(audit_df.select("column_name", "narrow_type").collect())
    get_or_create_store(spark, store).save(
        "df_narrowed_", cast_columns(panel_df, target_types), target_types
    )
    return audit_df


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, store: RunStore | None = None
) -> DataFrame:
    """Drop sparse and non-numeric columns except keys; save the fitted filter and pruned panel."""
    store = get_or_create_store(spark, store)
    panel_df = read_table(spark, data_dir, "key_figures")
    column_filter = SparseColumnFilter(always_keep=PUBLISHED_PANEL.keys)
    model = _fit_and_save(column_filter, panel_df, store, "usable_columns_")
    store.save("df_usable_", model.transform(panel_df), column_filter)

    column_kinds = dict.fromkeys(columns_of_type(panel_df, StringType), "text")
    column_kinds |= dict.fromkeys(PUBLISHED_PANEL.keys, "key")
    positions = {name: position for position, name in enumerate(model.columns, start=1)}
    rows = [
        (
            name,
            column_kinds.get(name, "numeric"),
            null_share,
            name in positions,
            positions.get(name),
        )
        for name, null_share in model.null_shares.items()
    ]
    schema = (
        "column_name string, kind string, null_share double, kept boolean, place int"
    )
    return create_small_dataframe(spark, rows, schema)


def relative_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each count as a share of its base, so that regions of different sizes are comparable."""
    share_cols = [
        SHARE_PREFIX + count for count in COUNTS if count not in COUNTS_BY_BASE
    ]
    with_shares_df = Shares(COUNTS_BY_BASE).transform(
        read_panel(spark, data_dir, COUNTS)
    )
    return select_columns(with_shares_df, [*PUBLISHED_PANEL.keys, *COUNTS, *share_cols])


def scale_min_max(
    spark: SparkSession,
    data_dir: str,
    store: RunStore | None = None,
    learn_until: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Fit a min-max scaler on the training years and apply it to all years."""
    panel_df = read_panel(spark, data_dir, KEY_FIGURES, keep_nan=True)
    train_df = panel_df.where(col(YEAR) <= learn_until)
    return _fit_and_save(
        RangeScaler(KEY_FIGURES), train_df, store, "ranges_"
    ).transform(panel_df)


def impute_mean(
    spark: SparkSession, data_dir: str, store: RunStore | None = None
) -> DataFrame:
    """Impute each feature's missing values with its mean over the whole panel."""
    panel_df = read_panel(spark, data_dir, KEY_FIGURES, keep_nan=True)
    return _fit_and_save(
        CentreImputer(KEY_FIGURES), panel_df, store, "means_"
    ).transform(panel_df)


def impute_median(
    spark: SparkSession, data_dir: str, store: RunStore | None = None
) -> DataFrame:
    """Impute missing values in the heavily skewed count columns with their exact medians."""
    panel_df = read_panel(spark, data_dir, COUNTS, keep_nan=True)
    imputer = CentreImputer(COUNTS, "median")
    return _fit_and_save(imputer, panel_df, store, "exact_medians_").transform(panel_df)


def impute_median_approx(
    spark: SparkSession, data_dir: str, store: RunStore | None = None
) -> DataFrame:
    """Impute features with approximate medians, save the panel and return an imputation report."""
    store = get_or_create_store(spark, store)
    panel_df = read_table(spark, data_dir, "key_figures", keep_nan=True)
    imputer = CentreImputer(KEY_FIGURES, "approximate_median")
    model = _fit_and_save(imputer, panel_df, store, "approximate_medians_")
    save_imputed = partial(
        store.save, "df_median_filled_", model.transform(panel_df), imputer
    )
    missing_counts, _ = run_concurrently(
        spark, [count_missing(panel_df, KEY_FIGURES).collect, save_imputed]
    )

    rows = []
    for name, n_rows, n_missing, *_ in missing_counts:
        median = model.values[name]
        rows.append(
            (name, n_rows - n_missing, 0 if median is None else n_missing, median)
        )
    schema = "column_name string, n_known bigint, n_filled bigint, fill_value double"
    return create_small_dataframe(spark, rows, schema)


def one_hot_categories(
    spark: SparkSession,
    data_dir: str,
    store: RunStore | None = None,
    learn_until: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """One-hot encode categorical columns in sparse form, using the training years' categories."""
    panel_df = read_panel(spark, data_dir, CATEGORICAL_COLUMNS)
    train_df = panel_df.where(col(YEAR) <= learn_until)
    encoder = _fit_and_save(
        CategoryEncoder(CATEGORICAL_COLUMNS), train_df, store, "categories_"
    )
    return encoder.transform(panel_df)


def _fit_and_save(
    estimator: Estimator, train_df: DataFrame, store: RunStore | None, stage: str
) -> Transformer:
    model = estimator.fit(train_df)
    get_or_create_store(train_df.sparkSession, store).save_model(stage, model)
    return model
