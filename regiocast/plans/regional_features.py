"""Build the regional training table: split and standardise the rates per labelled region-year."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer

from regiocast.features.encoding import FEATURES, MatrixBuilder
from regiocast.features.scaling import Standardizer
from regiocast.models.examples import LabelledDataset
from regiocast.models.split import TrainTestSplit
from regiocast.models.trained import Preprocessor
from regiocast.operators.filters import drop_incomplete_rows
from regiocast.runtime import create_small_dataframe
from regiocast.sources.store import RunStore, get_or_create_store
from regiocast.sources.tables import read_panel
from regiocast.vocabulary import PUBLISHED_PANEL, RATES, REGIONAL_LABEL

MATRIX_CATEGORICAL_COLUMNS = ("soortregio", "indelingswijzigingwijkenenbuurten")

_SPLIT_COLUMNS = (*PUBLISHED_PANEL.keys, "is_test", "fold")


@dataclass(frozen=True)
class RegionalTable:
    """Labelled rows with standardised rates, and the preprocessor fitted on the training set."""

    rows: DataFrame
    preparation: Preprocessor

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> RegionalTable:
        split_df = read_split_rows(spark, data_dir, RATES)
        scaler = Standardizer(RATES).fit(split_df.where(~col("is_test")))
        standardized_df = scaler.transform(
            split_df.select(*_SPLIT_COLUMNS, REGIONAL_LABEL, *RATES)
        )
        return cls(standardized_df, Preprocessor(RATES, RATES, [scaler]))

    def examples(self, *, reread: bool = False) -> LabelledDataset:
        """Return the rows as a ten-fold dataset; see :meth:`LabelledDataset.of` for ``reread``."""
        return LabelledDataset.of(
            self.rows, PUBLISHED_PANEL.keys, RATES, REGIONAL_LABEL, reread=reread
        )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled row a train/test split and fold, independent of the storage layout."""
    return read_split_rows(spark, data_dir, []).select(*_SPLIT_COLUMNS)


def standardize_features(
    spark: SparkSession, data_dir: str, store: RunStore | None = None
) -> DataFrame:
    """Mean-impute and standardise the rates with training statistics, and save the preprocessor."""
    table = RegionalTable.read(spark, data_dir)
    get_or_create_store(spark, store).save_model("standardization_", table.preparation)
    return table.rows


def typed_feature_matrix(
    spark: SparkSession, data_dir: str, store: RunStore | None = None
) -> DataFrame:
    """Build a long-format feature matrix from one-hot encoded categories and standardised rates."""
    split_df = read_split_rows(spark, data_dir, [*MATRIX_CATEGORICAL_COLUMNS, *RATES])
    encoder = MatrixBuilder(MATRIX_CATEGORICAL_COLUMNS, sorted(RATES)).fit(
        split_df.where(~col("is_test"))
    )
    get_or_create_store(spark, store).save_model("feature_matrix_", encoder)
    exploded_features = posexplode_outer(vector_to_array(FEATURES)).alias(
        "feature_no", "feature_value"
    )
    long_df = encoder.transform(split_df).select(
        *PUBLISHED_PANEL.keys, exploded_features
    )
    named_df = long_df.join(encoder.feature_names(spark), "feature_no")
    return named_df.select(
        *PUBLISHED_PANEL.keys, "feature_no", "feature", "feature_value"
    )


def principal_components(
    spark: SparkSession, data_dir: str, store: RunStore | None = None
) -> DataFrame:
    """Fit PCA on the training set, save the projection of all rows and return the loadings."""
    store = get_or_create_store(spark, store)
    table = RegionalTable.read(spark, data_dir)
    pca = table.examples().training.principal_components()
    store.save_model("rotation_", table.preparation.rotated(pca))
    store.save("df_components_", pca.transform(table.rows))

    total_variance = sum(pca.variances)
    rows = [
        (
            component,
            feature,
            loading,
            variance,
            variance / total_variance if total_variance else None,
        )
        for component, (loadings, variance) in enumerate(
            zip(pca.loadings, pca.variances), 1
        )
        for feature, loading in zip(RATES, loadings)
    ]
    schema = "component int, feature string, loading double, explained_variance double"
    return create_small_dataframe(spark, rows, f"{schema}, explained_share double")


def read_split_rows(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` of the labelled key figures and assign each row a split and fold."""
    panel_df = read_panel(spark, data_dir, [REGIONAL_LABEL, *columns], keep_nan=True)
    return TrainTestSplit().assign(
        drop_incomplete_rows(panel_df, [REGIONAL_LABEL]), PUBLISHED_PANEL.keys
    )
