"""Tests that ridge regression on sparse one-hot features matches a dense reference fit."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from regiocast.features.encoding import MatrixBuilder
from regiocast.models.candidates import Ridge, SparseRidge
from regiocast.models.examples import LabelledDataset
from regiocast.models.grids import ALPHAS
from regiocast.models.indicators import aggregate_cooccurrences
from regiocast.models.search import search
from regiocast.models.sparse import fit_condensed_ridges, fit_ridges_single_task
from regiocast.plans import regional_models, stages
from regiocast.sources.tables import table_path
from regiocast.vocabulary import RATES, REGION_TEXT_COLUMNS
from tests.brute_force import Rows, load_regional_rows, ridge
from tests.support import sample_dir

KEYS = ["codering", "jaar"]


@pytest.mark.parametrize(("sample", "gathered"), [("odd", 1 << 20), ("sf0.001", 0)])
def test_predictions_match_dense_fit(spark, store, monkeypatch, sample, gathered):
    monkeypatch.setattr("regiocast.models.indicators.MAX_GATHERED_NUMBERS", gathered)
    data_dir = sample_dir(sample)
    text_cols = ["gemeentenaam", *REGION_TEXT_COLUMNS]
    panel = (
        pd.read_parquet(table_path(data_dir, "key_figures"))
        .set_index(KEYS)
        .sort_index()
    )
    training = (
        load_regional_rows(data_dir)
        .training.frame.set_index(KEYS)
        .drop(columns=list(RATES))
    )
    rates = panel[list(RATES)] - panel.loc[training.index, list(RATES)].mean()
    matrix = [rates.fillna(0) / rates.fillna(0).loc[training.index].std(ddof=0)]
    n_unknown = 0
    for name in text_cols:
        categories = panel[name].str.strip().fillna("Missing")
        train_dtype = pd.CategoricalDtype(
            sorted({"Missing", *categories.loc[training.index]})
        )
        matrix.append(pd.get_dummies(categories.astype(train_dtype), name, dtype=float))
        n_unknown += categories.astype(train_dtype).isna()
    matrix = pd.concat(matrix, axis=1)
    rows = Rows(training.join(matrix), list(matrix), "clientenrelatief")
    errors = {
        alpha: rows.validate(partial(ridge, alpha=alpha), 5)[0]
        for alpha in (1.0, 1000.0)
    }

    grid = list(map(SparseRidge, errors))
    actual = regional_models.train_with_categories(spark, data_dir, store, grid=grid)
    actual = actual.toPandas().set_index(KEYS).sort_index()
    assert set(zip(actual.n_features, actual.alpha)) == {(matrix.shape[1], 1.0)}
    np.testing.assert_allclose(actual.cv_rmse, min(errors.values()), rtol=1e-5)
    assert actual.n_unknown.tolist() == n_unknown.tolist()
    assert n_unknown.any() or sample != "odd"
    expected = ridge(rows.x, rows.y, 1.0)(matrix.to_numpy())
    np.testing.assert_allclose(actual.prediction, expected, atol=1e-3)
    assert store.load_latest(stages.FOLD_SCORES).n_rows == 2 * 5
    assert store.model_log().first().number_of_features == matrix.shape[1]


def test_sparse_ridge_supports_100k_categories(spark):
    df = spark.range(200_000).selectExpr(
        "id",
        "false AS is_test",
        "int(id % 2) AS fold",
        "string(id DIV 2) AS kind",
        "double(id % 2) AS x",
        "double(id DIV 2 % 10 + id % 2) AS y",
    )
    encoder = MatrixBuilder(["kind"], ["x"]).fit(df)
    encoded_df = encoder.transform(df)
    dataset = LabelledDataset.of(
        encoded_df, ["id"], ["x"], "y", indicators=encoder.indicators
    )
    model = SparseRidge(2.0).fit(dataset)

    # With alpha=2 and two rows per category, each category's effect shrinks by half.
    new_df = (
        df.where("id < 20").withColumn("kind", df.kind.substr(1, 1)).replace("9", "new")
    )
    for row in model.transform(encoder.transform(new_df)).collect():
        effect = 0 if row.n_unknown else (row.id // 2 - 4.5) / 2
        assert row.prediction == pytest.approx(4.5 + row.id % 2 + effect, abs=1e-3)
    assert len(model.weights) == dataset.width == 100_002
    with pytest.raises(ValueError, match="would ignore"):
        search(dataset, [Ridge(2.0)])


def make_nested_examples(
    spark, n_rows, label="id % 300 % 7 + 3 * sin(id) + cos(7 * id)"
):
    """Build synthetic data with streets nested in towns, a crossed factor and a constant one."""
    df = spark.range(n_rows).selectExpr(
        "id",
        "false AS is_test",
        "int(pmod(hash(id), 3)) AS fold",
        "string(id % 300 DIV 20) AS town",
        "string(id % 300) AS street",
        "IF(id % 3 = 0, NULL, string(id % 4)) AS kind",
        "'same' AS land",
        "sin(id) AS x",
        "double(id % 300 DIV 20) AS of_town",
        "1.0D AS flat",
        f"double({label}) AS y",
    )
    numeric_cols = ["x", "of_town", "flat"]
    encoder = MatrixBuilder(["town", "street", "kind", "land"], numeric_cols).fit(df)
    encoded_df = encoder.transform(df)
    return LabelledDataset.of(
        encoded_df,
        ["id"],
        numeric_cols,
        "y",
        reread=True,
        indicators=encoder.indicators,
    )


def test_nested_category_weights_match_dense_fit_for_every_alpha(spark):
    dataset = make_nested_examples(spark, 700).without(0)
    rows = dataset.rows.collect()
    x = np.array([row.features.toArray() for row in rows])
    y = np.array([row.y for row in rows])
    u, s, vt = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    for alpha, model in zip(
        ALPHAS, fit_ridges_single_task(dataset, ALPHAS), strict=True
    ):
        weights = s / (s**2 + alpha) * ((y - y.mean()) @ u) @ vt
        np.testing.assert_allclose(model.weights, weights, atol=1e-6)
        assert model.intercept == pytest.approx(
            y.mean() - x.mean(axis=0) @ weights, abs=1e-6
        )


def test_cooccurrence_size_scales_with_categories_not_rows(spark, monkeypatch):
    dataset = make_nested_examples(spark, 30_000, label="4")
    # Diagonal entries, then the pairs that town, street and kind form with subsequent columns.
    assert (
        aggregate_cooccurrences(dataset).count()
        == 321 + (300 + 75 + 15) + (300 + 300) + 5
    )

    [model] = fit_ridges_single_task(dataset, [0.001])
    assert (model.intercept, any(model.weights)) == (4, False)
    monkeypatch.setattr("regiocast.models.indicators.MAX_GATHERED_NUMBERS", 2000)
    assert fit_ridges_single_task(dataset, [0.001]) is None


@pytest.mark.parametrize(
    ("rows", "categories"), [(100, 512), (50, 512), (100, 25), (1000, 512)]
)
def test_condensed_weights_match_dense_fit_across_group_size_limits(
    spark, monkeypatch, rows, categories
):
    monkeypatch.setattr("regiocast.models.nested._GROUP_ROWS", rows)
    monkeypatch.setattr("regiocast.models.nested._GROUP_CATEGORIES", categories)
    monkeypatch.setattr("regiocast.models.nested._ENTRIES_AT_ONCE", 100)
    dataset = make_nested_examples(spark, 700)
    actual = fit_condensed_ridges(dataset, ALPHAS, [1, None])
    for data, models in zip([dataset.without(1), dataset], actual, strict=True):
        data = data.rows.collect()
        x = np.array([row.features.toArray() for row in data])
        y = np.array([row.y for row in data])
        u, s, vt = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
        for alpha, model in zip(ALPHAS, models, strict=True):
            weights = s / (s**2 + alpha) * ((y - y.mean()) @ u) @ vt
            np.testing.assert_allclose(model.weights, weights, atol=1e-6)
            assert model.intercept == pytest.approx(
                y.mean() - x.mean(axis=0) @ weights, abs=1e-6
            )


def test_scans_rows_only_with_too_many_non_nested_categories(spark, store, monkeypatch):
    dataset = make_nested_examples(spark, 700).in_folds(2)
    grid = [SparseRidge(100.0)]
    monkeypatch.setattr("regiocast.models.indicators.MAX_GATHERED_NUMBERS", 0)
    with monkeypatch.context() as patched:
        patched.delattr("regiocast.models.candidates.scanned_ridges")
        condensed = search(dataset, grid)
    saved = store.load_model(
        store.save_model("ridge_", condensed.model), type(condensed.model)
    )
    assert saved.weights == list(condensed.model.weights)

    monkeypatch.setattr("regiocast.models.nested.MAX_SHARED_ENTRIES", 0)
    scanned = search(dataset, grid)
    assert scanned.best.cv_rmse == pytest.approx(condensed.best.cv_rmse, rel=1e-5)
    np.testing.assert_allclose(scanned.model.weights, saved.weights, atol=1e-4)
