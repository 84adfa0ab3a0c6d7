"""Test FEAST contour integration against a direct eigensolver, and whitening against NumPy."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from regiocast.llm import feast
from regiocast.llm.queries import whitened_embeddings
from regiocast.llm.vectors import Vectors
from regiocast.llm.whitening import WhiteningModel, fit_whitening
from tests.llm.made_up import collect_by_id, embeddings
from tests.support import sample_dir

SPECTRA = st.lists(
    st.sampled_from([0.0, 1e-7, 1e-3, 0.5, 0.625, 1.0, 1 + 1e-13, 1 + 1e-6, 2.0, 37.0]),
    min_size=1,
    max_size=24,
)


def make_matrix_with_spectrum(eigenvalues, seed=0):
    eigenvectors = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = eigenvectors * eigenvalues @ eigenvectors.T
    return (matrix + matrix.T) / 2


def reference_whitening(x, n_components):
    centred = x - x.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(x))
    top_eigenvalues = eigenvalues[::-1][:n_components]
    eigenvectors = eigenvectors[:, ::-1][:, :n_components]
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), range(n_components)]
    )
    return (
        centred @ eigenvectors / np.sqrt(top_eigenvalues),
        top_eigenvalues / eigenvalues.sum(),
    )


@settings(deadline=None, database=None, max_examples=150)
@given(SPECTRA, st.integers(1, 12), st.booleans())
def test_finds_leading_eigenpairs_with_repeated_clustered_and_zero_eigenvalues(
    spectrum, k, is_diagonal
):
    matrix = np.diag(spectrum) if is_diagonal else make_matrix_with_spectrum(spectrum)
    eigenvalues, eigenvectors = feast.leading_eigenpairs(matrix, k)
    expected = sorted(filter(None, spectrum), reverse=True)[:k]
    np.testing.assert_allclose(
        eigenvalues, expected, rtol=0, atol=1e-13 * max(spectrum)
    )
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, atol=1e-13 * max(spectrum)
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), atol=1e-6
    )


def test_inertia_counts_eigenvalues_above_each_shift():
    spectrum = np.arange(-10.0, 30.0)
    shifts = np.arange(-11.5, 31)
    counts = feast.InertiaCounter(make_matrix_with_spectrum(spectrum)).above(*shifts)
    assert counts.tolist() == [(spectrum > shift).sum() for shift in shifts]
    assert feast.InertiaCounter(np.array([[1.0, 1.0], [1.0, 1.0]])).above(
        1.0
    ).tolist() == [1]


def test_spectral_projector_filters_out_eigenvalues_outside_contour():
    spectrum = np.array([0.0, 3.4, 4.5, 5.0, 5.5, 6.6, 50.0])
    filter_response = np.diag(feast.project(np.diag(spectrum), 5.0, 1.0, np.eye(7)))
    np.testing.assert_allclose(filter_response, [0, 0, 1, 1, 1, 0, 0], atol=1e-3)


def test_solves_only_small_subspaces_directly_and_raises_on_missing_eigenvalue(
    monkeypatch,
):
    subspace_sizes, original_eigh = [], np.linalg.eigh
    monkeypatch.setattr(
        np.linalg, "eigh", lambda a: subspace_sizes.append(len(a)) or original_eigh(a)
    )
    matrix = make_matrix_with_spectrum(np.linspace(0.1, 0.2, 200))
    assert len(feast.leading_eigenpairs(matrix, 8)[0]) == 8
    assert max(subspace_sizes) <= 16
    with pytest.raises(ArithmeticError, match="Found 1 eigenvalues"):
        feast.eigenpairs_within(
            matrix, feast.InertiaCounter(matrix), feast.Interval(0.1998, 0.21, 2)
        )


def test_whitening_matches_numpy_with_large_mean_duplicates_and_invalid_rows(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) + 1e7
    x[::3] = x[0]
    embeddings_df = embeddings(
        spark, {**dict(enumerate(x.tolist())), -1: [0.5] * 50_000}
    )
    vectors = Vectors.of(embeddings_df.repartition(11))
    model = fit_whitening(vectors, 5)
    rows = collect_by_id(model.apply(vectors), "vec_id")

    expected, explained_ratio = reference_whitening(x, 5)
    assert sorted(rows) == list(range(300))
    np.testing.assert_allclose(
        [rows[vec_id].whitened for vec_id in range(300)], expected, atol=1e-6
    )
    np.testing.assert_allclose(model.explained, explained_ratio)
    assert model.identity_error(vectors) < 1e-8
    scaled_vectors = Vectors.of(embeddings(spark, dict(enumerate((2 * x).tolist()))))
    assert model.identity_error(scaled_vectors) == pytest.approx(3)
    with pytest.raises(ValueError, match="12 entries"):
        model.apply(Vectors.of(embeddings_df, width=11))


@pytest.mark.parametrize(
    ("rows", "components"),
    [
        ([], 0),
        ([[0.1, 0.7]], 0),
        ([[0.1, 0.7]] * 7, 0),
        ([[0.0, 0.0, 1.0], [0.5, 1.0, 1.0], [1.0, 2.0, 1.0]], 1),
        ([[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2),
    ],
    ids=["empty", "single", "equal", "on a line", "tied"],
)
def test_drops_zero_variance_components(spark, tmp_path, rows, components):
    embeddings_df = embeddings(spark, dict(enumerate(rows)))
    assert len(fit_whitening(Vectors.of(embeddings_df)).variances) == components
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(actual) == len(rows) * components
    assert all(row.identity_error < 1e-9 for row in actual)
    assert all(row.explained == pytest.approx(1 / components) for row in actual)


def test_whitened_embeddings_match_reference_on_sample_data(spark):
    embeddings_pdf = pd.read_parquet(f"{sample_dir('odd')}/embeddings.parquet").dropna(
        subset="embedding"
    )
    embeddings_pdf = embeddings_pdf.sort_values("vec_id")
    x = (
        np.floor(1024 * np.stack(embeddings_pdf.embedding).astype(float)).astype(int)
        + 100_000
    )
    actual = whitened_embeddings(spark, sample_dir("odd"))
    assert actual.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,whitened:double,"
        "explained:double,identity_error:double>"
    )
    actual = actual.toPandas().sort_values(["vec_id", "component"])

    whitened, explained_ratio = reference_whitening(x, 8)
    deviations = np.square(len(x) * x - x.sum(axis=0)).sum(axis=1)
    assert actual.vec_id.tolist() == embeddings_pdf.vec_id.repeat(8).tolist()
    assert actual.component.tolist() == list(range(1, 9)) * len(x)
    assert actual.deviation.tolist() == deviations.repeat(8).tolist()
    np.testing.assert_allclose(actual.whitened, whitened.ravel(), atol=1e-10)
    np.testing.assert_allclose(
        actual.explained, np.tile(explained_ratio, len(x)), rtol=1e-12
    )
    assert set(actual.n) == {len(x)} and actual.identity_error.max() < 1e-12


def test_saved_model_projects_new_vectors_onto_same_components(spark, tmp_path):
    x = np.random.default_rng(2).integers(-900, 900, (50, 6)) * np.arange(1, 7)
    model = fit_whitening(
        Vectors.of(embeddings(spark, dict(enumerate(x.tolist())), "long")), 3
    )
    path = str(tmp_path / "whitening.json")
    model.save(spark, path)
    with pytest.raises(FileExistsError):
        model.save(spark, path)

    loaded_model = WhiteningModel.load(spark, path)
    assert loaded_model.spread.sums.tolist() == x.sum(axis=0).tolist()
    assert loaded_model.explained.tolist() == model.explained.tolist()
    reflected_vectors = Vectors.of(
        embeddings(spark, dict(enumerate((2 * x.mean(axis=0) - x[:9]).tolist())))
    )
    rows = collect_by_id(loaded_model.apply(reflected_vectors), "vec_id")
    expected = -reference_whitening(x, 3)[0][:9]
    np.testing.assert_allclose(
        [rows[vec_id].whitened for vec_id in range(9)], expected, atol=1e-9
    )
