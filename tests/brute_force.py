"""Naive single-machine reference implementations of the jobs that cannot be expressed in SQL."""

import csv
import hashlib
import io
import json
import re
from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from regiocast.plans.ingest import HOUSING_LAYOUT
from regiocast.plans.preparation import DEFAULT_RECIPE
from regiocast.plans.preparation_sql import PREPARED_FEATURES
from regiocast.plans.regional_features_sql import STANDARDIZED
from regiocast.sources.tables import table_path
from regiocast.vocabulary import RATES
from tests.support import run_sql

PENALTIES = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0, 1000.0)


@dataclass
class Rows:
    """A labelled dataset sorted by key, with ``is_test`` and ``fold`` columns."""

    frame: pd.DataFrame
    features: list
    label: str

    @property
    def x(self):
        return self.frame[self.features].to_numpy()

    @property
    def y(self):
        return self.frame[self.label].to_numpy()

    def where(self, mask):
        return Rows(self.frame[mask], self.features, self.label)

    @property
    def training(self):
        return self.where(~self.frame.is_test)

    @property
    def test(self):
        return self.where(self.frame.is_test)

    def splits(self, folds):
        """Return (fold, training rows, validation rows) for each non-empty fold."""
        training = self.training
        row_folds = training.frame.fold % folds
        fold_ids = map(int, np.unique(row_folds))
        return [
            (fold, training.where(row_folds != fold), training.where(row_folds == fold))
            for fold in fold_ids
        ]

    def mse(self, predict):
        return np.mean((predict(self.x) - self.y) ** 2)

    def rmse(self, predict):
        return np.sqrt(self.mse(predict))

    def scores(self, predict):
        errors = np.abs(predict(self.x) - self.y)
        metrics = {
            "mse": np.mean(errors**2),
            "mae": errors.mean(),
            "median_ae": np.median(errors),
        }
        return metrics | {"r2": 1 - metrics["mse"] / self.y.var()}

    def validate(self, fit, folds):
        """Cross-validate and return the validation and training RMSE (root of the mean fold MSE)."""
        errors = []
        for _, train_rows, validation_rows in self.splits(folds):
            model = fit(train_rows.x, train_rows.y)
            errors.append((validation_rows.mse(model), train_rows.mse(model)))
        return np.sqrt(np.mean(errors, axis=0))


def load_regional_rows(data_dir):
    pdf = run_sql(STANDARDIZED, data_dir).to_pandas().sort_values(["codering", "jaar"])
    return Rows(pdf, list(RATES), "clientenrelatief")


def load_municipal_rows(data_dir, split_keys=("codering_regio", "jaar")):
    features = list(DEFAULT_RECIPE.selected)
    label = "clientenper1000inwoners"
    pdf = (
        run_sql(PREPARED_FEATURES, data_dir)
        .to_pandas()
        .dropna(subset=[label, *features])
    )
    return split_train_test(pdf, features, label, split_keys)


def split_train_test(pdf, features, label, split_keys, seed=42, test_parts=3, folds=10):
    pdf = pdf.sort_values(["codering_regio", "jaar"])

    def hash_keys(seed):
        salted_keys = [
            "|".join(map(str, (seed, *key))) for key in pdf[list(split_keys)].to_numpy()
        ]
        return np.array(
            [int(hashlib.md5(key.encode()).hexdigest()[:8], 16) for key in salted_keys]
        )

    split_pdf = pdf.assign(
        is_test=hash_keys(seed) % 10 < test_parts, fold=hash_keys(seed + 1) % folds
    )
    return Rows(split_pdf, features, label)


@dataclass
class LinearPredictor:
    intercept: float
    weights: np.ndarray

    def __call__(self, x):
        return self.intercept + x @ self.weights


def ridge(x, y, alpha=0.0):
    augmented = np.vstack([x - x.mean(0), np.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(augmented, np.append(y - y.mean(), np.zeros(x.shape[1])))[
        0
    ]
    return LinearPredictor(y.mean() - x.mean(0) @ weights, weights)


def lasso(x, y, alpha):
    """Fit a lasso model by running coordinate descent to convergence."""
    centred = x - x.mean(0)
    gram = centred.T @ centred / len(x)
    xy_cov = centred.T @ y / len(x)
    weights, max_delta = np.zeros(x.shape[1]), np.inf
    while max_delta > 1e-12:
        max_delta = 0.0
        for j in np.flatnonzero(np.diag(gram)):
            residual_cov = xy_cov[j] - gram[j] @ weights + gram[j, j] * weights[j]
            new_weight = (
                np.sign(residual_cov) * max(abs(residual_cov) - alpha, 0.0) / gram[j, j]
            )
            max_delta = max(
                max_delta, abs(new_weight - weights[j]) * np.sqrt(gram[j, j])
            )
            weights[j] = new_weight
    return LinearPredictor(y.mean() - x.mean(0) @ weights, weights)


def nearest(queries, points, k):
    """Return the indices and distances of each query's k nearest points, breaking ties by index."""
    distances = np.array([np.sqrt(((points - query) ** 2).sum(1)) for query in queries])
    indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


def knn(x, y, k):
    return lambda queries: y[nearest(queries, x, k)[0]].mean(1)


def get_reference_fits():
    """Return the default grids' linear and k-NN fit functions, keyed by (family, hyperparameter)."""
    fits = {("linear", 0): ridge, ("linear", 1): ridge}
    fits |= {("knn", k): partial(knn, k=k) for k in (3, 5, 11, 19)}
    for family in (ridge, lasso):
        fits |= {
            (family.__name__, alpha): partial(family, alpha=alpha)
            for alpha in PENALTIES
        }
    return fits


def read_source_rows(data_dir, table):
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def field_name(raw):
    return (
        re.sub("[0-9]+$", "", HOUSING_LAYOUT.renames.get(raw, raw))
        .replace("_", "")
        .lower()
    )


def read_page(body):
    """Parse a page body into (status, record count, colliding field name, accepted records)."""
    if body is None:
        return "missing", None, None, []
    try:
        records = json.loads(body)["value"]
    except (ValueError, KeyError):
        return "malformed", None, None, []
    collisions = [
        name
        for record in records
        for name, n in Counter(map(field_name, record)).items()
        if n > 1
    ]
    if collisions:
        return "collision", len(records), min(collisions), []
    return "ok" if records else "empty", len(records), None, records


def read_pages(data_dir):
    pages = {
        page["page_id"]: page for page in read_source_rows(data_dir, "source_pages")
    }
    return [(page, *read_page(page["body"])) for page in pages.values()]


def measure(record, name):
    value = next(
        (value for raw, value in record.items() if field_name(raw) == name), None
    )
    return try_cast(float, value)


def try_cast(target_type, value):
    try:
        return target_type(value)
    except (TypeError, ValueError):
        return None


def parse_log_record(content):
    """Return a log file's first record keyed by header name, or None if missing or malformed."""
    try:
        reader = csv.reader(io.StringIO(content or "", newline=""), strict=True)
        return {
            name: cell or None
            for name, cell in zip(next(reader), next(reader), strict=True)
        }
    except (csv.Error, StopIteration, ValueError):
        return None


def parse_export_lines(content):
    """Return (line number, cells) for each non-empty line after the header."""
    lines = enumerate(
        csv.reader(re.split("\r?\n", content or ""), delimiter=";"), start=1
    )
    return [
        (line_number, cells)
        for line_number, cells in lines
        if line_number > 1 and cells
    ]
