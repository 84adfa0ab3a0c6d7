"""Tests for the forecast aggregation, backtesting and validation jobs."""

from functools import partial

import numpy as np
import pandas as pd

from regiocast.plans import outlook
from regiocast.plans.future import PROPORTIONAL_MEASURES
from regiocast.plans.future_sql import EXTENDED_PANEL
from regiocast.plans.history_sql import HISTORY_PANEL
from regiocast.plans.preparation import DEFAULT_RECIPE
from regiocast.plans.preparation_sql import FUTURE_FEATURES
from tests.brute_force import knn, load_municipal_rows, ridge, read_source_rows
from tests.support import assert_same_rows, run_sql, sample_dir

KEYS = ["codering_regio", "jaar"]


def test_expected_clients_per_province(spark):
    data_dir = sample_dir("odd")
    training = load_municipal_rows(data_dir).training
    future_df = run_sql(FUTURE_FEATURES, data_dir).to_pandas()
    future_df = future_df.merge(run_sql(EXTENDED_PANEL, data_dir).to_pandas(), on=KEYS)
    rates = np.rint(
        ridge(training.x, training.y)(future_df[training.features].to_numpy())
    )
    provinces = {
        row["code1gemeente"].strip(): (row["naam33provincies"] or "").strip()
        for row in read_source_rows(data_dir, "municipalities")
    }
    future_df["clients"] = rates * future_df.aantalinwoners / 1000
    expected = []
    for (province, year), group_df in future_df.groupby(
        [future_df.codering_regio.map(provinces), "jaar"]
    ):
        valid_df = group_df.dropna(subset="clients")
        totals = (valid_df.aantalinwoners.sum(), valid_df.clients.sum())
        expected.append((province or None, year, len(group_df), len(valid_df), *totals))
    assert_same_rows(outlook.province_client_outlook(spark, data_dir), expected)


def test_backtest_uses_only_population_from_years_after_cutoff(spark):
    data_dir = sample_dir("sf0.01")
    history_df = (
        run_sql(HISTORY_PANEL, data_dir).to_pandas().set_index(KEYS).sort_index()
    )
    region_code, year = (history_df.index.get_level_values(key) for key in KEYS)
    label = history_df.clientenper1000inwoners
    inputs_df = history_df[DEFAULT_RECIPE.required].copy()
    inputs_df.loc[year > 2016, inputs_df.columns != "aantalinwoners"] = np.nan

    def interpolate_by_region(df):
        return df.groupby(level=0, group_keys=False).apply(
            lambda group_df: group_df.interpolate()
        )

    def build_features(df):
        imputed_df = df.fillna(past_df.mean())
        ratios = [
            imputed_df[list(numerators)].div(
                imputed_df[denominator].replace(0, np.nan), axis=0
            )
            for denominator, numerators in DEFAULT_RECIPE.shares.items()
        ]
        return pd.concat(ratios, axis=1)

    def get_cutoff_values(values):
        return values.xs(2016, level="jaar").reindex(region_code).to_numpy()

    past_df = interpolate_by_region(inputs_df[year <= 2016])
    future_df = interpolate_by_region(inputs_df)
    population = future_df.aantalinwoners
    for name in set(future_df) & set(PROPORTIONAL_MEASURES):
        future_df[name] = population * get_cutoff_values(
            future_df[name] / population.replace(0, np.nan)
        )
    training = build_features(past_df).assign(label=label).dropna().to_numpy()
    predictions = ridge(training[:, :-1], training[:, -1])(
        build_features(future_df).to_numpy()
    )
    errors_df = pd.DataFrame(
        {"model": predictions - label, "carried": get_cutoff_values(label) - label}
    )
    expected = [
        (
            forecast_year - 2016,
            len(group_df),
            group_df.model.mean(),
            *(group_df**2).mean() ** 0.5,
        )
        for forecast_year, group_df in errors_df[year > 2016].dropna().groupby("jaar")
    ]
    assert_same_rows(outlook.backtest_forecast(spark, data_dir), expected)


def test_compare_splits_cross_validates_both_split_strategies(spark):
    data_dir = sample_dir("sf0.01")
    splits = load_municipal_rows(data_dir), load_municipal_rows(data_dir, KEYS[:1])
    estimators = {("linear", 0): ridge} | {
        ("knn", k): partial(knn, k=k) for k in (3, 5, 11, 19)
    }
    expected = [
        (*key, *(split.validate(fit, 5)[0] for split in splits))
        for key, fit in estimators.items()
    ]
    assert_same_rows(outlook.compare_splits(spark, data_dir), expected)
