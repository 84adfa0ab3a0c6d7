"""Tests for run recipes and settings, extra panel columns, the forecast audit and checkpoint cleanup."""

import gc
import json
import time
from datetime import datetime
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from regiocast.cli import main
from regiocast.models.candidates import BoostedTrees, KNeighbours, Ridge
from regiocast.models.trained import TrainedModel
from regiocast.plans import forecasting, landed, outlook, stages, training
from regiocast.plans.future_sql import EXTENDED_PANEL, FORECAST_INPUTS
from regiocast.plans.history import assemble_history
from regiocast.plans.history_sql import HISTORY_PANEL
from regiocast.plans.preparation import (
    DEFAULT_RECIPE,
    FeatureRecipe,
    prepare_training_panels,
)
from regiocast.plans.preparation_sql import FUTURE_FEATURES
from regiocast.runtime import ensure_shared_folder
from tests import brute_force
from tests.brute_force import (
    PENALTIES,
    knn,
    load_municipal_rows,
    ridge,
    split_train_test,
)
from tests.support import assert_same_rows, run_sql, sample_dir

KEYS = ["codering_regio", "jaar"]
LABEL = "clientenper1000inwoners"


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


def frame(query, data_dir):
    return run_sql(query, data_dir).to_pandas().set_index(KEYS).sort_index()


def interpolate_by_region(measures):
    return measures.groupby(level=0, group_keys=False).apply(
        lambda group: group.interpolate()
    )


def test_saved_recipe_determines_projected_columns(spark, data_dir, store):
    recipe = forecasting.AGEING_RECIPE
    history = frame(HISTORY_PANEL, data_dir)
    input_cols = list({*recipe.wanted})
    scaled_cols = list(recipe.scaled)
    past = interpolate_by_region(history[input_cols])
    inputs = frame(FORECAST_INPUTS, data_dir)
    future_index = frame(EXTENDED_PANEL, data_dir).index
    combined = pd.concat([history, inputs.loc[future_index]])[input_cols].sort_index()
    future = interpolate_by_region(combined).loc[future_index]
    projected_cols = {*scaled_cols, *recipe.shares["aantalinwoners"]} - {
        *recipe.constant,
        "aantalinwoners",
    }
    baseline = (
        interpolate_by_region(combined)
        .xs(2018, level=1)
        .reindex(future_index.get_level_values(0))
    )
    for name in projected_cols:
        share = baseline[name] / baseline.aantalinwoners.replace(0, np.nan)
        future[name] = future.aantalinwoners * share.to_numpy()

    def build_features(pdf):
        pdf = pdf.fillna(past.mean())
        features = ((pdf - past.min()) / (past.max() - past.min()))[scaled_cols]
        for denominator, numerators in recipe.shares.items():
            shares = pdf[list(numerators)].div(
                pdf[denominator].replace(0, np.nan), axis=0
            )
            features = features.join(shares.add_prefix("relative_"))
        return features

    past_features = build_features(past)
    rows = split_train_test(
        past_features.join(history[LABEL]).dropna().reset_index(),
        list(past_features),
        LABEL,
        KEYS,
    )
    alpha = min(
        PENALTIES, key=lambda alpha: rows.validate(partial(ridge, alpha=alpha), 5)[0]
    )
    future_features = build_features(future).query("jaar <= 2023")

    actual = forecasting.forecast_from_recipe(spark, data_dir, store).toPandas()
    actual = actual.set_index(KEYS).sort_index()
    assert set(actual.alpha) == {alpha}
    np.testing.assert_allclose(
        actual.relative_k65jaarofouder, future_features.relative_k65jaarofouder
    )
    expected = ridge(rows.training.x, rows.training.y, alpha)(
        future_features.to_numpy()
    )
    np.testing.assert_allclose(actual.raw_prediction, expected, rtol=1e-6)
    log_entry = (
        store.run_log().where(f"snapshot_name LIKE '{stages.EXTENDED}%'").first()
    )
    assert set(json.loads(log_entry.settings)["projected"]) == projected_cols

    rerun = forecasting.run(
        store, process="predict", source="saved", save=False, refit=True
    )
    assert rerun.model.preparation.features == list(past_features)
    assert (
        rerun.model.transform(rerun.extended).agg({"gescheiden": "max"}).first()[0] == 1
    )


def test_level_grain_label_and_split_are_configurable(spark, data_dir, store):
    grid = [Ridge(1.0), KNeighbours(3), BoostedTrees(2, min_gain=1.0)]
    scores = forecasting.train_from_settings(spark, data_dir, store, grid).collect()

    history = store.load_latest(stages.HISTORY).table.toPandas()
    assert history.codering_regio.str.startswith("WK").all()
    assert (
        history.perioden.str.contains("halfjaar").all()
        and history.duplicated(KEYS).any()
    )
    history = history.set_index([*KEYS, "perioden"], verify_integrity=True).sort_index()
    raw_features = history[list(training.FEATURE_SETS["minimum"].scaled)]
    imputed = interpolate_by_region(
        raw_features.loc[:, raw_features.isna().mean() <= 0.25]
    )
    features = (imputed.fillna(imputed.mean()) - imputed.min()) / (
        imputed.max() - imputed.min()
    )
    labelled = features.join(history.clienten).dropna().reset_index()
    rows = split_train_test(
        labelled, list(features), "clienten", KEYS, seed=7, test_parts=2, folds=3
    )
    assert {score[3:5] for score in scores} == {
        (len(rows.training.y), len(rows.test.y))
    }
    expected = [
        rows.validate(fit_fn, 3)[0]
        for fit_fn in (partial(ridge, alpha=1), partial(knn, k=3))
    ]
    assert [score.cv_rmse for score in scores[:2]] == pytest.approx(expected, rel=1e-3)
    assert store.model_log().first().y_value == "clienten"


def test_cli_forwards_run_settings(store):
    cli_args = "--level wijk --grain halfjaar --label clienten --test-share 0.25 --seed 5 --folds 2"
    command = [
        "run",
        "--store",
        store.root,
        "--data",
        sample_dir("sf0.001"),
        *cli_args.split(),
    ]
    with pytest.raises(ValueError, match="only per municipality"):
        main(command)
    main([*command, *"--process train --recipe minimum --grid linear".split()])
    settings = {}
    for entry in store.run_log().collect():
        settings |= json.loads(entry.settings)
    assert (settings["level"], settings["grain"], settings["label"]) == (
        "wijk",
        "halfjaar",
        "clienten",
    )
    assert list(settings["split"].values()) == [100, 25, 2, 5, 6]


def test_forecast_audit_uses_current_run_model_and_reports_row_status(
    spark, data_dir, store
):
    training.train_models(
        spark, sample_dir("sf0.001"), store.with_note("z"), [Ridge(1e6)]
    )
    store.save_model(
        f"{stages.BEST_MODEL}9", store.load_model(stages.BEST_MODEL, TrainedModel)
    )
    audit = outlook.audit_forecast(spark, data_dir, store)

    train = load_municipal_rows(data_dir).training
    input_index = frame(FORECAST_INPUTS, data_dir).index
    history_index = frame(HISTORY_PANEL, data_dir).index
    model = ridge(train.x, train.y)
    features = frame(FUTURE_FEATURES, data_dir)[train.features]
    null_counts = (
        frame(EXTENDED_PANEL, data_dir)[DEFAULT_RECIPE.required].isna().sum(axis=1)
    )
    x_min, x_max = train.x.min(0), train.x.max(0)
    input_regions = {code for code, _ in input_index}
    expected = []
    for key in pd.MultiIndex.from_product(
        [[*input_regions.union(history_index.levels[0])], range(2020, 2024)]
    ):
        status_flags = {
            "no_recent_history": (key[0], 2019) not in history_index,
            "not_listed": key[0] not in input_regions,
            "no_forecast_input": key not in input_index,
        }
        values = None, None, None
        if not any(status_flags.values()):
            x = features.loc[key].to_numpy()
            n_out_of_range = np.sum(
                (x < x_min - 1e-6 * abs(x_min)) | (x > x_max + 1e-6 * abs(x_max))
            )
            values = (
                None if np.isnan(x).any() else round(model(x)),
                null_counts[key],
                n_out_of_range,
            )
            status_flags = {
                "no_prediction": values[0] is None,
                "mean_filled": null_counts[key],
            }
            status_flags |= {"out_of_range": n_out_of_range, "ok": True}
        expected.append((*key, next(filter(status_flags.get, status_flags)), *values))
    assert_same_rows(audit, expected)


def test_landed_pages_add_columns_to_panel(spark, store):
    data_dir, latest_records, new_fields = sample_dir("odd"), {}, set()
    history = frame(HISTORY_PANEL, data_dir)
    pages = [(page, records) for page, *_, records in brute_force.read_pages(data_dir)]
    pages.sort(
        key=lambda item: (item[0]["fetched_at"] or datetime.min, item[0]["page_id"])
    )
    for page, records in pages:
        for record in records:
            normalized = {
                brute_force.field_name(raw_name): value
                for raw_name, value in record.items()
            }
            latest_records[(normalized.get("codering") or "").strip(), page["jaar"]] = (
                record
            )
            new_fields |= set(normalized) - {"id", "codering", *history.columns}

    actual = landed.build_panel_from_pages(spark, data_dir, store)
    expected = [
        (*key, name, True, brute_force.measure(latest_records.get(key, {}), name))
        for key in history.index
        for name in new_fields
    ]
    assert_same_rows(actual.where("is_landed"), expected)
    assert actual.where("NOT is_landed").count() == history.select_dtypes(float).size
    assert {"leegstand", *history.columns} < set(
        store.load_latest(stages.HISTORY).table.columns
    )


def test_panel_includes_yearly_extracts_and_undeclared_measures(spark, tmp_path):
    source_dir = Path(sample_dir("sf0.001"))
    for name in ("households", "levies"):
        (tmp_path / f"{name}.parquet").symlink_to(source_dir / f"{name}.parquet")
    population = pd.read_parquet(source_dir / "population.parquet")
    population["popnieuw"] = population.popwerkloosheid
    population.to_parquet(tmp_path / "population.parquet")
    for name in ("care_use", "key_figures"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "renames.json").write_text('{"Code_3": "codering"}')
        for year, pdf in pd.read_parquet(source_dir / f"{name}.parquet").groupby(
            "jaar"
        ):
            pdf = pdf.drop(columns="jaar").rename(columns={"codering": "Code_3"})
            pdf[f"Nieuw_{year % 7}"] = year
            pdf.to_parquet(tmp_path / name / f"{year}.parquet", index=False)

    history = assemble_history(spark, str(tmp_path))
    assert_same_rows(
        history.drop("nieuw", "popnieuw"), run_sql(HISTORY_PANEL, str(source_dir))
    )
    [prepared] = prepare_training_panels(
        history, [FeatureRecipe(scaled=["nieuw", "popnieuw"])]
    )
    assert prepared.preparation.features == ["nieuw", "popnieuw"]


def test_unsaved_run_checkpoints_are_removed_after_garbage_collection(spark, store):
    def list_checkpoints():
        return set(Path(ensure_shared_folder(spark)).glob("*/rdd-*"))

    initial_checkpoints = list_checkpoints()
    result = forecasting.run(
        store, sample_dir("sf0.001"), grid=[Ridge(1.0)], save=False
    )
    assert result.forecast.count() > 0 and list_checkpoints() - initial_checkpoints
    del result
    deadline = time.monotonic() + 30
    while list_checkpoints() - initial_checkpoints and time.monotonic() < deadline:
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)
    assert not list_checkpoints() - initial_checkpoints
