"""Registry of the jobs available from the CLI, keyed by name."""

from regiocast.plans import (
    archive,
    care,
    cleaning,
    districts,
    exploration,
    forecasting,
    future,
    history,
    households,
    ingest,
    landed,
    outlook,
    preparation,
    regional_features,
    regional_models,
    regional_selection,
    searches,
    series,
    training,
)
from regiocast.streaming import feeds

_JOB_FUNCTIONS = (
    forecasting.forecast_clients,
    forecasting.train_and_forecast,
    forecasting.resume_from_snapshots,
    forecasting.forecast_from_recipe,
    forecasting.train_from_settings,
    outlook.audit_forecast,
    outlook.province_client_outlook,
    outlook.backtest_forecast,
    outlook.compare_splits,
    care.municipal_care_use,
    care.care_use_subtables,
    care.approx_region_counts,
    care.merge_revised_figures,
    households.postcode_household_pivot,
    households.municipal_households,
    households.crosswalk_fanout,
    history.municipal_population,
    history.municipal_levies,
    history.build_history,
    landed.build_panel_from_pages,
    history.build_district_history,
    history.source_match_report,
    history.panel_profile_report,
    future.build_forecast_inputs,
    future.extend_panel,
    future.extend_panel_to_horizon,
    preparation.prepare_features,
    training.train_models,
    searches.resume_model_search,
    searches.train_any_label,
    training.compare_feature_sets,
    training.model_leaderboard,
    training.knn_regression,
    training.rank_panel_features,
    districts.build_district_half_years,
    districts.prepare_district_shares,
    districts.train_district_models,
    districts.district_map_table,
    districts.slice_by_keys,
    districts.neighbourhood_rollup,
    ingest.ingest_source_pages,
    ingest.source_page_audit,
    ingest.source_schema_drift,
    ingest.ingest_semicolon_exports,
    archive.save_stage_snapshots,
    archive.load_latest_snapshot,
    archive.export_panel_csv,
    archive.list_saved_runs,
    archive.combine_stage_logs,
    archive.combine_model_logs,
    exploration.sort_panel,
    exploration.preview_rows,
    exploration.missing_profile,
    exploration.panel_summary,
    exploration.panel_coverage,
    exploration.distinct_categories,
    exploration.label_histogram,
    exploration.label_density,
    exploration.label_scatter_bins,
    exploration.target_correlation,
    exploration.correlation_matrix,
    exploration.mean_age,
    series.interpolate_linear,
    series.interpolate_by_year,
    series.interpolate_nearest,
    series.forward_fill,
    series.interpolate_limited,
    series.extend_by_spine,
    series.project_by_ratio,
    series.ratio_stability,
    series.backtest_projection,
    cleaning.coerce_numeric_text,
    cleaning.downcast_columns,
    cleaning.drop_sparse_columns,
    cleaning.relative_columns,
    cleaning.scale_min_max,
    cleaning.impute_mean,
    cleaning.impute_median,
    cleaning.impute_median_approx,
    cleaning.one_hot_categories,
    regional_features.train_test_split,
    regional_features.standardize_features,
    regional_features.typed_feature_matrix,
    regional_features.principal_components,
    regional_models.fit_linear,
    regional_models.fit_ridge,
    regional_models.fit_lasso,
    regional_models.cross_validate_folds,
    regional_models.grid_search_linear,
    regional_models.model_report,
    regional_models.score_saved_model,
    regional_models.train_with_categories,
    regional_models.fit_boosted_trees,
    regional_models.random_forest_search,
    regional_models.knn_regression_approx,
    regional_selection.tree_importance,
    regional_selection.lasso_path_scores,
    regional_selection.lasso_selection,
    regional_selection.recursive_elimination,
    regional_selection.select_from_model,
    feeds.stream_care_use_upsert,
    feeds.stream_page_ingest,
    feeds.stream_household_totals,
    feeds.stream_missing_profile,
    feeds.stream_score_regions,
)

JOBS = {job.__name__: job for job in _JOB_FUNCTIONS}
