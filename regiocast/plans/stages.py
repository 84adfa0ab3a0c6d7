"""Name prefixes of the saved artifacts that later runs look up. No prefix contains another."""

HISTORY = "df_get_data_history_"
FORECAST_INPUTS = "df_get_data_predict_"
PREPARED = "df_preprocessed_"
PREPARATION = "preparation_"
FOLD_SCORES = "df_fold_scores_"
BEST_MODEL = "best_model_"
EXTENDED = "df_preprocess_predict_"
PREPARED_FUTURE = "df_prepared_future_"
FORECAST = "df_predict_"
SKIPPED_PAGES = "df_skipped_pages_"
SKIPPED_EXTRACTS = "df_skipped_extracts_"

DISTRICT_HISTORY = "df_district_history_"
DISTRICTS = "df_district_half_years_"
DISTRICT_SHARES = "df_district_shares_"
DISTRICT_MODEL = "district_model_"
FOLD_MODEL = "fold_model_"
REGIONAL_MODEL = "regional_model_"
CATEGORY_MODEL = "category_model_"
