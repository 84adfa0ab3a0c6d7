"""Spark ML feature engineering stages that can be fitted, saved and applied to new data."""
