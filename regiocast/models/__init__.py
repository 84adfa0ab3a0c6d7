"""Regression models: splitting, fitting, validating, selecting and scoring."""
