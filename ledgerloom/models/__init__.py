"""Scoring and forecasting models, trained on the full dataset in Spark and applied as native column expressions."""
