"""Formbook turns match events into team features, models and predictions on Apache Spark."""

__version__ = "0.1.0"
