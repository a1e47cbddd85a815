"""Spark jobs for restaurant chain revenue analysis and forecasting."""

__version__ = "0.2.0"
